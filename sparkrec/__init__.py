"""Distributed recommender toolkit for implicit feedback on Spark.

Listening data arrives as ``(user_id, count, track_id)`` triples. The package
prepares it (downsampling, dense id dictionaries, count transforms), fits
implicit-feedback matrix factorisation, retrieves each listener's top tracks by
exact blocked search or by a cell index, scores rankings by mean average
precision and tunes parameters. Every step is a DataFrame job.

Layout:

* ``sources``   - table readers with schema checks, Parquet writers, model folders
* ``functions`` - column expressions (count transforms, average precision, hashing)
* ``operators`` - DataFrame in, DataFrame out building blocks
* ``plans``     - jobs over a folder of tables, one per question a user asks
* ``streaming`` - Structured Streaming jobs over the play feed
"""

__version__ = "0.1.0"
