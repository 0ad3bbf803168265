"""Jobs over one folder of tables: each takes ``(spark, base)`` and returns a DataFrame.

``base`` is the folder holding the listening tables (``listens_train.parquet``
and so on). Jobs that write take an optional output folder; by default they use
a fresh folder under the session's shared checkpoint folder.
"""
