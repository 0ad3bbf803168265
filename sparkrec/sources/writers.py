"""Parquet sinks.

Writers refuse to replace an existing folder unless ``overwrite`` is set, as a
careless rerun must not destroy an earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_mode(overwrite: bool) -> str:
    return "overwrite" if overwrite else "errorifexists"


def write_parquet(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """Write ``df`` as Parquet; fails if ``path`` exists and ``overwrite`` is not set."""
    df.write.mode(save_mode(overwrite)).parquet(path)
    return path


def write_clustered(df: DataFrame, path: str, key: str = "user_id", n_files: int = 1000,
                    overwrite: bool = False) -> str:
    """Hash-cluster rows by ``key`` into ``n_files`` files, each key's rows in one file.

    One shuffle by key; no directory partitioning, so the number of folders does
    not grow with the number of keys. ``maxRecordsPerFile`` is pinned to 0 so a
    large partition is never split across files. Null keys form one group.
    """
    (df.repartition(n_files, key)
       .write.mode(save_mode(overwrite))
       .option("maxRecordsPerFile", 0)
       .parquet(path))
    return path


ROWS_PER_FILE = 2_000_000


def file_count(rows: int, rows_per_file: int = ROWS_PER_FILE) -> int:
    """Files for a clustered write of about ``rows`` rows: enough to keep each file moderate."""
    return max(1, -(-int(rows) // int(rows_per_file)))


def committed(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` finished: its success marker exists."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)
