"""Preparing raw triples for training: checks, downsampling, dictionaries, count variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.counts import drop_at_most, transform_count
from sparkrec.operators import dictionary, quality, sampling
from sparkrec.session import new_work_dir
from sparkrec.sources.tables import SPLITS, Tables
from sparkrec.sources.writers import file_count, write_clustered, write_parquet


# --- reading and checking -------------------------------------------------------------------

def scan_interactions(spark: SparkSession, base: str) -> DataFrame:
    """All rows of the three triple tables, schema-checked, labelled by split."""
    return Tables(spark, base).all_splits().select("split", "user_id", "count", "track_id")


def validate_interactions(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Split raw triples into clean rows and a quarantine with the first failed rule.

    One pass: every row is labelled and written once, partitioned by split and
    status, so ``out/rows/split=train/status=clean`` is the clean training table
    and the ``status=quarantine`` folders form the quarantine. ``out/report``
    holds rows in and out per split. Returns the quarantine.
    """
    out = (out or new_work_dir(spark, "validated")).rstrip("/")
    labelled = (Tables(spark, base).all_splits()
                .withColumn("reason", quality.quarantine_reason())
                .withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")))
    labelled.write.mode("errorifexists").partitionBy("split", "status").parquet(f"{out}/rows")
    written = spark.read.parquet(f"{out}/rows")
    write_parquet(validation_report(written), f"{out}/report")
    return (written.where(F.col("status") == "quarantine")
                   .select("split", "user_id", "count", "track_id", "reason"))


def validation_report(written: DataFrame) -> DataFrame:
    """Per split: rows in, clean rows out and quarantined rows out."""
    return written.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count(F.when(F.col("status") == "clean", 1)).alias("clean_rows"),
        F.count(F.when(F.col("status") == "quarantine", 1)).alias("quarantined_rows"))


def interaction_profile(spark: SparkSession, base: str) -> DataFrame:
    return quality.profile(Tables(spark, base).all_splits())


def holdout_users_in_train(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return quality.holdout_issues(t.train(), t.validation(), t.test())


def unknown_track_ids(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    sources = {"listens_train": t.train(), "listens_validation": t.validation(), "listens_test": t.test(),
               "play_log": t.plays(), "track_vectors": t.track_vectors()}
    return quality.unknown_ids(sources, t.catalog())


# --- writing ----------------------------------------------------------------------------------

def parquet_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the training triples to a new folder and read them back."""
    out = write_parquet(Tables(spark, base).train(), out or new_work_dir(spark, "roundtrip"))
    return spark.read.parquet(out).select("user_id", "count", "track_id")


def clustered_write(spark: SparkSession, base: str, n_files: int = 1000, out: str | None = None) -> DataFrame:
    """Write training triples clustered by listener; describe how rows landed in files."""
    out = write_clustered(Tables(spark, base).train(), out or new_work_dir(spark, "clustered"),
                          key="user_id", n_files=n_files)
    written = spark.read.parquet(out).withColumn("_file", F.input_file_name())
    return written.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_distinct("_file").cast("int").alias("files"))


# --- downsampling -----------------------------------------------------------------------------

def keep_holdout_users(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    users = sampling.held_out_users(t.validation(), t.test())
    return sampling.keep_users(t.train(), users)


def sample_rows(spark: SparkSession, base: str, fraction: float = 0.05, seed: int = 1) -> DataFrame:
    return sampling.sample_rows(Tables(spark, base).train(), fraction, seed)


def union_samples(spark: SparkSession, base: str, fraction: float = 0.05, seed: int = 1) -> DataFrame:
    return sampling.union_samples(keep_holdout_users(spark, base), sample_rows(spark, base, fraction, seed))


def dedup_interactions(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).train().distinct()


def downsample_train(spark: SparkSession, base: str, fraction: float = 0.05, seed: int = 1,
                     n_files: int | None = None, out: str | None = None) -> DataFrame:
    """Distinct training rows of held-out listeners plus a 5% sample, written clustered by listener.

    ``n_files`` defaults to one file per two million kept rows. Equal rows have the same listener, so the one
    shuffle that clusters the rows also removes repeats.
    """
    t = Tables(spark, base)
    kept = sampling.kept_rows(t.train(), [t.validation(), t.test()], fraction, seed)
    small = kept.repartition(n_files or file_count(kept.count()), "user_id").distinct()
    out = out or new_work_dir(spark, "downsampled")
    small.write.mode("errorifexists").option("maxRecordsPerFile", 0).parquet(out)
    return spark.read.parquet(out).select("user_id", "count", "track_id")


# --- dictionaries and encoding ----------------------------------------------------------------

def user_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return dictionary.fit_dictionary(Tables(spark, base).train(), "user_id")


def item_dictionary(spark: SparkSession, base: str) -> DataFrame:
    return dictionary.fit_dictionary(Tables(spark, base).train(), "track_id")


def fit_dictionaries(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both dictionaries, materialised once since every split is encoded with them."""
    users = dictionary.fit_dictionary(train, "user_id").checkpoint()
    items = dictionary.fit_dictionary(train, "track_id").checkpoint()
    return users, items


def encode_skip_unknown(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    users, items = fit_dictionaries(t.train())
    return dictionary.encode(t.validation(), users, items)


def encode_train(spark: SparkSession, base: str) -> DataFrame:
    """The training triples as ``user_idx int, item_idx int, count bigint``, ready for fitting."""
    t = Tables(spark, base)
    users, items = fit_dictionaries(t.train())
    return dictionary.encode(t.train(), users, items)


def decode_ids(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    users, items = fit_dictionaries(t.train())
    encoded = dictionary.encode(t.validation(), users, items)
    return dictionary.decode(encoded, users, items).select("user_id", "count", "track_id")


def encode_all(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``split, user_idx, item_idx, count`` for all splits, and the two dictionaries."""
    t = Tables(spark, base)
    users, items = fit_dictionaries(t.train())
    parts = [dictionary.encode(t.triples(s), users, items).select(F.lit(s).alias("split"), "*") for s in SPLITS]
    encoded = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return encoded, users, items


def encode_splits(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Fit dictionaries on train, encode every split, and write tables and dictionaries.

    ``out/triples/split=<name>`` holds each encoded split, ``out/user_dictionary``
    and ``out/item_dictionary`` the dictionaries as ``id, idx, freq``, and
    ``out/sizes`` the encoded row count of each split.
    """
    out = (out or new_work_dir(spark, "encoded")).rstrip("/")
    encoded, users, items = encode_all(spark, base)
    encoded.write.mode("errorifexists").partitionBy("split").parquet(f"{out}/triples")
    write_parquet(users.withColumnRenamed("user_id", "id"), f"{out}/user_dictionary")
    write_parquet(items.withColumnRenamed("track_id", "id"), f"{out}/item_dictionary")
    written = spark.read.parquet(f"{out}/triples")
    write_parquet(written.groupBy("split").agg(F.count(F.lit(1)).alias("encoded_rows")), f"{out}/sizes")
    return written.select("split", "user_idx", "item_idx", "count")


def split_sizes(spark: SparkSession, base: str) -> DataFrame:
    """Raw, encoded and skipped rows per split, with distinct ids among encoded rows."""
    encoded, _, _ = encode_all(spark, base)
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    raw = Tables(spark, base).all_splits().groupBy("split").agg(F.count(F.lit(1)).alias("raw_rows"))
    kept = encoded.groupBy("split").agg(F.count(F.lit(1)).alias("encoded_rows"),
                                        F.count_distinct("user_idx").alias("users"),
                                        F.count_distinct("item_idx").alias("tracks"))
    out = (F.broadcast(names).join(raw, "split", "left").join(kept, "split", "left")
           .fillna(0, ["raw_rows", "encoded_rows", "users", "tracks"]))
    return out.select("split", F.col("raw_rows").cast("bigint"), F.col("encoded_rows").cast("bigint"),
                      (F.col("raw_rows") - F.col("encoded_rows")).cast("bigint").alias("skipped_rows"),
                      F.col("users").cast("bigint"), F.col("tracks").cast("bigint"))


# --- count transforms -------------------------------------------------------------------------

def counts_variant(spark: SparkSession, base: str, variant: str) -> DataFrame:
    train = Tables(spark, base).train()
    return train.select("user_id", "track_id", transform_count(F.col("count"), variant).alias("count"))


def counts_drop1(spark: SparkSession, base: str) -> DataFrame:
    return counts_variant(spark, base, "drop1")


def counts_drop2(spark: SparkSession, base: str, threshold: int = 2) -> DataFrame:
    train = Tables(spark, base).train()
    return train.select("user_id", "track_id", drop_at_most(F.col("count"), threshold).alias("count"))


def counts_drop3(spark: SparkSession, base: str) -> DataFrame:
    return counts_variant(spark, base, "drop3")


def counts_log2(spark: SparkSession, base: str) -> DataFrame:
    return counts_variant(spark, base, "log2")


def counts_log2_int(spark: SparkSession, base: str) -> DataFrame:
    return counts_variant(spark, base, "log2_int")


def count_variants(spark: SparkSession, base: str, variants: tuple[str, ...] = ("drop1", "drop2", "drop3", "log2"),
                   n_files: int | None = None, out: str | None = None) -> DataFrame:
    """Derive each variant from one scan and write each as its own table clustered by listener.

    Rows are shuffled once by listener and only then turned into one row per
    variant, so the shuffle moves each input row once; a write partitioned by
    variant produces the ``out/variant=<name>`` tables.
    """
    out = out or new_work_dir(spark, "variants")
    train = Tables(spark, base).train()
    n_files = n_files or file_count(train.count())
    choices = F.array(*[F.struct(F.lit(v).alias("variant"),
                                 transform_count(F.col("count"), v).cast("double").alias("count")) for v in variants])
    clustered = train.repartition(n_files, "user_id")
    exploded = clustered.select("user_id", "track_id", F.explode(choices).alias("_v")).select(
        "_v.variant", "user_id", "track_id", "_v.count")
    (exploded
             .write.mode("errorifexists").option("maxRecordsPerFile", 0).partitionBy("variant").parquet(out))
    return spark.read.parquet(out).select("variant", "user_id", "track_id", "count")


# --- Result statements in SQL (DuckDB, tables registered as views under their names) -----------
# Each statement says what the job of the same name returns; the tests compare them.

ALL_SPLITS_SQL = """
SELECT 'train' AS split, user_id, CAST("count" AS BIGINT) AS "count", track_id FROM listens_train
UNION ALL SELECT 'validation', user_id, CAST("count" AS BIGINT), track_id FROM listens_validation
UNION ALL SELECT 'test', user_id, CAST("count" AS BIGINT), track_id FROM listens_test
"""

SCAN_INTERACTIONS_SQL = ALL_SPLITS_SQL

VALIDATE_INTERACTIONS_SQL = f"""
SELECT split, user_id, "count", track_id,
       CASE WHEN user_id IS NULL THEN 'null_user' WHEN track_id IS NULL THEN 'null_track'
            WHEN "count" IS NULL THEN 'null_count' ELSE 'negative_count' END AS reason
FROM ({ALL_SPLITS_SQL}) a
WHERE user_id IS NULL OR track_id IS NULL OR "count" IS NULL OR "count" < 0
"""

INTERACTION_PROFILE_SQL = f"""
WITH a AS ({ALL_SPLITS_SQL}),
d AS (SELECT split, user_id, "count", track_id, COUNT(*) AS n FROM a GROUP BY ALL),
p AS (SELECT split, COUNT(*) AS repeated_pairs
      FROM (SELECT split, user_id, track_id FROM d WHERE user_id IS NOT NULL AND track_id IS NOT NULL
            GROUP BY ALL HAVING COUNT(*) > 1) GROUP BY split),
r AS (SELECT split, COUNT(*) AS distinct_rows FROM d GROUP BY split)
SELECT a.split, CAST(COUNT(*) AS BIGINT) AS "rows",
       CAST(COUNT(DISTINCT a.user_id) AS BIGINT) AS users, CAST(COUNT(DISTINCT a.track_id) AS BIGINT) AS tracks,
       CAST(SUM(CASE WHEN a.user_id IS NULL OR a."count" IS NULL OR a.track_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_rows,
       CAST(SUM(CASE WHEN a."count" = 0 THEN 1 ELSE 0 END) AS BIGINT) AS zero_counts,
       CAST(SUM(CASE WHEN a."count" < 0 THEN 1 ELSE 0 END) AS BIGINT) AS negative_counts,
       CAST(COUNT(*) - MAX(r.distinct_rows) AS BIGINT) AS repeated_rows,
       CAST(COALESCE(MAX(p.repeated_pairs), 0) AS BIGINT) AS repeated_pairs,
       CAST(SUM(a."count") AS BIGINT) AS count_sum
FROM a JOIN r USING (split) LEFT JOIN p USING (split)
GROUP BY a.split
"""

PARQUET_ROUNDTRIP_SQL = 'SELECT user_id, CAST("count" AS BIGINT) AS "count", track_id FROM listens_train'

CLUSTERED_WRITE_SQL = """
SELECT user_id, COUNT(*) AS "rows", CAST(1 AS INTEGER) AS files FROM listens_train GROUP BY user_id
"""

HOLDOUT_USERS_IN_TRAIN_SQL = """
WITH tr AS (SELECT DISTINCT user_id FROM listens_train WHERE user_id IS NOT NULL),
v AS (SELECT DISTINCT user_id FROM listens_validation WHERE user_id IS NOT NULL),
t AS (SELECT DISTINCT user_id FROM listens_test WHERE user_id IS NOT NULL)
SELECT user_id, 'validation' AS split, 'no_train_history' AS issue FROM v WHERE user_id NOT IN (SELECT user_id FROM tr)
UNION ALL SELECT user_id, 'test', 'no_train_history' FROM t WHERE user_id NOT IN (SELECT user_id FROM tr)
UNION ALL SELECT user_id, 'both', 'in_both' FROM v WHERE user_id IN (SELECT user_id FROM t)
"""

UNKNOWN_TRACK_IDS_SQL = """
WITH used AS (
  SELECT 'listens_train' AS source, track_id FROM listens_train
  UNION ALL SELECT 'listens_validation', track_id FROM listens_validation
  UNION ALL SELECT 'listens_test', track_id FROM listens_test
  UNION ALL SELECT 'play_log', track_id FROM play_log
  UNION ALL SELECT 'track_vectors', track_id FROM track_vectors)
SELECT source, track_id, COUNT(*) AS "rows" FROM used
WHERE track_id IS NOT NULL AND track_id NOT IN (SELECT track_id FROM track_catalog)
GROUP BY source, track_id
"""

DECODE_IDS_SQL = """
SELECT user_id, CAST("count" AS BIGINT) AS "count", track_id FROM listens_validation
WHERE user_id IN (SELECT user_id FROM listens_train WHERE user_id IS NOT NULL)
  AND track_id IN (SELECT track_id FROM listens_train WHERE track_id IS NOT NULL)
"""

USER_DICTIONARY_SQL = """
SELECT user_id, CAST(row_number() OVER (ORDER BY freq DESC, user_id) - 1 AS INTEGER) AS idx, freq
FROM (SELECT user_id, COUNT(*) AS freq FROM listens_train WHERE user_id IS NOT NULL GROUP BY user_id)
"""

ITEM_DICTIONARY_SQL = """
SELECT track_id, CAST(row_number() OVER (ORDER BY freq DESC, track_id) - 1 AS INTEGER) AS idx, freq
FROM (SELECT track_id, COUNT(*) AS freq FROM listens_train WHERE track_id IS NOT NULL GROUP BY track_id)
"""

ENCODED_SPLITS_SQL = f"""
WITH u AS ({USER_DICTIONARY_SQL}), i AS ({ITEM_DICTIONARY_SQL}), a AS ({ALL_SPLITS_SQL})
SELECT a.split, u.idx AS user_idx, i.idx AS item_idx, a."count" FROM a JOIN u USING (user_id) JOIN i USING (track_id)
"""

ENCODE_SPLITS_SQL = ENCODED_SPLITS_SQL

ENCODE_TRAIN_SQL = f"""
SELECT user_idx, item_idx, "count" FROM ({ENCODED_SPLITS_SQL}) e WHERE split = 'train'
"""

ENCODE_SKIP_UNKNOWN_SQL = f"""
SELECT user_idx, item_idx, "count" FROM ({ENCODED_SPLITS_SQL}) e WHERE split = 'validation'
"""

SPLIT_SIZES_SQL = f"""
WITH e AS ({ENCODED_SPLITS_SQL}),
r AS (SELECT split, COUNT(*) AS raw_rows FROM ({ALL_SPLITS_SQL}) a GROUP BY split),
x AS (SELECT split, COUNT(*) AS encoded_rows, COUNT(DISTINCT user_idx) AS users, COUNT(DISTINCT item_idx) AS tracks
      FROM e GROUP BY split)
SELECT r.split, CAST(r.raw_rows AS BIGINT) AS raw_rows, CAST(COALESCE(x.encoded_rows, 0) AS BIGINT) AS encoded_rows,
       CAST(r.raw_rows - COALESCE(x.encoded_rows, 0) AS BIGINT) AS skipped_rows,
       CAST(COALESCE(x.users, 0) AS BIGINT) AS users, CAST(COALESCE(x.tracks, 0) AS BIGINT) AS tracks
FROM r LEFT JOIN x USING (split)
"""

KEEP_HOLDOUT_USERS_SQL = """
SELECT user_id, CAST("count" AS BIGINT) AS "count", track_id FROM listens_train
WHERE user_id IN (SELECT user_id FROM listens_validation WHERE user_id IS NOT NULL
                  UNION SELECT user_id FROM listens_test WHERE user_id IS NOT NULL)
"""

DEDUP_INTERACTIONS_SQL = 'SELECT DISTINCT user_id, CAST("count" AS BIGINT) AS "count", track_id FROM listens_train'

COUNTS_DROP1_SQL = """
SELECT user_id, track_id, CAST(CASE WHEN "count" = 1 THEN 0 ELSE "count" END AS BIGINT) AS "count" FROM listens_train
"""

COUNTS_DROP2_SQL = """
SELECT user_id, track_id, CAST(CASE WHEN "count" <= 2 THEN 0 ELSE "count" END AS BIGINT) AS "count" FROM listens_train
"""

COUNTS_DROP3_SQL = """
SELECT user_id, track_id, CAST(CASE WHEN "count" <= 3 THEN 0 ELSE "count" END AS BIGINT) AS "count" FROM listens_train
"""

COUNTS_LOG2_SQL = """
SELECT user_id, track_id, CASE WHEN "count" > 0 THEN log2("count") END AS "count" FROM listens_train
"""

COUNTS_LOG2_INT_SQL = """
SELECT user_id, track_id, CASE WHEN "count" > 0 THEN CAST(floor(log2("count")) AS INTEGER) END AS "count"
FROM listens_train
"""

COUNT_VARIANTS_SQL = """
SELECT 'drop1' AS variant, user_id, track_id, CAST(CASE WHEN "count" = 1 THEN 0 ELSE "count" END AS DOUBLE) AS "count"
FROM listens_train
UNION ALL SELECT 'drop2', user_id, track_id, CAST(CASE WHEN "count" <= 2 THEN 0 ELSE "count" END AS DOUBLE) FROM listens_train
UNION ALL SELECT 'drop3', user_id, track_id, CAST(CASE WHEN "count" <= 3 THEN 0 ELSE "count" END AS DOUBLE) FROM listens_train
UNION ALL SELECT 'log2', user_id, track_id, CASE WHEN "count" > 0 THEN log2("count") END FROM listens_train
"""
