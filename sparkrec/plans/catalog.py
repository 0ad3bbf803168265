"""Jobs that bring the track catalog and the saved model together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.functions.hashing import sample_condition
from sparkrec.operators import metrics
from sparkrec.operators.cold_start import estimate_vectors, name_key
from sparkrec.plans.feed import old_counts
from sparkrec.plans.reports import track_popularity
from sparkrec.plans.retrieval import EXACT_TOP_K_SQL, TOP_K, known_users, recommend_vectors
from sparkrec.session import checkpoint_root, new_work_dir
from sparkrec.sources.tables import Tables


def cold_start_tracks(spark: SparkSession, base: str, work: str | None = None, held_out: float = 0.1,
                      seed: int = 1) -> DataFrame:
    """A model vector for every catalog track that the model lacks, so that new releases can be recommended.

    Before that, a share of the known tracks is held out of the learning. The table ``held_out`` in ``work`` reports
    test MAP at 500 with their estimated vectors and with their true ones, and the mean cosine between the two.
    """
    t = Tables(spark, base)
    catalog, vectors = t.catalog(), t.track_vectors()
    work = (work or new_work_dir(spark, "cold-start")).rstrip("/")
    rank = vectors.agg(F.max(F.size("features"))).first()[0] or 0
    known = catalog.join(vectors, "track_id")
    cold_start_quality(known, vectors, t.test(), t.user_vectors(), rank, held_out, seed).write.parquet(f"{work}/held_out")
    new = catalog.join(vectors, "track_id", "left_anti")
    estimate_vectors(known, new, rank).write.parquet(f"{work}/vectors")
    return spark.read.parquet(f"{work}/vectors")


def cold_start_quality(known: DataFrame, vectors: DataFrame, test: DataFrame, users: DataFrame, rank: int,
                       share: float, seed: int, k: int = TOP_K) -> DataFrame:
    """One row: ``tracks`` held out, their mean ``cosine`` to the truth, ``estimated_map`` and ``true_map``."""
    out = sample_condition(share, seed, "track_id")
    estimated = estimate_vectors(known.where(~out), known.where(out), rank).checkpoint()
    relevant = metrics.relevant_pairs(test).join(users.select("user_id"), "user_id", "left_semi").checkpoint()

    def test_map(tracks: DataFrame) -> float:
        ranked = recommend_vectors(relevant, users, tracks, k, relevant)
        return metrics.map_value(metrics.average_precision_long(ranked, relevant))

    replaced = vectors.join(estimated.select("track_id"), "track_id", "left_anti").unionByName(estimated)
    pairs = estimated.withColumnRenamed("features", "x").join(vectors.withColumnRenamed("features", "y"), "track_id")

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y), F.lit(0.0), lambda total, x: total + x)

    size = F.sqrt(dot("x", "x") * dot("y", "y"))
    cosine = F.when(size > 0, dot("x", "y") / size).otherwise(0.0)
    return pairs.agg(F.count("*").alias("tracks"), F.avg(cosine).alias("cosine")).withColumns(
        {"estimated_map": F.lit(test_map(replaced)), "true_map": F.lit(test_map(vectors))})


def error_analysis(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Which types of track the saved model recommends too often or too rarely to test listeners.

    Every track has a ``decade`` of release (0: unknown) and a class of ``listeners`` in training, the largest power of
    two not above their number. Pairs of listener and track are counted per track first; both groupings share those counts.
    """
    t = Tables(spark, base)
    checkpoint_root(spark)
    listeners = known_users(t.test(), t.user_vectors()).select("user_id")
    held_out = metrics.relevant_pairs(t.test()).join(listeners, "user_id", "left_semi")
    recommended = recommend_vectors(t.test(), t.user_vectors(), t.track_vectors(), k)
    pairs = recommended.select("user_id", "track_id", F.lit(1).alias("r"), F.lit(0).alias("h")).unionAll(
        held_out.select("user_id", "track_id", F.lit(0), F.lit(1)))
    tracks = (pairs.groupBy("user_id", "track_id").agg(F.max("r").alias("r"), F.max("h").alias("h"))
                   .groupBy("track_id").agg(F.sum("r").alias("recommended"), F.sum("h").alias("held_out"),
                                            F.sum(F.col("r") * F.col("h")).alias("found")))
    decade = F.coalesce(F.floor(F.col("year") / 10) * 10, F.lit(0)).cast("int")
    popularity = F.when(F.col("listeners") > 0, F.expr("shiftleft(1, length(bin(listeners)) - 1)")).otherwise(0)
    kinds = F.explode(F.array(F.struct(F.lit("decade").alias("kind"), decade.alias("value")),
                              F.struct(F.lit("listeners").alias("kind"), popularity.cast("int").alias("value"))))
    counts = ["recommended", "held_out", "found"]
    groups = (tracks.join(t.catalog().select("track_id", "year"), "track_id", "left")
                    .join(track_popularity(t.train()).select("track_id", "listeners"), "track_id", "left")
                    .select(*counts, kinds.alias("k")).groupBy("k.kind", "k.value").agg(*[F.sum(c).alias(c) for c in counts]))
    whole = Window.partitionBy("kind")  # a row for each decade or power of two
    return groups.select("kind", "value", *counts, *[
        F.try_divide(F.col(c), F.sum(c).over(whole)).cast("double").alias(f"{c}_share") for c in counts[:2]])


def main_track_ids(catalog: DataFrame, usable: DataFrame) -> DataFrame:
    """``track_id, main_id`` of every catalog track: entries with the same title and artist are one song.

    Case and outer spaces don't matter; untitled tracks stay alone. The entry with most listeners in ``usable`` (distinct
    pairs) stands for its song, then the smallest id.
    """
    title = name_key("title")
    listeners = usable.groupBy("track_id").agg(F.count("*").alias("listeners"))
    songs = catalog.select("track_id", title.alias("title"), name_key("artist_name").alias("artist"),
                           F.when(title == "", F.col("track_id")).otherwise("").alias("alone")).join(
        listeners, "track_id", "left")
    key = ["title", "artist", "alone"]
    first = F.min(F.struct((-F.coalesce("listeners", F.lit(0))).alias("n"), "track_id"))["track_id"]
    return songs.join(songs.groupBy(key).agg(first.alias("main_id")), key).select("track_id", "main_id")


def merge_duplicate_tracks(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Training triples with one id for each song, so that catalog duplicates no longer split its listeners.

    ``merged`` says how many of the song's ids the listener had. The ids are written to ``main_ids`` in ``work``.
    """
    t = Tables(spark, base)
    work = (work or new_work_dir(spark, "songs")).rstrip("/")
    usable = old_counts(t.train())
    main_track_ids(t.catalog(), usable).write.parquet(f"{work}/main_ids")
    ids = spark.read.parquet(f"{work}/main_ids")
    return (usable.join(ids, "track_id", "left")
                  .groupBy("user_id", F.coalesce("main_id", "track_id").alias("main"))
                  .agg(F.sum("count").alias("count"), F.count("*").alias("merged"))
                  .select("user_id", "count", F.col("main").alias("track_id"), "merged"))


# --- Result statements in SQL (DuckDB, tables registered as views under their names) -----------

ERROR_ANALYSIS_SQL = f"""
WITH rec AS ({EXACT_TOP_K_SQL}),
held AS (SELECT DISTINCT user_id, track_id FROM listens_test
         WHERE track_id IS NOT NULL AND user_id IN (SELECT user_id FROM user_vectors)),
pairs AS (SELECT coalesce(r.track_id, h.track_id) AS track_id, r.track_id IS NOT NULL AS r, h.track_id IS NOT NULL AS h
          FROM rec r FULL JOIN held h ON r.user_id = h.user_id AND r.track_id = h.track_id),
popular AS (SELECT track_id, count(DISTINCT user_id) AS n FROM listens_train GROUP BY track_id),
valued AS (SELECT p.r, p.h, coalesce(year // 10 * 10, 0) AS decade,
                  CASE WHEN n > 0 THEN 1 << (length(bin(n)) - 1) ELSE 0 END AS listeners
           FROM pairs p LEFT JOIN track_catalog USING (track_id) LEFT JOIN popular USING (track_id)),
both_kinds AS (SELECT 'decade' AS kind, decade AS value, r, h FROM valued
               UNION ALL SELECT 'listeners', listeners, r, h FROM valued),
counted AS (SELECT kind, CAST(value AS INTEGER) AS value, count(*) FILTER (r) AS recommended,
                   count(*) FILTER (h) AS held_out, count(*) FILTER (r AND h) AS found FROM both_kinds GROUP BY ALL)
SELECT *, recommended / nullif(sum(recommended) OVER (PARTITION BY kind), 0) AS recommended_share,
       held_out / nullif(sum(held_out) OVER (PARTITION BY kind), 0) AS held_out_share
FROM counted
"""

MERGE_DUPLICATE_TRACKS_SQL = """
WITH usable AS (SELECT user_id, track_id, max("count") AS c FROM listens_train
                WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND "count" IS NOT NULL GROUP BY ALL),
songs AS (SELECT track_id, lower(trim(title)) AS title, lower(trim(artist_name)) AS artist,
                 (SELECT count(*) FROM usable u WHERE u.track_id = t.track_id) AS n FROM track_catalog t),
ids AS (SELECT track_id, CASE WHEN title = '' THEN track_id ELSE
               first_value(track_id) OVER (PARTITION BY title, artist ORDER BY n DESC, track_id) END AS main_id FROM songs)
SELECT user_id, CAST(sum(c) AS BIGINT) AS "count", coalesce(main_id, track_id) AS track_id, count(*) AS merged
FROM usable LEFT JOIN ids USING (track_id) GROUP BY user_id, coalesce(main_id, track_id)
"""
