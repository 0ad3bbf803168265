"""Retrieval and evaluation over a factor model's vectors.

The model here is a pair of factor tables keyed by raw id (``user_vectors``,
``track_vectors``). Exact search scores every track for every listener with the
blocked scorer; approximate search uses the cell index.
"""

from __future__ import annotations

import time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.functions.vectors import squared_norm
from sparkrec.operators import cells, metrics
from sparkrec.operators.dictionary import ids_dictionary
from sparkrec.operators.scoring import blocked_top_k, pack_ranked
from sparkrec.plans.reports import most_popular
from sparkrec.session import checkpoint_root, new_work_dir, scratch_dir
from sparkrec.sources.models import FactorModel
from sparkrec.sources.tables import Tables

TOP_K = 500


def known_users(held_out: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """``user_id, features`` for the distinct held-out listeners that have a vector."""
    return metrics.eval_users(held_out).join(user_vectors, "user_id")


def recommend_vectors(held_out: DataFrame, user_vectors: DataFrame, track_vectors: DataFrame,
                      k: int = TOP_K, only: DataFrame | None = None) -> DataFrame:
    """``user_id, pos, track_id, score``: exact top ``k`` by dot product, ties by track_id.

    ``only`` reduces the lists to these pairs, at their places in the whole lists.
    """
    return blocked_top_k(known_users(held_out, user_vectors), track_vectors, k, only=only)


def query_vectors(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return metrics.eval_users(t.test()).join(t.user_vectors(), "user_id", "left")


def item_norms(spark: SparkSession, base: str) -> DataFrame:
    return cells.item_norms(Tables(spark, base).track_vectors())


def augment_items(spark: SparkSession, base: str) -> DataFrame:
    return cells.augment_items(Tables(spark, base).track_vectors())


def augment_queries(spark: SparkSession, base: str) -> DataFrame:
    return cells.augment_queries(Tables(spark, base).user_vectors())


def recommend_top_k(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Top 500 tracks for each validation listener the model knows."""
    t = Tables(spark, base)
    return recommend_vectors(t.validation(), t.user_vectors(), t.track_vectors(), k)


def recommend_unheard_top_k(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Top 500 tracks for each validation listener the model knows, without those the listener has in training.

    Any training row counts as played, whatever its count. Held-out tracks stay candidates.
    """
    t = Tables(spark, base)
    listeners = known_users(t.validation(), t.user_vectors())
    played = t.train().where("track_id IS NOT NULL").join(listeners.select("user_id"), "user_id", "left_semi")
    return blocked_top_k(listeners, t.track_vectors(), k, exclude=played)


def exact_top_k(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Top 500 tracks for each test listener the model knows: the baseline for approximate search."""
    t = Tables(spark, base)
    return recommend_vectors(t.test(), t.user_vectors(), t.track_vectors(), k)


def ranked_lists(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    return pack_ranked(recommend_top_k(spark, base, k))


def eval_users(spark: SparkSession, base: str) -> DataFrame:
    return metrics.eval_users(Tables(spark, base).validation())


def truth_lists(spark: SparkSession, base: str) -> DataFrame:
    return metrics.truth_lists(Tables(spark, base).validation())


def prediction_label_pairs(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Each truth listener with the ranked list (empty when the model lacks the listener)."""
    truth = truth_lists(spark, base).withColumnRenamed("tracks", "truth")
    predicted = ranked_lists(spark, base, k).withColumnRenamed("tracks", "predicted")
    return truth.join(predicted, "user_id", "left").select(
        "user_id", F.coalesce("predicted", F.array().cast("array<string>")).alias("predicted"), "truth")


def average_precision(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    t = Tables(spark, base)
    relevant = metrics.relevant_pairs(t.validation())
    ranked = recommend_vectors(t.validation(), t.user_vectors(), t.track_vectors(), k, relevant)
    return metrics.average_precision_long(ranked, relevant)


def mean_average_precision(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    return metrics.mean_average_precision(average_precision(spark, base, k))


def recommend_with_titles(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    t = Tables(spark, base)
    top = recommend_vectors(t.validation(), t.user_vectors(), t.track_vectors(), k)
    return top.join(t.catalog().select("track_id", "title", "artist_name"), "track_id", "left").select(
        "user_id", "pos", "track_id", "score", "title", "artist_name")


def test_truth(test: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Distinct (user, track) pairs of test rows whose listener and track the model knows."""
    return (metrics.relevant_pairs(test)
            .join(users.select("user_id"), "user_id", "left_semi")
            .join(items.select("track_id"), "track_id", "left_semi"))


def evaluate_model(spark: SparkSession, base: str, k: int = TOP_K, model_dir: str | None = None) -> DataFrame:
    """MAP at 500 of a saved factor model on the test triples.

    A complete model already saved at ``model_dir`` is scored as it is.
    Otherwise the exported vectors are saved there (or to a fresh folder) with
    their dictionaries and loaded back. Every test listener the model knows is
    scored against the tracks it knows.
    """
    t = Tables(spark, base)
    path = model_dir or new_work_dir(spark, "model")
    if not FactorModel.exists(spark, path):
        FactorModel.from_vectors(t.user_vectors(), t.track_vectors()).save(path)
    model = FactorModel.load(spark, path)
    users = model.factors("user").withColumnRenamed("id", "user_id")
    items = model.factors("item").withColumnRenamed("id", "track_id")
    # The relevant pairs feed the queries, the hits and the truth sizes: compute them once.
    checkpoint_root(spark)
    relevant = test_truth(t.test(), users, items).checkpoint()
    queries = relevant.select("user_id").distinct().join(users, "user_id")
    ranked = blocked_top_k(queries, items, k, only=relevant)
    return metrics.mean_average_precision(metrics.average_precision_long(ranked, relevant))


# --- approximate search -------------------------------------------------------------------

DEFAULT_CELLS = 16
DEFAULT_PROBE = 12


def ann_queries(test: DataFrame, user_vectors: DataFrame) -> DataFrame:
    """Augmented vectors of distinct test listeners with a non-zero vector."""
    users = known_users(test, user_vectors).where(squared_norm(F.col("features")) > 0)
    return cells.augment_queries(users)


def ann_index(spark: SparkSession, base: str, n_cells: int = DEFAULT_CELLS, seed: int = 1,
              folder: str | None = None) -> DataFrame:
    """``track_id, cell`` of the cosine cell index over augmented track vectors.

    Indexes are kept in a shared folder keyed by the content of the track
    vectors, so an index is built once per cell count and seed and rebuilt only
    when those or the vectors change.
    """
    vectors = Tables(spark, base).track_vectors()
    aug = cells.augment_items(vectors)
    index, _ = cells.load_or_build_index(aug, n_cells, folder or cells.index_folder(spark, vectors), seed)
    return index.cells.select("track_id", "cell")


def ann_top_k(spark: SparkSession, base: str, n_cells: int = DEFAULT_CELLS, n_probe: int = DEFAULT_PROBE,
              k: int = TOP_K, seed: int = 1, folder: str | None = None) -> DataFrame:
    """Approximate top 500 per test listener by cosine search in the cell index.

    Each listener searches exactly its ``n_probe`` closest cells. The defaults keep a recall over 0.9 even
    where 500 tracks are half the catalogue. Large catalogues need a smaller share: raise ``n_cells`` to about
    the square root of the number of tracks and pick ``n_probe`` by the recall that ``ann_sweep`` reports.
    """
    t = Tables(spark, base)
    vectors = t.track_vectors()
    aug = cells.augment_items(vectors)
    index, _ = cells.load_or_build_index(aug, n_cells, folder or cells.index_folder(spark, vectors), seed)
    found = cells.search(ann_queries(t.test(), t.user_vectors()), aug, index, k, n_probe)
    return found.select("user_id", "pos", "track_id", "distance")


def recall(approx: DataFrame, exact: DataFrame) -> DataFrame:
    """Mean over queries of the share of exact results found by the approximate search."""
    per_query = (exact.select("user_id", "track_id")
                 .join(approx.select("user_id", "track_id").withColumn("_hit", F.lit(1)),
                       ["user_id", "track_id"], "left")
                 .groupBy("user_id").agg((F.count("_hit") / F.count(F.lit(1))).alias("_r")))
    return per_query.agg(F.coalesce(F.avg("_r"), F.lit(1.0)).alias("recall"))


def list_recall(approx: DataFrame, exact: DataFrame) -> float:
    """As :func:`recall`, for whole lists (``user_id, tracks``), which are joined without a row for each track."""
    both = exact.where(F.size("tracks") > 0).join(approx.withColumnRenamed("tracks", "_found"), "user_id", "left")
    found = F.coalesce("_found", F.array().cast("array<int>"))
    share = F.size(F.array_intersect("tracks", found)) / F.size("tracks")
    return float(both.agg(F.coalesce(F.avg(share), F.lit(1.0))).first()[0])


DEFAULT_SWEEP = ((8, (1, 2, 4, 8)), (16, (2, 4, 8, 12, 16)))


def ann_sweep(spark: SparkSession, base: str, grid=DEFAULT_SWEEP, k: int = TOP_K, seed: int = 1,
              folder: str | None = None) -> DataFrame:
    """Build time, search time, recall and MAP per (cells, probes) setting.

    Each index is built once per cell count. Every search is materialised to the
    work folder to time it. The first row (one cell, one probe) is exact search,
    which gives the exact MAP beside the sweep.
    """
    t = Tables(spark, base)
    work = (folder or new_work_dir(spark, "ann-sweep")).rstrip("/")
    aug = cells.augment_items(t.track_vectors()).checkpoint()
    users = t.user_vectors()
    queries = cells.augment_queries(known_users(t.test(), users)).checkpoint()
    # Lists hold a short number for each track. Numbers ascend with the ids and have one length, so ties keep their order.
    numbers = ids_dictionary(aug, "track_id").select("track_id", F.lpad(F.col("idx").cast("string"), 10, "0").alias("_n")).checkpoint()

    def numbered(rows: DataFrame) -> DataFrame:
        return rows.join(numbers, "track_id").withColumn("track_id", F.col("_n")).drop("_n")

    items = numbered(aug).checkpoint()
    relevant = test_truth(t.test(), users, t.track_vectors()).join(queries.select("user_id"), "user_id", "left_semi")
    relevant = numbered(relevant).select("user_id", F.col("track_id").cast("int").alias("track")).checkpoint()
    truth = relevant.groupBy("user_id").agg(F.collect_list("track").alias("truth")).checkpoint()

    def timed(name: str, search) -> tuple[DataFrame, float]:
        """The ranked list of each listener as stored, and the seconds that the search took."""
        started = time.perf_counter()
        with scratch_dir(spark, "items") as stored:
            found = search(folder=stored, lists=True)
            found.select("user_id", F.col("tracks").cast("array<int>")).write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}"), time.perf_counter() - started

    def list_map(lists: DataFrame) -> float:
        places = F.transform("truth", lambda track: F.array_position("tracks", track))
        hits = lists.join(truth, "user_id").select("user_id", F.explode(places).alias("pos")).where("pos > 0")
        return metrics.map_value(metrics.average_precision_from_hits(hits, relevant))

    exact, exact_seconds = timed("exact", partial(blocked_top_k, queries, items, k))
    rows = [(1, 1, 0.0, exact_seconds, 1.0, list_map(exact))]
    for n_cells, probes in grid:
        started = time.perf_counter()
        index, _ = cells.load_or_build_index(aug, n_cells, f"{work}/index", seed)
        build_seconds = time.perf_counter() - started
        index = cells.CellIndex(index.centroids, numbered(index.cells))
        for n_probe in probes:
            approx, search_seconds = timed(f"search-{n_cells}-{n_probe}", partial(cells.search, queries, items, index, k, n_probe))
            rows.append((int(n_cells), int(n_probe), build_seconds, search_seconds, list_recall(approx, exact), list_map(approx)))
    return spark.createDataFrame(rows, "n_cells int, n_probe int, build_seconds double, search_seconds double, "
                                       "recall double, map double")


def recall_at_k(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """Share of each validation listener's held-out tracks that the saved model's top ``k`` contains."""
    t = Tables(spark, base)
    relevant = metrics.relevant_pairs(t.validation())
    ranked = recommend_vectors(t.validation(), t.user_vectors(), t.track_vectors(), k, relevant)
    hits = ranked.select("user_id", "track_id", F.lit(1).alias("hit"))
    found = relevant.join(hits, ["user_id", "track_id"], "left").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("relevant"), F.count("hit").alias("found"))
    return found.withColumn("recall", F.col("found") / F.col("relevant"))


RECALL_AT_500_SQL = """
WITH truth AS (SELECT DISTINCT user_id, track_id FROM listens_validation WHERE track_id IS NOT NULL),
scored AS (
    SELECT u.user_id, v.track_id,
           list_dot_product(u.features::DOUBLE[], v.features::DOUBLE[]) AS score
    FROM (SELECT DISTINCT user_id FROM truth) JOIN user_vectors u USING (user_id) CROSS JOIN track_vectors v
),
top AS (
    SELECT user_id, track_id FROM scored
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id) <= 500
)
SELECT truth.user_id, count(*) AS relevant, count(top.track_id) AS found, count(top.track_id) / count(*) AS recall
FROM truth LEFT JOIN top USING (user_id, track_id) GROUP BY truth.user_id
"""


def popularity_baseline_map(spark: SparkSession, base: str, k: int = TOP_K) -> DataFrame:
    """MAP of recommending the 500 tracks with most training listeners to everyone.

    The shared list has at most ``k`` rows, so it is broadcast and joined to the
    relevant pairs directly: no per-listener copy of the list is ever built.
    """
    t = Tables(spark, base)
    top = most_popular(t.train(), k).select("track_id", F.col("place").alias("pos"))
    relevant = metrics.relevant_pairs(t.validation())
    hits = relevant.join(F.broadcast(top), "track_id").select("user_id", "pos")
    return metrics.mean_average_precision(metrics.average_precision_from_hits(hits, relevant))


# --- Result statements in SQL (DuckDB, tables registered as views under their names) -----------
# Each statement says what the job of the same name returns; the tests compare them.

def _as_double(col: str) -> str:
    return f"list_transform({col}, lambda x: CAST(x AS DOUBLE))"


def top_k_sql(held_out: str, k: int) -> str:
    """Exact top ``k`` by dot product in double, ties by track_id, for listeners of ``held_out``."""
    return f"""
WITH q AS (SELECT DISTINCT user_id FROM {held_out} WHERE user_id IS NOT NULL),
s AS (SELECT q.user_id, t.track_id,
             list_dot_product({_as_double('u.features')}, {_as_double('t.features')}) AS score
      FROM q JOIN user_vectors u USING (user_id) CROSS JOIN track_vectors t)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, track_id) AS INTEGER) AS pos,
       track_id, score
FROM s QUALIFY pos <= {int(k)}
"""


RECOMMEND_UNHEARD_TOP_K_SQL = f"""
WITH ranked AS ({top_k_sql("listens_validation", 1 << 30)})
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY pos) AS INTEGER) AS pos, track_id, score
FROM ranked ANTI JOIN listens_train USING (user_id, track_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ranked.pos) <= 500
"""

RECOMMEND_TOP_K_SQL = top_k_sql("listens_validation", 500)
EXACT_TOP_K_SQL = top_k_sql("listens_test", 500)

QUERY_VECTORS_SQL = """
SELECT q.user_id, v.features
FROM (SELECT DISTINCT user_id FROM listens_test WHERE user_id IS NOT NULL) q LEFT JOIN user_vectors v USING (user_id)
"""

_SQUARES = "list_sum(list_transform(features, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))"

ITEM_NORMS_SQL = f"""
SELECT track_id, sqrt({_SQUARES}) AS norm, max(sqrt({_SQUARES})) OVER () AS max_norm FROM track_vectors
"""

AUGMENT_ITEMS_SQL = f"""
WITH n AS (SELECT track_id, {_as_double('features')} AS f, {_SQUARES} AS sq FROM track_vectors),
m AS (SELECT max(sqrt(sq)) AS mx FROM n)
SELECT track_id, list_append(f, sqrt(greatest(mx * mx - sq, 0.0))) AS features FROM n CROSS JOIN m
"""

AUGMENT_QUERIES_SQL = f"""
SELECT user_id, list_append({_as_double('features')}, CAST(0.0 AS DOUBLE)) AS features FROM user_vectors
"""

RANKED_LISTS_SQL = f"""
SELECT user_id, list(track_id ORDER BY pos) AS tracks FROM ({RECOMMEND_TOP_K_SQL}) GROUP BY user_id
"""

EVAL_USERS_SQL = "SELECT DISTINCT user_id FROM listens_validation WHERE user_id IS NOT NULL"

TRUTH_LISTS_SQL = """
SELECT user_id, list_sort(list(DISTINCT track_id)) AS tracks FROM listens_validation
WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY user_id
"""

PREDICTION_LABEL_PAIRS_SQL = f"""
SELECT t.user_id, COALESCE(r.tracks, CAST([] AS VARCHAR[])) AS predicted, t.tracks AS truth
FROM ({TRUTH_LISTS_SQL}) t LEFT JOIN ({RANKED_LISTS_SQL}) r USING (user_id)
"""


def average_precision_sql(ranked: str, relevant: str) -> str:
    """``user_id, ap`` for every user of ``relevant`` (distinct pairs) given ``ranked`` rows."""
    return f"""
WITH rel AS ({relevant}), ranked AS ({ranked}),
hits AS (SELECT user_id, pos, row_number() OVER (PARTITION BY user_id ORDER BY pos) AS n
         FROM ranked JOIN rel USING (user_id, track_id))
SELECT r.user_id, COALESCE(h.total, 0.0) / r.relevant AS ap
FROM (SELECT user_id, COUNT(*) AS relevant FROM rel GROUP BY user_id) r
LEFT JOIN (SELECT user_id, SUM(CAST(n AS DOUBLE) / pos) AS total FROM hits GROUP BY user_id) h USING (user_id)
"""


def mean_sql(ap: str) -> str:
    return f"SELECT COALESCE(avg(ap), 0.0) AS map, CAST(COUNT(*) AS BIGINT) AS users FROM ({ap})"


VALIDATION_PAIRS_SQL = """
SELECT DISTINCT user_id, track_id FROM listens_validation WHERE user_id IS NOT NULL AND track_id IS NOT NULL
"""

AVERAGE_PRECISION_SQL = average_precision_sql(RECOMMEND_TOP_K_SQL, VALIDATION_PAIRS_SQL)
MEAN_AVERAGE_PRECISION_SQL = mean_sql(AVERAGE_PRECISION_SQL)

TEST_TRUTH_SQL = """
SELECT DISTINCT user_id, track_id FROM listens_test
WHERE user_id IN (SELECT user_id FROM user_vectors) AND track_id IN (SELECT track_id FROM track_vectors)
"""

EVALUATE_MODEL_SQL = mean_sql(average_precision_sql(
    top_k_sql(f"({TEST_TRUTH_SQL})", 500), TEST_TRUTH_SQL))

RECOMMEND_WITH_TITLES_SQL = f"""
SELECT r.user_id, r.pos, r.track_id, r.score, c.title, c.artist_name
FROM ({top_k_sql('listens_validation', 10)}) r LEFT JOIN track_catalog c USING (track_id)
"""

POPULARITY_BASELINE_MAP_SQL = mean_sql(average_precision_sql(
    """SELECT v.user_id, p.pos, p.track_id
       FROM (SELECT DISTINCT user_id FROM listens_validation WHERE user_id IS NOT NULL AND track_id IS NOT NULL) v
       CROSS JOIN (SELECT track_id, row_number() OVER (ORDER BY listeners DESC, track_id) AS pos
                   FROM (SELECT track_id, COUNT(DISTINCT user_id) AS listeners FROM listens_train
                         WHERE track_id IS NOT NULL GROUP BY track_id)
                   QUALIFY pos <= 500) p""",
    VALIDATION_PAIRS_SQL))
