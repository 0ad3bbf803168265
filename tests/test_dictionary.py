from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from sparkrec.operators.dictionary import encode, fit_dictionary, index_in_order


def test_fixture_order_and_skip(spark):
    train = spark.createDataFrame([(x,) for x in ["b", "a", "c", "c", None, "B"]], "user_id string")
    d = {r["user_id"]: r["idx"] for r in fit_dictionary(train, "user_id").collect()}
    assert d == {"c": 0, "B": 1, "a": 2, "b": 3}
    items = spark.createDataFrame([("t", 0, 1)], "track_id string, idx int, freq bigint")
    rows = spark.createDataFrame([(u, "t", 1) for u in ["a", "z", None]], "user_id string, track_id string, count bigint")
    out = encode(rows, fit_dictionary(train, "user_id"), items).collect()
    assert [(r["user_idx"], r["item_idx"]) for r in out] == [(2, 0)]


def test_dense_bijection_over_many_partitions(spark):
    # made-up ids with many ties, including case and trailing-space variants
    ids = [f"id{i % 311}" for i in range(5000)] + ["X", "x", "x ", "é"]
    df = spark.createDataFrame([(v,) for v in ids], "v string").repartition(9)
    d = fit_dictionary(df, "v").collect()
    assert sorted(r["idx"] for r in d) == list(range(len(d)))
    order = sorted(d, key=lambda r: (-r["freq"], r["v"].encode("utf-8")))
    assert [r["idx"] for r in order] == list(range(len(d)))


def test_matches_string_indexer(spark, data_root):
    train = spark.read.parquet(f"{data_root}/sf0.01/listens_train.parquet").where(F.col("track_id").isNotNull())
    ours = {r["track_id"]: r["idx"] for r in fit_dictionary(train, "track_id").collect()}
    model = StringIndexer(inputCol="track_id", outputCol="i", stringOrderType="frequencyDesc").fit(train)
    theirs = {label: i for i, label in enumerate(model.labels)}
    assert ours == theirs


def test_index_in_order_with_more_partitions_than_rows(spark):
    df = spark.createDataFrame([(3,), (1,), (2,)], "v int")
    out = index_in_order(df, [F.col("v").asc()], partitions=16).orderBy("v").collect()
    assert [r["idx"] for r in out] == [0, 1, 2]
