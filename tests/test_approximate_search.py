"""Approximate search with its defaults, and the play feed as a folder of parts."""

from pyspark.sql import functions as F

from sparkrec.plans import retrieval
from sparkrec.streaming import plays


def test_default_search_finds_most_of_the_exact_result(spark, data_root):
    folder = f"{data_root}/sf0.01"
    exact, found = retrieval.exact_top_k(spark, folder), retrieval.ann_top_k(spark, folder)
    queries = found.select("user_id").distinct()
    assert retrieval.recall(found, exact.join(queries, "user_id", "left_semi")).first()["recall"] >= 0.9


def test_feed_of_many_parts_is_read_whole(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/sf0.001/play_log.parquet")
    feed.repartition(3).write.parquet(f"{tmp_path}/play_log.parquet")
    read = []
    for folder in (f"{data_root}/sf0.001", str(tmp_path)):
        table = f"feed_{len(read)}"
        query = plays.feed_stream(spark, folder).groupBy().agg(F.count("*").alias("n")).writeStream.format("memory")
        query.queryName(table).outputMode("complete").trigger(availableNow=True).start().awaitTermination()
        read.append(spark.table(table).first()["n"])
    assert read == [feed.count()] * 2


def test_a_sweep_stores_one_row_for_each_listener(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    rows = retrieval.ann_sweep(spark, folder, grid=((2, (1, 2)),), k=20, folder=str(tmp_path)).collect()
    exact = spark.read.parquet(f"{tmp_path}/exact")
    assert exact.count() == retrieval.exact_top_k(spark, folder).select("user_id").distinct().count()
    assert {len(set(row["tracks"])) for row in exact.collect()} == {20}
    assert rows[1]["recall"] <= rows[2]["recall"] == 1.0 and rows[0]["map"] == rows[2]["map"]


def test_lists_without_any_found_track_count_in_the_recall(spark):
    exact = spark.createDataFrame([("a", [1, 2, 3, 4]), ("b", [1, 2]), ("c", [5])], "user_id string, tracks array<int>")
    found = spark.createDataFrame([("a", [4, 1, 9]), ("b", [])], "user_id string, tracks array<int>")
    assert retrieval.list_recall(found, exact) == 0.5 / 3
