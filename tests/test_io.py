import pytest
from pyspark.sql import functions as F

from sparkrec.sources.tables import SchemaError, Tables, read_triples
from sparkrec.sources.writers import write_clustered, write_parquet


def test_missing_and_mistyped_columns_are_named(spark, tmp_path):
    spark.createDataFrame([("a", 1)], "user_id string, count bigint").write.parquet(str(tmp_path / "bad1"))
    with pytest.raises(SchemaError, match="'track_id'"):
        read_triples(spark, str(tmp_path / "bad1"))
    spark.createDataFrame([("a", "1", "t")], "user_id string, count string, track_id string").write.parquet(
        str(tmp_path / "bad2"))
    with pytest.raises(SchemaError, match="'count'"):
        read_triples(spark, str(tmp_path / "bad2"))


def test_integer_counts_are_widened_and_extra_columns_ignored(spark, tmp_path):
    spark.createDataFrame([("a", 3, "t", 1.5)], "user_id string, count int, track_id string, extra double").write.parquet(
        str(tmp_path / "ok"))
    df = read_triples(spark, str(tmp_path / "ok"))
    assert df.schema.simpleString() == "struct<user_id:string,count:bigint,track_id:string>"


def test_writes_refuse_an_existing_folder(spark, tmp_path):
    df = spark.range(3)
    write_parquet(df, str(tmp_path / "t"))
    with pytest.raises(Exception):
        write_parquet(df, str(tmp_path / "t"))
    write_parquet(df, str(tmp_path / "t"), overwrite=True)
    with pytest.raises(Exception):
        write_clustered(df.withColumnRenamed("id", "user_id"), str(tmp_path / "t"), n_files=4)


def test_clustered_write_puts_each_listener_in_one_file(spark, data_root, tmp_path):
    train = Tables(spark, f"{data_root}/odd").train()
    out = write_clustered(train, str(tmp_path / "c"), n_files=32)
    written = spark.read.parquet(out).withColumn("f", F.input_file_name())
    per_user = written.groupBy("user_id").agg(F.count_distinct("f").alias("files")).collect()
    assert {r["files"] for r in per_user} == {1}
    assert written.count() == train.count()


def test_feed_and_vector_schemas_are_checked(spark, tmp_path):
    folder = tmp_path / "tables"
    spark.createDataFrame([(1, "u", "t", "2026-06-01", 5, "app", "2026-06-01")],
                          "event_id bigint, user_id string, track_id string, played_at string, ms_played bigint, "
                          "source string, ingested_at string").write.parquet(str(folder / "play_log.parquet"))
    spark.createDataFrame([("u", ["a"])], "user_id string, features array<string>").write.parquet(
        str(folder / "user_vectors.parquet"))
    tables = Tables(spark, str(folder))
    with pytest.raises(SchemaError, match="'played_at'"):
        tables.plays()
    with pytest.raises(SchemaError, match="'features'"):
        tables.user_vectors()
