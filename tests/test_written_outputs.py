"""What the writing jobs leave on storage, beyond the rows they return."""

from pyspark.sql import functions as F

from sparkrec.plans import prepare
from sparkrec.sources.tables import Tables


def test_validation_report_balances(spark, data_root, tmp_path):
    base = f"{data_root}/odd"
    out = str(tmp_path / "validated")
    quarantine = prepare.validate_interactions(spark, base, out=out)
    report = {r["split"]: r for r in spark.read.parquet(f"{out}/report").collect()}
    raw = {r["split"]: r["count"] for r in Tables(spark, base).all_splits().groupBy("split").count().collect()}
    held = {r["split"]: r["count"] for r in quarantine.groupBy("split").count().collect()}
    for split, rows_in in raw.items():
        assert report[split]["rows_in"] == rows_in
        assert report[split]["clean_rows"] + report[split]["quarantined_rows"] == rows_in
        assert report[split]["quarantined_rows"] == held.get(split, 0)
    clean = spark.read.parquet(f"{out}/rows/split=train/status=clean")
    assert clean.where(F.col("user_id").isNull() | F.col("count").isNull() | (F.col("count") < 0)).count() == 0


def test_each_variant_table_is_clustered_by_listener(spark, data_root, tmp_path):
    out = str(tmp_path / "variants")
    prepare.count_variants(spark, f"{data_root}/sf0.01", n_files=8, out=out)
    for variant in ("drop1", "drop2", "drop3", "log2"):
        table = spark.read.parquet(f"{out}/variant={variant}").withColumn("_f", F.input_file_name())
        files = table.groupBy("user_id").agg(F.count_distinct("_f").alias("n")).agg(F.max("n")).first()[0]
        assert files == 1


def test_encode_job_saves_dictionaries_and_sizes(spark, data_root, tmp_path):
    out = str(tmp_path / "encoded")
    encoded = prepare.encode_splits(spark, f"{data_root}/sf0.01", out=out)
    users = spark.read.parquet(f"{out}/user_dictionary")
    assert users.columns == ["id", "idx", "freq"]
    n = users.count()
    assert users.agg(F.min("idx"), F.max("idx")).first() == (0, n - 1)
    sizes = {r["split"]: r["encoded_rows"] for r in spark.read.parquet(f"{out}/sizes").collect()}
    assert sizes == {r["split"]: r["count"] for r in encoded.groupBy("split").count().collect()}
