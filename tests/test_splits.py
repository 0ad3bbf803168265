"""Splits of a listening log: every pair once, held-out listeners in both parts."""

from pyspark.sql import functions as F

from sparkrec.plans import splits
from sparkrec.sources.tables import Tables


def test_log_is_split_whole(spark, tmp_path, data_root):
    rows = splits.split_histories(spark, f"{data_root}/odd", str(tmp_path / "out")).collect()
    first = {}
    for r in Tables(spark, f"{data_root}/odd").plays().collect():
        if r["user_id"] is not None and r["track_id"] is not None:
            if r["event_id"] not in first or r["ingested_at"] < first[r["event_id"]]["ingested_at"]:
                first[r["event_id"]] = r
    want = {}
    for r in first.values():
        want[r["user_id"], r["track_id"]] = want.get((r["user_id"], r["track_id"]), 0) + 1
    assert len(rows) == len(want) and {(r["user_id"], r["track_id"]): r["count"] for r in rows} == want
    assert Tables(spark, str(tmp_path / "out")).train().count() == sum(r["split"] == "train" for r in rows)


def test_held_out_listeners_keep_some_tracks(spark):
    # Listener n has n % 4 + 1 tracks; made up for the test.
    pairs = spark.range(8_000).select(F.col("id").cast("string").alias("user_id"), F.explode(
        F.sequence(F.lit(0), (F.col("id") % 4).cast("int")).cast("array<string>")).alias("track_id"))
    found = splits.assign_splits(pairs).groupBy("user_id").agg(F.collect_set("split").alias("splits"), F.count("*").alias("n")).collect()
    held = [r for r in found if r["splits"] != ["train"]]
    assert all("train" in r["splits"] and len(r["splits"]) == 2 and r["n"] > 1 for r in held)
    for split, share in (("validation", splits.VALIDATION), ("test", splits.TEST)):
        expected = 6_000 * share
        assert abs(sum(split in r["splits"] for r in held) - expected) <= 4 * expected ** 0.5 + 1
