import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sparkrec.plans import feed
from sparkrec.sources.play_counts import PlayCounts
from sparkrec.streaming import plays as streaming


def split_feed(data_root, folder):
    table = pq.read_table(f"{data_root}/sf0.01/play_log.parquet")
    half = table.num_rows // 2
    folder.mkdir()
    return table.slice(0, half), table.slice(half)


def test_merging_survives_a_stop_and_a_repeated_feed(spark, data_root, tmp_path, monkeypatch):
    base = f"{data_root}/odd"
    old = feed.old_counts(spark.read.parquet(f"{base}/listens_train.parquet"))
    log = spark.read.parquet(f"{base}/play_log.parquet")
    expected = feed.merge_play_counts_into_train(spark, base)
    store = PlayCounts(spark, str(tmp_path / "counts")).start(old)

    def stop(self, number, folder):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(PlayCounts, "_commit", stop)
        with pytest.raises(InterruptedError):
            store.merge(log)
    assert store.counts().exceptAll(old.select("user_id", "count", "track_id")).isEmpty()
    half = log.where("event_id % 2 = 0")
    for part in (half, log, half):
        store.merge(part)
    assert store.counts().exceptAll(expected).isEmpty() and expected.exceptAll(store.counts()).isEmpty()


def test_an_earlier_arrival_in_a_later_batch_replaces_the_stored_one(spark, tmp_path):
    # Play events made up for the test; each file is a batch.
    def at(hour):
        return dt.datetime(2026, 6, 1, hour)

    def row(event, hour, source):
        return event, "u", "t", at(1), 10, source, at(hour)

    batches = [[row(1, 5, "late"), row(2, 4, "only")], [row(1, 2, "earlier"), row(1, 3, "no"), row(3, 9, "late")],
               [row(1, 1, "earliest"), row(2, 6, "no"), row(3, 9, "late")]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, streaming.PLAY_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed/{i}.parquet")
        stream = streaming.play_stream(spark, f"{tmp_path}/feed/*.parque[t]")
        clean, _ = streaming.ingest(stream, f"{tmp_path}/out")
    found = streaming.read_clean(spark, clean).orderBy("event_id").collect()
    assert [(r["event_id"], r["source"]) for r in found] == [(1, "earliest"), (2, "only"), (3, "late")]
    assert spark.read.parquet(clean).count() == 3  # so that running counts see each event once


def test_events_behind_the_watermark_are_in_the_side_table_and_all_others_in_a_count(spark, tmp_path):
    # Play events made up for the test; each file is a batch, and the third brings two hours that are already closed.
    def row(event, hour):
        played = dt.datetime(2026, 6, 1, hour, 30)
        return event, f"u{event}", "t", played, 10, "app", played

    for i, rows in enumerate([[row(1, 1), row(2, 2)], [row(3, 12)], [row(4, 1), row(5, 3), row(6, 11)], [row(7, 20)]]):
        spark.createDataFrame(rows, streaming.PLAY_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/feed/{i}.parquet")
        events = streaming.play_stream(spark, f"{tmp_path}/feed/*.parque[t]")
        hours, late, query = streaming.hourly_plays(events, f"{tmp_path}/out")
    behind = streaming.behind_watermark(spark, f"{tmp_path}/out")
    assert sorted(r.event_id for r in behind.collect()) == [4, 5] and spark.read.parquet(late).isEmpty()
    emitted = spark.read.schema(streaming.HOURS_SCHEMA).parquet(hours)
    everything = spark.read.schema(streaming.PLAY_SCHEMA).parquet(f"{tmp_path}/feed/*.parquet")
    counted = everything.join(behind.select("event_id"), "event_id", "left_anti")
    got = emitted.unionByName(streaming.close_open_hours(counted, emitted, streaming.watermark_of(query)))
    assert got.exceptAll(streaming.hourly_counts(counted)).isEmpty() and got.agg(F.sum("plays")).first()[0] == 5
