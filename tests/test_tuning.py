import datetime as dt
import math
import pathlib
import threading
from sparkrec.plans.trial_log import upsert_log


def test_trial_log_upsert_keeps_latest(spark, tmp_path):
    schema = ("run_name string, trial int, variant string, rank int, reg_param double, alpha double, max_iter int, "
              "map double, seconds double, finished_at timestamp")
    t0 = dt.datetime(2026, 1, 1)
    first = spark.createDataFrame([("r", 0, "raw", 10, 0.1, 1.0, 10, 0.01, 5.0, t0),
                                   ("r", 1, "raw", 20, 0.1, 1.0, 10, None, None, t0)], schema)
    upsert_log(spark, first, None, str(tmp_path / "v1"))
    again = spark.createDataFrame([("r", 1, "raw", 20, 0.1, 1.0, 10, 0.03, 6.0, t0 + dt.timedelta(hours=1))], schema)
    merged = upsert_log(spark, again, str(tmp_path / "v1"), str(tmp_path / "v2")).orderBy("trial").collect()
    assert [(r["trial"], r["map"]) for r in merged] == [(0, 0.01), (1, 0.03)]


def listening(spark, tmp_path):
    """Listening rows made up for the tests."""
    rows = [(f"u{u}", 1 + j % 3, f"t{(u % 5) * 6 + j}") for u in range(60) for j in range(6)]
    for name, part in (("train", rows), ("validation", rows[::6])):
        spark.createDataFrame(part, "user_id string, count int, track_id string").write.parquet(f"{tmp_path}/listens_{name}.parquet")
    return str(tmp_path)
