"""Folded-in vectors solve their equation, on counts and vectors made up for the test."""

import numpy as np

from sparkrec.operators import fold_in as module
from sparkrec.plans import feed
from sparkrec.sources.models import FactorModel


def solved(counts, tracks, reg_param, alpha):
    """The vector of one listener (``counts`` by track)."""
    y = np.array(list(tracks.values()), float)
    left, right, n = y.T @ y, 0, 0
    for track, r in counts.items():
        if r and r > 0 and track in tracks:
            v = np.array(tracks[track], float)
            left, right, n = left + alpha * r * np.outer(v, v), right + (1 + alpha * r) * v, n + 1
    return np.linalg.solve(left + reg_param * n * np.eye(y.shape[1]), right) if n else None


def test_vectors_solve_the_equation(spark, monkeypatch):
    monkeypatch.setattr(module, "HEAVY", 5)  # so that one listener's rows are split
    draw = np.random.default_rng(1)
    tracks = {f"t{i}": draw.normal(size=4).astype(np.float32).tolist() for i in range(300)}
    counts = {f"u{u}": {f"t{i}": int(draw.integers(-1, 6)) for i in draw.integers(0, 320, 12)} for u in range(40)}
    counts["heavy"] = {f"t{i}": i % 7 for i in range(300)}
    rows = [(u, t, c) for u, own in counts.items() for t, c in own.items()]
    items = spark.createDataFrame(list(tracks.items()), "track_id string, features array<float>")
    found = module.fold_in(spark.createDataFrame(rows, "user_id string, track_id string, count long"), items, 0.3, 2.0)
    found = {r["user_id"]: r["features"] for r in found.collect()}
    expected = {u: x for u, own in counts.items() if (x := solved(own, tracks, 0.3, 2.0)) is not None}
    assert found.keys() == expected.keys()
    assert all(np.allclose(found[u], x) for u, x in expected.items())


def test_only_long_histories_pass_on_their_sums(spark, monkeypatch):
    monkeypatch.setattr(module, "HEAVY", 3)
    rows = [(f"u{u}", f"t{t}", 1) for u in range(40) for t in range(3)] + [("heavy", f"t{t}", 1) for t in range(100)]
    items = spark.createDataFrame([(f"t{t}", [1.0, float(t % 5)]) for t in range(100)], "track_id string, features array<float>")
    passed = spark.sparkContext.accumulator(0)
    whole = module._sums_by_user

    def counted(batches, row_sums, result, names):
        for batch in whole(batches, row_sums, result, names):
            if names[1] == "sums":
                passed.add(len(set(batch.column(0).to_pylist()) - {"heavy"}))
            yield batch

    monkeypatch.setattr(module, "_sums_by_user", counted)
    assert module.fold_in(spark.createDataFrame(rows, "user_id string, track_id string, count long"), items).count() == 41
    assert passed.value == 0


def test_refreshed_model_covers_old_and_new_listeners(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    users = feed.refresh_user_vectors(spark, base, str(tmp_path / "model"))
    old = spark.read.parquet(f"{base}/user_vectors.parquet")
    assert users.count() == users.select("user_id").distinct().count()
    assert old.join(users, "user_id", "left_anti").count() == 0
    assert {len(r["features"]) for r in users.collect()} == {20}
    saved = FactorModel.load(spark, str(tmp_path / "model"))
    assert saved.factors("user").count() == users.count()
    tracks = spark.read.parquet(f"{base}/track_vectors.parquet").select("track_id", "features")
    assert saved.factors("item").exceptAll(tracks).count() == 0
