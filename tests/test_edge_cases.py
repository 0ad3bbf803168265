"""Jobs on small made-up tables that exercise empty inputs, zero vectors and ties."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sparkrec.plans import prepare, retrieval

TRIPLES = pa.schema([("user_id", pa.string()), ("count", pa.int64()), ("track_id", pa.string())])
VECTORS_U = pa.schema([("user_id", pa.string()), ("features", pa.list_(pa.float32()))])
VECTORS_T = pa.schema([("track_id", pa.string()), ("features", pa.list_(pa.float32()))])


def write_tables(folder, train, validation, test, users, tracks):
    folder.mkdir()
    pq.write_table(pa.Table.from_pylist(train, TRIPLES), str(folder / "listens_train.parquet"))
    pq.write_table(pa.Table.from_pylist(validation, TRIPLES), str(folder / "listens_validation.parquet"))
    pq.write_table(pa.Table.from_pylist(test, TRIPLES), str(folder / "listens_test.parquet"))
    pq.write_table(pa.Table.from_pylist(users, VECTORS_U), str(folder / "user_vectors.parquet"))
    pq.write_table(pa.Table.from_pylist(tracks, VECTORS_T), str(folder / "track_vectors.parquet"))
    return str(folder)


def row(u, c, t):
    return {"user_id": u, "count": c, "track_id": t}


@pytest.fixture
def small(tmp_path):
    # made-up listeners and tracks: "zero" has an all-zero vector, "ghost" has none
    tracks = [{"track_id": t, "features": f} for t, f in
              [("TB", [1.0, 0.0]), ("TA", [1.0, 0.0]), ("TC", [0.0, 1.0])]]
    users = [{"user_id": "u1", "features": [1.0, 0.0]}, {"user_id": "zero", "features": [0.0, 0.0]}]
    train = [row("u1", 3, "TA"), row("zero", 1, "TB"), row("ghost", 2, "TC")]
    validation = [row("u1", 0, "TC"), row("u1", None, "TA"), row("zero", 5, "TA"), row("ghost", 1, "TB"),
                  row("u1", 1, None)]
    test = [row("zero", 1, "TC")]
    return write_tables(tmp_path / "small", train, validation, test, users, tracks)


def test_more_results_than_tracks_and_ties(spark, small):
    got = retrieval.recommend_top_k(spark, small).orderBy("user_id", "pos").collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r["user_id"], []).append((r["track_id"], r["score"]))
    assert by_user["u1"] == [("TA", 1.0), ("TB", 1.0), ("TC", 0.0)]
    assert by_user["zero"] == [("TA", 0.0), ("TB", 0.0), ("TC", 0.0)]
    assert "ghost" not in by_user


def test_listener_without_vector_scores_zero_and_stays_in_mean(spark, small):
    ap = {r["user_id"]: r["ap"] for r in retrieval.average_precision(spark, small).collect()}
    assert ap["ghost"] == 0.0
    assert ap["u1"] == pytest.approx((1 / 1 + 2 / 3) / 2)
    assert ap["zero"] == 1.0
    out = retrieval.mean_average_precision(spark, small).first()
    assert out["users"] == 3 and out["map"] == pytest.approx((ap["u1"] + 1.0) / 3)


def test_empty_validation_gives_zero(spark, tmp_path):
    folder = write_tables(tmp_path / "empty", [row("u1", 1, "TA")], [], [],
                          [{"user_id": "u1", "features": [1.0]}], [{"track_id": "TA", "features": [1.0]}])
    out = retrieval.mean_average_precision(spark, folder).first()
    assert (out["map"], out["users"]) == (0.0, 0)
    assert retrieval.popularity_baseline_map(spark, folder).first()["users"] == 0
    sizes = {r["split"]: r for r in prepare.split_sizes(spark, folder).collect()}
    assert sizes["validation"]["raw_rows"] == 0 and sizes["test"]["encoded_rows"] == 0
    profile = {r["split"]: r for r in prepare.interaction_profile(spark, folder).collect()}
    assert profile["validation"]["rows"] == 0 and profile["train"]["rows"] == 1


def test_evaluate_model_on_known_pairs_only(spark, small):
    out = retrieval.evaluate_model(spark, small).first()
    assert out["users"] == 1 and out["map"] == pytest.approx(1 / 3)
