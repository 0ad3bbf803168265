"""Estimated vectors of new tracks, and songs with several catalog entries, on rows made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from sparkrec.operators import cold_start
from sparkrec.plans import catalog

TRACK = "track_id string, title string, artist_name string, release string, year int, duration double"


def cosines(found, true):
    return np.mean([np.dot(found[t], true[t]) / np.linalg.norm(found[t]) / np.linalg.norm(true[t]) for t in true])


def test_new_tracks_get_their_artists_taste(spark):
    draw = np.random.default_rng(3)
    taste = draw.normal(size=(20, 20))
    rows = [(f"t{a}-{i}", "x", f"Artist {a}" if i % 2 else f" artist {a} ", [None, "r1", "r2"][draw.integers(3)],
             int(draw.choice([0, 1970, 2005])), [None, 200.0, float("nan")][draw.integers(3)])
            for a in range(20) for i in range(60)]
    tracks = spark.createDataFrame(rows, TRACK)
    vectors = {f"t{a}-{i}": taste[a].tolist() for a in range(20) for i in range(50)}
    known = tracks.join(spark.createDataFrame(list(vectors.items()), "track_id string, features array<float>"), "track_id")
    new = tracks.join(known, "track_id", "left_anti")
    found = {r["track_id"]: r["features"] for r in cold_start.estimate_vectors(known, new, 20).collect()}
    assert len(found) == 200 and all(np.isfinite(v).all() for v in found.values())
    assert cosines(found, {t: taste[int(t[1:].split("-")[0])] for t in found}) > 0.9


def test_odd_metadata_and_no_known_tracks(spark):
    rows = [("a", "", "Someone", None, 0, None), ("b", "", "someone ", None, 0, None), ("c", "t", "", "", 1999, 0.0)]
    tracks = spark.createDataFrame(rows, TRACK)
    known = tracks.withColumn("features", F.array(F.lit(1.0), F.lit(2.0)))
    found = {r["track_id"]: r["features"] for r in cold_start.estimate_vectors(known, tracks, 2).collect()}
    assert found["a"] == found["b"] and len(found) == 3
    empty = cold_start.estimate_vectors(known.limit(0), tracks, 2).collect()
    assert [r["features"] for r in empty] == [[0.0, 0.0]] * 3


def test_every_missing_track_gets_a_vector_and_a_report(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.01"
    found = catalog.cold_start_tracks(spark, base, str(tmp_path / "work"))
    tracks, vectors = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("track_catalog", "track_vectors"))
    missing = tracks.join(vectors, "track_id", "left_anti")
    assert found.count() == missing.count() == found.join(missing, "track_id").count() > 0
    assert found.where("size(features) <> 20 OR exists(features, x -> x IS NULL OR isnan(x))").isEmpty()
    report = spark.read.parquet(str(tmp_path / "work" / "held_out")).first()
    assert report["tracks"] > 0 and 0 < report["estimated_map"] <= 1 and 0 < report["true_map"] <= 1


def test_entries_of_a_song_share_its_most_heard_id(spark):
    rows = [("b", " Song", "Ann", None, 0, None), ("a", "song", "ann ", None, 0, None), ("c", "SONG", "Bob", None, 0, None),
            ("d", " ", "Ann", None, 0, None), ("e", "", "Ann", None, 0, None)]
    pairs = spark.createDataFrame([("u", "b"), ("v", "b"), ("u", "a")], "user_id string, track_id string")
    ids = catalog.main_track_ids(spark.createDataFrame(rows, TRACK), pairs).collect()
    assert {r["track_id"]: r["main_id"] for r in ids} == {"a": "b", "b": "b", "c": "c", "d": "d", "e": "e"}
