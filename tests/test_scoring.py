import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkrec.operators import cells, scoring
from sparkrec.operators.scoring import blocked_top_k
from sparkrec.plans import retrieval


def brute(users, items, k):
    out = {}
    for uid, u in users:
        scores = [(-(float(np.dot(np.float64(u), np.float64(v)))), iid) for iid, v in items]
        out[uid] = [iid for _, iid in sorted(scores)[:k]]
    return out


def frames(spark, users, items):
    u = spark.createDataFrame([(a, [float(x) for x in b]) for a, b in users], "user_id string, features array<float>")
    i = spark.createDataFrame([(a, [float(x) for x in b]) for a, b in items], "track_id string, features array<float>")
    return u, i


def ranked(df):
    got = {}
    for r in df.orderBy("user_id", "pos").collect():
        got.setdefault(r["user_id"], []).append(r["track_id"])
    return got


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    # made-up vectors: integers make exact score ties common; one zero user, one zero item
    users = [(f"u{i:03d}", rng.integers(-2, 3, size=4).astype(np.float32)) for i in range(60)]
    users.append(("zero", np.zeros(4, dtype=np.float32)))
    items = [(f"t{i:04d}", rng.integers(-2, 3, size=4).astype(np.float32)) for i in range(300)]
    items.append(("tzero", np.zeros(4, dtype=np.float32)))
    return users, items


@pytest.mark.parametrize("k", [1, 7, 50, 500])
def test_exact_matches_brute_force_with_ties(spark, vectors, k):
    users, items = vectors
    u, i = frames(spark, users, items)
    assert ranked(blocked_top_k(u, i, k)) == brute(users, items, k)


def test_small_blocks_give_the_same_answer(spark, vectors):
    users, items = vectors
    u, i = frames(spark, users, items)
    got = ranked(blocked_top_k(u, i, 20, item_block_bytes=2000, query_block_rows=7, broadcast_bytes=0))
    assert got == brute(users, items, 20)


def test_probing_every_cell_is_exact_and_recall_grows(spark, vectors):
    users, items = vectors
    u, i = frames(spark, users[:-1], items)
    aug_items = cells.augment_items(i)
    aug_users = cells.augment_queries(u)
    index = cells.build_index(aug_items, 6, seed=3)
    exact = ranked(blocked_top_k(aug_users, aug_items, 25))
    full = cells.search(aug_users, aug_items, index, 25, n_probe=6)
    assert ranked(full) == exact
    recalls = []
    for probe in (1, 2, 4, 6):
        got = ranked(cells.search(aug_users, aug_items, index, 25, n_probe=probe))
        recalls.append(np.mean([len(set(got.get(q, [])) & set(e)) / len(e) for q, e in exact.items()]))
    assert recalls == sorted(recalls) and recalls[-1] == 1.0


def test_augmented_items_share_one_norm(spark, vectors):
    _, items = vectors
    _, i = frames(spark, [], items)
    norms = [float(np.linalg.norm(r["features"])) for r in cells.augment_items(i).collect()]
    assert max(norms) - min(norms) < 1e-9


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 28])
def test_scoring_is_spread_over_tasks(spark, vectors, broadcast_bytes):
    users, items = vectors
    u, i = frames(spark, [(f"{name}/{n}", v) for name, v in users for n in range(4)], items)
    found = blocked_top_k(u, i, 5, broadcast_bytes=broadcast_bytes).withColumn("task", F.spark_partition_id())
    assert found.select("task").distinct().count() > 1
    assert ranked(found) == brute([(r["user_id"], r["features"]) for r in u.collect()], items, 5)


@pytest.mark.parametrize("item_block_bytes", [2000, 1 << 26])
def test_excluded_items_leave_before_the_cut(spark, vectors, item_block_bytes):
    users, items = vectors
    u, i = frames(spark, users, items)
    draw = np.random.default_rng(3)
    out = {name: {items[x][0] for x in draw.integers(0, len(items), 40)} for name, _ in users[::2]} | {"u001": {t for t, _ in items[:-3]}}
    pairs = spark.createDataFrame([(name, t) for name, tracks in out.items() for t in [*tracks, "unknown"]], "user_id string, track_id string")
    found = ranked(blocked_top_k(u, i, 20, exclude=pairs.union(pairs), item_block_bytes=item_block_bytes))
    everything = brute(users, items, len(items))
    assert found == {name: [t for t in full if t not in out.get(name, ())][:20] for name, full in everything.items()}


@pytest.mark.parametrize("shared", [True, False])
def test_wanted_pairs_keep_their_places(spark, vectors, shared, monkeypatch):
    if not shared:  # a checkpoint folder that the machines do not mount
        monkeypatch.setattr(scoring, "mounted", lambda *_: None)
    users, items = vectors
    u, i = frames(spark, users, items)
    draw = np.random.default_rng(4)
    wanted = {(name, items[x][0]) for name, _ in users[::2] for x in draw.integers(0, len(items), 40)}
    pairs = spark.createDataFrame([*wanted, ("unknown", "t0001"), ("u001", "unknown")], "user_id string, track_id string")
    found = blocked_top_k(u, i, 50, only=pairs.union(pairs), item_block_bytes=2000)
    want = {(name, at, t) for name, top in brute(users, items, 50).items() for at, t in enumerate(top, 1) if (name, t) in wanted}
    assert sorted((r["user_id"], r["pos"], r["track_id"]) for r in found.collect()) == sorted(want)
    assert ranked(blocked_top_k(u, i, 20, item_block_bytes=2000, broadcast_bytes=0)) == brute(users, items, 20)


def test_sweep_laws(spark, data_root):
    rows = retrieval.ann_sweep(spark, f"{data_root}/sf0.01", grid=((8, (2, 4, 8)),), k=50).collect()
    exact = [r for r in rows if r["n_cells"] == 1][0]
    sweep = sorted((r for r in rows if r["n_cells"] == 8), key=lambda r: r["n_probe"])
    assert exact["recall"] == 1.0
    assert all(0.0 <= r["recall"] <= 1.0 for r in sweep)
    assert [r["recall"] for r in sweep] == sorted(r["recall"] for r in sweep)
    assert sweep[-1]["recall"] == 1.0 and sweep[-1]["map"] == pytest.approx(exact["map"], abs=1e-9)


@pytest.mark.parametrize("shared", [True, False])
def test_lists_hold_the_ranked_items_of_each_query(spark, vectors, shared, monkeypatch):
    if not shared:
        monkeypatch.setattr(scoring, "mounted", lambda *_: None)
    users, items = vectors
    found = blocked_top_k(*frames(spark, users, items), 20, lists=True, item_block_bytes=2000).collect()
    assert {r["user_id"]: r["tracks"] for r in found} == brute(users, items, 20)
