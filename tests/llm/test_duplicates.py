"""Duplicates of texts, lines and vectors against brute force, on small rows made up for the test."""

import itertools
import random

import duckdb
import numpy as np
import pytest

from pyspark.sql import functions as F

from sparkrec.llm import digests, fingerprints, lines, vectors
from sparkrec.llm.components import connected_components
from sparkrec.session import new_work_dir


def smallest_reachable(nodes, linked):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in linked:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("distance,parts,joined,levels", [(3, 4, 1, 10), (5, 4, 1, 3), (3, 6, 3, 10), (3, 5, 3, 3)])
def test_fingerprint_groups_are_exact(spark, monkeypatch, distance, parts, joined, levels):
    monkeypatch.setattr(fingerprints, "BLOCK", 50)  # so that groups are split into blocks
    if levels != 10:
        deal = fingerprints.deal_to_branches
        monkeypatch.setattr(fingerprints, "deal_to_branches", lambda *args: deal(*args, levels))
    draw = random.Random(distance)
    centres = [draw.getrandbits(64) for _ in range(30)]
    prints = [c ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for c in centres for _ in range(8)]
    prints += [centres[0] ^ (1 << i) ^ (1 << j) for i in range(12) for j in range(i)] + [0, 0]
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    df = spark.createDataFrame(list(enumerate(signed)), "doc_id long, fingerprint long")
    near = [(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= distance]
    found = fingerprints.near_duplicate_groups(df, distance, parts, joined).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(range(len(prints)), near)


def test_more_fingerprints_are_searched_in_trees_of_more_bits():
    assert [fingerprints.parts_of_trees(10 ** n, 3) for n in (3, 6, 10, 12)] == [1, 1, 2, 3]


def test_fingerprint_of_few_or_no_words():
    assert fingerprints.fingerprint("") == fingerprints.fingerprint(" \n\t") == 0
    assert fingerprints.fingerprint("One Two") == fingerprints.fingerprint("one\ttwo ") != 0


def test_rows_of_a_very_common_text_stay_in_many_tasks(spark):
    rows = spark.range(0, 3_000, 1, 6).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'same', concat('text ', id)) AS text")
    found = digests.exact_duplicates(rows).withColumn("task", F.spark_partition_id()).toPandas()
    common = found[found.group_size > 1]
    assert len(found) == 3_000 and len(common) == 1_000 and set(common.keep_id) == {0}
    assert common.task.nunique() > 1


def test_digests_match_sql_on_odd_rows(spark, data_root):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{data_root}/odd/documents.parquet'")
    found = digests.document_duplicates(spark, f"{data_root}/odd").collect()
    assert sorted(map(tuple, found)) == sorted(con.sql(digests.DOCUMENT_DUPLICATES_SQL).fetchall())


def test_index_remembers_earlier_data(spark):
    folder = new_work_dir(spark, "index")
    rows = lambda *x: digests.digests(spark.createDataFrame(x, "doc_id long, text string"))
    first = digests.DigestIndex(spark, folder, 4).deduplicate(rows((5, "a b"), (6, "ab"), (7, None), (8, " ")))
    assert {r.doc_id: r.keep_id for r in first.collect()} == {5: 5, 6: 5, 7: 8, 8: 8}
    again = digests.DigestIndex(spark, folder, 4)
    assert {r.doc_id: r.keep_id for r in again.deduplicate(rows((1, "a  b"), (2, "new"))).collect()} == {1: 5, 2: 2}
    assert again.table().count() == 3


@pytest.mark.parametrize("common", [1, 1_000])  # no repeated line counts as common, or each
def test_lines_one_edit_from_an_earlier_line_go(spark, monkeypatch, common):
    monkeypatch.setattr(lines, "COMMON", common)
    base = "the quick brown fox jumps"
    text = "\n".join([base, "", base.replace("fox", "fix"), base + "!", base[1:], base.replace("quick", "quack") + "!", "short", ""])
    rows = [(2, text, "x"), (1, "short\nshorn", None), (3, None, None), (4, base, None)]
    found = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in
             lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string, line string")).collect()}
    assert found == {1: ("short\nshorn", 2, 0), 2: (f"{base}\n\n", 8, 5), 3: ("", 1, 0), 4: ("", 1, 1)}


def test_vector_links_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(12, 16))
    made = [(c + draw.normal(scale=0.1, size=16)).tolist() for c in centres for _ in range(12)]
    made += [made[0], made[0], [0.0] * 16, [float("nan")] * 16, None, [None] * 16, []]
    labels = [i % 2 for i in range(144)] + [0, 1, 0, 0, 0, 0, 0]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(
        [(i, v, g) for i, (v, g) in enumerate(zip(made, labels))], "vec_id long, embedding array<double>, label int")).collect()
    unit = np.array([np.divide(v, np.linalg.norm(v)) for v in made[:146]])
    close = [(i, j) for i, j in zip(*np.nonzero(np.triu(unit @ unit.T >= 0.98, 1))) if labels[i] == labels[j]]
    groups = smallest_reachable(range(len(made)), [(int(i), int(j)) for i, j in close])
    assert len(close) > 50
    for r in found:
        assert (r.n_links, r.component_id, r.kept) == (sum(r.vec_id in x for x in close), groups[r.vec_id], groups[r.vec_id] == r.vec_id)


def test_vector_links_of_a_group_cut_into_cells_are_those_of_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 8)
    assert vectors.cuts_and_trials(3_000, 0.98, 1e-9, 8)[0] > 0
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(750, 24))
    made = (np.repeat(centres, 4, axis=0) + draw.normal(scale=0.1, size=(3_000, 24)))
    found = vectors.near_duplicate_vectors(spark.createDataFrame(
        [(i, v.tolist(), 1) for i, v in enumerate(made)], "vec_id long, embedding array<double>, label int")).collect()
    unit = made / np.linalg.norm(made, axis=1, keepdims=True)
    close = np.argwhere(np.triu(unit @ unit.T >= 0.98, 1)).tolist()
    groups, links = list(range(len(made))), np.bincount(np.ravel(close), minlength=len(made))
    for _ in range(4):
        for a, b in close:
            groups[a] = groups[b] = min(groups[a], groups[b])
    assert len(close) > 1_000
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (links[i], groups[i]) for i in range(len(made))}


def test_copies_of_a_vector_hardly_grow_with_its_group():
    trials = [vectors.cuts_and_trials(10 ** n, 0.98, 1e-9, vectors.BLOCK)[1] for n in (3, 6, 9, 12)]
    assert trials[0] == 1 and trials == sorted(trials) and trials[-1] < 400


def test_lines_of_documents_with_equal_ids_are_kept_apart(spark):
    rows = [(1, "alpha line one\nbeta"), (2, "gamma\nalpha line one\ndelta"), (2, "epsilon\nzeta\nbeta"), (3, "eta\ntheta"), (3, "eta\ntheta")]
    found = lines.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text) for r in found) == [
        (1, "alpha line one\nbeta"), (2, "epsilon\nzeta"), (2, "gamma\ndelta"), (3, "eta\ntheta"), (3, "eta\ntheta")]
