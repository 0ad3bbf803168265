"""Classifiers on held-out labels, balanced shards, and the pipeline from end to end."""

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkrec.llm import packing, quality, sharding, toxicity
from sparkrec.llm.tables import read


def held_out_accuracy(spark, folder, scored, label):
    rows = scored.where("held_out").join(read(spark, folder, "labels"), "doc_id").select("predicted", label).collect()
    return np.mean([a == b for a, b in rows])


def test_toxicity_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert held_out_accuracy(spark, folder, toxicity.document_toxicity(spark, folder), "toxic") > 0.95


def test_quality_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    assert held_out_accuracy(spark, folder, quality.document_quality(spark, folder), "quality") > 0.95


def test_segments_are_maximal():
    scores = np.array([-1, 4, -5, 3, -1, 2, -9, 1, 0.5, -0.2], float)
    assert toxicity.segments(scores) == [(1, 2, 4.0), (3, 6, 4.0), (7, 9, 1.5)]
    assert toxicity.segments(np.array([])) == []


def test_segments_of_a_long_harmless_text_take_linear_time():
    scores, start = np.tile([0.5, -1.0], 50_000), time.process_time()
    assert toxicity.segments(scores) == [(i, i + 1, 0.5) for i in range(0, len(scores), 2)]
    assert time.process_time() - start < 5


def test_network_sees_all_of_a_long_text():
    model = quality.fit_filters([], np.array([]))
    text = "ab cd ef. " * 20_000
    whole = model.features(text + "\x01\x02\x03\x04\x05")
    assert np.all(whole[quality.FILTERS:] >= model.features(text)[quality.FILTERS:] - 1e-6)
    assert np.isfinite(model.features("")).all()


@pytest.mark.parametrize("more", range(1, 6))
def test_network_reads_texts_that_end_just_after_a_block(more):
    model = quality.fit_filters([], np.array([]))
    text = ("ab cd ef. " * 7_000)[:quality.BLOCK + more]
    data = quality.to_array(text.encode())
    strongest = model.responses(data[None], quality.repeats(data)[None])[0].max(axis=0)
    assert np.allclose(model.features(text)[quality.FILTERS:], np.maximum(strongest, 0), atol=1e-5)


def test_shards_are_equal_and_keep_copies_together(spark):
    rows = [(i, f"{i // 2} " + "word " * (i // 2 % 50), i) for i in range(3000)] + [(3000 + i, None, None) for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    placed = sharding.shard(df, 6).toPandas()
    sizes = placed.groupby("shard").agg({"size": "sum", "slot": ["min", "max", "nunique"], "doc_id": "count"})
    assert sizes["size", "sum"].max() < 1.05 * sizes["size", "sum"].min()
    assert (sizes["slot", "max"] + 1 == sizes["doc_id", "count"]).all() and (sizes["slot", "nunique"] == sizes["doc_id", "count"]).all()
    assert placed.groupby("text_crc32")["shard"].nunique().max() == 1
    assert sharding.shard(df.limit(0), 6).count() == 0


def test_a_group_of_copies_is_split_only_if_it_exceeds_a_shard(spark):
    texts = ["fills most of a shard " * 3] * 60 + [f"{i} some other text of its own" for i in range(300)] + ["larger than a shard"] * 900
    placed = sharding.shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).toPandas()
    groups = placed.groupby("text_crc32").agg({"shard": "nunique", "size": "sum"})
    share = placed["size"].sum() / 4
    assert (groups["shard"] <= np.ceil(groups["size"] / share)).all() and groups["size"].max() > share


def test_long_labelled_texts_are_learnt_from(spark, tmp_path):
    draw = np.random.default_rng(2)  # texts made up for the test
    texts = [" ".join(draw.choice(["fine", "good", "text"] if i % 2 else ["#x#", "$y$", "%z%"], 40 if i % 5 else 15_000)) for i in range(60)]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    long = [(i, i % 2) for i in range(0, 60, 5)]  # only long ones have labels
    spark.createDataFrame(long, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    model = quality.quality_model(spark, str(tmp_path))
    assert all((model.probability(t) > 0.5) == bool(i % 2) for i, t in enumerate(texts))


def test_shards_are_equal_in_tokens_of_texts_without_spaces(spark):
    texts = [f"{i:03}" + ("漢字かな" * 50 if i % 3 else "international" * 46 + "in") for i in range(120)]
    placed = sharding.shard(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 4).toPandas()
    ids_of = packing.word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    counts = np.array([len(ids) // 4 for ids in ids_of(texts)])
    assert (placed["tokens"] == counts[placed["doc_id"]]).all()
    tokens = np.bincount(placed["shard"], counts[placed["doc_id"]])
    assert tokens.max() < 1.05 * tokens.min()


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[2:4])
def test_stages_keep_one_copy_and_all_columns(spark, name, stage):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(1, text, None), (2, text, "a"), (3, None, None), (4, "another text altogether", "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, digest string")
    kept = stage(spark, df, "")
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_pipeline_packs_what_the_filters_keep(spark, data_root):
    folder = f"{data_root}/sf0.01"
    packed = corpus_pipeline.run(spark, folder)
    ids = packed.select("doc_id").distinct()
    marked = ids.join(read(spark, folder, "labels"), "doc_id").agg(F.avg("toxic"), F.avg("quality")).first()
    assert 500 < ids.count() < 1000 and marked[0] < 0.03 and marked[1] > 0.97
