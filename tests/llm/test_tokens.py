"""Token ids, counts and packing against the tokenizer libraries, on odd texts made up for the test."""

import os
import random

import numpy as np
import pytest

from sparkrec.llm import byte_pairs, packing, token_counts
from sparkrec.llm.chunks import PATTERN, cut, whole

ODD = ["", " ", "\n\n", "a\tb  c\r\nd  \n e ", "it's we're  ''s", "é ́a 漢字 かな 🙂", "1234 56", "a" * 300, "x <|endoftext|> y"]


def texts(letters, count=400):
    draw = random.Random(4)
    return ODD + ["".join(draw.choices(letters, k=draw.randint(1, 14))) for _ in range(count)]


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


def test_chunks_join_to_the_text():
    for text in texts(" \n\tab'1!"):
        assert "".join(map(whole, cut(text))) == text


def test_byte_pairs_match_tiktoken_and_decode_to_the_text(folder):
    import tiktoken

    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    ranks = {token: i for i, token in enumerate(byte_pairs.read_ranks(path))}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    made, encoded = texts(" \n\tab'rels1!é漢"), byte_pairs.encoder(path)
    for text, ids in zip(made, encoded(made)):
        assert memoryview(ids).cast("I").tolist() == library.encode_ordinary(text), text
        assert byte_pairs.decoder(path)(ids) == text.encode()


def test_every_prefix_has_the_tokenizers_count(folder):
    from tokenizers import Tokenizer

    path = f"{folder}/byte_bpe_50k.json"
    library, made = Tokenizer.from_file(path), texts(" \n\tab'rels1!é漢", 150)
    for text, steps in zip(made, token_counts.prefix_counter(path)(made)):
        counts = np.cumsum([0, *np.frombuffer(steps, "<i2")]).tolist()
        assert counts == [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)], text


def test_budgets_are_answered_from_steps(spark, folder):
    df = spark.createDataFrame([(1, "one two three four"), (2, None), (2, "")], "doc_id long, text string")
    counts = token_counts.prefix_token_counts(df, f"{folder}/byte_bpe_50k.json")
    answers = counts.selectExpr("*", "2L AS budget").select(
        "doc_id", "n_tokens", token_counts.longest_prefix("steps", "budget").alias("fits"),
        token_counts.tokens_before("steps", "fits").alias("used")).collect()
    assert sorted(map(tuple, answers)) == [(1, 4, 7, 2), (2, 0, 0, 0), (2, 0, 0, 0)]


def test_words_match_the_tokenizer(folder):
    from tokenizers import Tokenizer

    path = f"{folder}/word_bpe_49k.json"
    library, made = Tokenizer.from_file(path), texts(" \nab'sS1!é́İΣ漢<|>.,\x1c")
    for text, ids in zip(made, packing.word_encoder(path)(made)):
        assert memoryview(ids).cast("I").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_packing_places_everything_once_and_wastes_little(spark, folder):
    lengths = np.random.default_rng(1).integers(1, 101, 3000)
    sequence, offset = packing.sum_of_squares(lengths, 100)
    for s in np.unique(sequence):
        own = np.argsort(offset[sequence == s])
        ends = np.cumsum(lengths[sequence == s][own])
        assert ends[-1] <= 100 and offset[sequence == s][own].tolist() == [0, *ends[:-1]]
    assert sequence.max() + 1 <= 1.03 * lengths.sum() / 100 + 1

    df = spark.createDataFrame([(1, "word " * 5000, "x"), (2, None, "x"), (3, "", None)], "doc_id long, text string, length string")
    rows = packing.packed_sequences(df, folder).collect()
    assert sorted((r.doc_id, r.piece, r.start, r.length) for r in rows) == [
        (1, 0, 0, 2048), (1, 1, 2048, 2048), (1, 2, 4096, 905), (2, 0, 0, 1), (3, 0, 0, 1)]
    assert packing.packed_sequences(df.limit(0), folder).count() == 0
