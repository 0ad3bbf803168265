"""Alignment of two tokenizers against a plain version that tokenizes whole texts, on texts made up for the test."""

import os
import random
from collections import Counter, defaultdict
from functools import reduce
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkrec.llm import alignment
from sparkrec.llm.packing import byte_characters

ODD = ["", None, " ", "a", "  two  spaces  ", "▁x word", "a\tb\n\nc \n d", "<|endoftext|> <s> x </s>", "x" * 500 + " end",
       "日本語のテキスト と ½ é", "a\x00b c", "don't we're I'LL", "tail   ", "\n start", "ab12,c3--d e", "u\xa0v\r\nw", "🎵🎶 e👍🏽"]
PARTS = ["a", "the", " ", "  ", "\n", "é", "12", ",", "Wort", "'s", "日", "\t"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plainly(texts, files):
    """The same columns, from the tokens of whole texts."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte, groups, pairs, counts = {chr(c): x for x, c in byte_characters().items()}, {}, Counter(), {}
    for i, text in enumerate(texts):
        tokens = [[(t, bytes(byte[c] for c in a.id_to_token(t))) for t in a.encode(" " + text, add_special_tokens=False).ids],
                  [(t, bytes([t - 3]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode())
                   for t in b.encode(text)]] if text else [[], []]
        if not text or any(b"".join(x for _, x in side) != (" " + text).encode() for side in tokens):
            groups[i], counts[i] = [], (0, 0)
            continue
        ends = [dict(zip((sum(len(x) for _, x in side[:k + 1]) for k in range(len(side))), range(1, len(side) + 1))) for side in tokens]
        cuts = [(0, 0), *((ends[0][e], ends[1][e]) for e in sorted(ends[0].keys() & ends[1].keys()))]
        groups[i] = [([t for t, _ in tokens[0][x:y]], [t for t, _ in tokens[1][v:w]]) for (x, v), (y, w) in zip(cuts, cuts[1:])]
        counts[i] = len(tokens[0]), len(tokens[1])
        pairs.update((x[-1], y[-1]) for x, y in groups[i])
    most = defaultdict(int)
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    for i, found in groups.items():
        links = [(x[-1], y[-1]) for x, y in found]
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found)
        yield (i, *counts[i], len(found), len(links), sum(pairs[link] == most[link[1]] for link in links),
               sum(pairs[link] for link in links), sha256(text.encode()).hexdigest() if text else "")


@pytest.mark.parametrize("size", [alignment.RANGE, 5])
def test_alignment_equals_that_of_whole_texts(spark, files, size):
    draw = random.Random(4)
    texts = ODD + ["".join(draw.choices(PARTS, k=draw.randint(5, 120))) for _ in range(60)]
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    found = alignment.align(spark.createDataFrame(rows, "doc_id long, text string, n_a string"), *files, size=size)
    assert sorted(map(tuple, found.collect())) == list(plainly(texts, files))


def test_fragments_compose_in_any_order():
    draw, tokens = random.Random(7), ([], [])
    for side in tokens:
        while not side or side[-1][0] < 400:
            side.append((min(400, (side[-1][0] if side else 0) + draw.randint(1, 6)), draw.randint(0, 30_000)))
    whole = alignment.fragment(*tokens)
    for _ in range(30):
        edges = sorted({0, 400, *draw.sample(range(1, 400), 12)})
        parts = [alignment.fragment(*tokens, *pair) for pair in zip(edges, edges[1:])]
        assert reduce(alignment.compose, parts) == whole
        while len(parts) > 1:
            at = draw.randrange(len(parts) - 1)
            parts[at:at + 2] = [alignment.compose(*parts[at:at + 2])]
        assert parts == [whole]


def test_tables_without_rows_and_repeated_rows(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align(empty, *files).count() == 0
    twice = alignment.align(spark.createDataFrame([(1, "again"), (1, "again")], "doc_id long, text string"), *files).collect()
    assert len(twice) == 2 and twice[0] == twice[1] and twice[0].count_sum == 2 * twice[0].n_links
