"""Exact token counts of every prefix of a text, by dynamic programming over byte-level BPE merges.

The tokens of a prefix are the tokens of a shorter prefix and one last token, which is the only one
that the merges leave beside the token before it. So one pass over a word gives the counts of all its
prefixes. Questions about truncation and budgets are then look-ups.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sparkrec.llm.chunks import PATTERN, Memo, cut, whole
from sparkrec.llm.packing import byte_characters
from sparkrec.llm.tables import map_texts, read

NEVER = 1 << 60
#: A byte that no UTF-8 text holds.
SEPARATOR = b"\xff"


class PrefixCounter:
    """Counts the tokens of all prefixes of words, as byte-level merges would make them."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.rank = {pair: i for i, pair in enumerate(merges)}
        made = {b"".join(pair): pair for pair in reversed(merges)}
        # The pieces at a token's edges from the whole token inwards, each with the rank of the merge that uses it up.
        self.right, self.left = {}, {}
        for token in [bytes([b]) for b in range(256)] + [b"".join(pair) for pair in merges]:
            for edges, side in ((self.right, 1), (self.left, 0)):
                spine, at, until = [], token, NEVER
                while True:
                    spine.append((at, until))
                    if at not in made:
                        break
                    until, at = self.rank[made[at]], made[at][side]
                edges[token] = spine
        self.tokens = [t for t in self.right if t not in made or self.beside(*made[t], self.rank[made[t]])]
        self.ends = ahocorasick.Automaton()
        for i, token in enumerate(self.tokens):
            if token != SEPARATOR:
                self.ends.add_word(token.decode("latin-1"), (i, len(token)))
        self.ends.make_automaton()
        self.pairs: dict[int, bool] = {}

    def beside(self, a: bytes, b: bytes, before: int = NEVER) -> bool:
        """Whether no merge of lower rank than ``before`` joins the end of ``a`` to the start of ``b``.

        Of merges with equal rank the left one comes first.
        """
        rank = self.rank
        return not any(rank.get((x, y), NEVER) < min(x_until, y_until + 1, before)
                       for x, x_until in self.right[a] for y, y_until in self.left[b])

    def steps(self, words: list[str]) -> list[bytes]:
        """For each word, by how much each character changes the number of tokens of the prefix it ends."""
        data = SEPARATOR + SEPARATOR.join(w.encode() for w in words) + SEPARATOR
        last, count, pairs, done = [-1] * len(data), [0] * len(data), self.pairs, -1
        for end, (token, length) in self.ends.iter(data.decode("latin-1")):  # at each end the longest token first
            if end == done:
                continue
            before = last[end - length]
            if before >= 0:
                pair = before << 32 | token
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= 1_000_000:
                        pairs.clear()
                    fits = pairs[pair] = self.beside(self.tokens[before], self.tokens[token])
                if not fits:
                    continue
            last[end], count[end], done = token, count[end - length] + 1, end
        following = np.frombuffer(data, np.uint8)[1:]
        at_characters = np.array(count)[:-1][following & 0xC0 != 0x80]
        steps, ends = np.diff(at_characters).astype("<i2").tobytes(), np.cumsum([len(w) + 1 for w in words])
        return [steps[2 * (end - len(w) - 1):2 * (end - 1)] for w, end in zip(words, ends.tolist())]


def read_merges(path: str) -> tuple[list[tuple[bytes, bytes]], list[str]]:
    """The merges of a byte-level tokenizer file in order, and its special strings."""
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    byte = {chr(c): b for b, c in byte_characters().items()}
    pairs = (x if isinstance(x, list) else x.split(" ") for x in tokenizer["model"]["merges"])
    merges = [tuple(bytes(map(byte.__getitem__, side)) for side in pair) for pair in pairs]
    return merges, [x["content"] for x in tokenizer["added_tokens"]]


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their steps: by how much each character changes the count of the prefix it ends.

    A text's steps are little-endian signed 16-bit integers; their running sum is the exact number of
    tokens of every prefix, as if it were encoded alone. Special strings count as one token.
    """
    merges, special = read_merges(path)
    counter, pattern, spaces = PrefixCounter(merges), regex.compile(PATTERN), regex.compile(r"\s\s+")
    special_string = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")

    def make_words(words: list[str]) -> list[bytes]:
        return [two_words(x) if len(w) == 3 and w[0] == "'" and w[1].isalpha() else x
                for w, x in zip(words, counter.steps(words))]

    def two_words(steps: bytes) -> bytes:
        """The first two characters of a contraction like 're are two words as long as the third is missing."""
        return np.array([1, 1, np.frombuffer(steps, "<i2").sum() - 2], "<i2").tobytes()

    known_words = Memo(make_words)

    def make(chunks: list[str]) -> list[bytes]:
        texts = [whole(c) for c in chunks]
        words = [(t,) if c.isalpha() else pattern.findall(t) for c, t in zip(chunks, texts)]
        made = [b"".join(steps) for steps in known_words.results(words)]
        for i, text in enumerate(texts):
            if len(text) > 1 and not chunks[i].isalpha():
                for run in spaces.finditer(text):  # a prefix that ends in white space has it in one piece
                    made[i] = with_run(made[i], run.start(), counter.steps([run[0]])[0])
        return made

    def with_run(steps: bytes, start: int, run: bytes) -> bytes:
        """Steps with those of a run of white space put in; the character after it makes up for the difference."""
        steps, run = np.frombuffer(steps, "<i2").copy(), np.frombuffer(run, "<i2")
        end = start + len(run)
        if end < len(steps):
            steps[end] += steps[start:end].sum() - run.sum()
        steps[start:end] = run
        return steps.tobytes()

    memo = Memo(make)

    def steps_of(texts: list[str]) -> list[bytes]:
        return [b"".join(steps) for steps in memo.results([cut(text) for text in texts])]

    def with_special(text: str) -> bytes:
        """Until its last character, a special string is ordinary text after what precedes it."""
        steps, at = b"", 0
        for found in special_string.finditer(text):
            before = steps_of([text[at:found.end() - 1]])[0]
            inside = np.frombuffer(before, "<i2")[found.start() - at:].sum()
            steps += before + np.array([1 - inside], "<i2").tobytes()
            at = found.end()
        return steps + steps_of([text[at:]])[0]

    def function(texts: list[str]) -> list[bytes]:
        odd = [bool(special_string.search(text)) for text in texts]
        plain = iter(steps_of([text for text, is_odd in zip(texts, odd) if not is_odd]))
        return [with_special(text) if is_odd else next(plain) for text, is_odd in zip(texts, odd)]

    return function


def prefix_token_counts(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` and ``steps`` (see ``prefix_counter``) of every whole text.

    A null or empty text has no tokens and no steps. Repeated rows give repeated rows.
    """
    def start():
        steps_of = prefix_counter(tokenizer)
        return lambda texts: [(int(np.frombuffer(steps, "<i2").sum()), steps) for steps in steps_of(texts)]

    return map_texts(df, start, "n_tokens long, steps binary", id_col, text_col)


@F.pandas_udf(LongType())
def longest_prefix(steps: pd.Series, budget: pd.Series) -> pd.Series:
    """Characters of the longest prefix with at most ``budget`` tokens."""
    fits = (np.flatnonzero(np.cumsum(np.frombuffer(s, "<i2")) <= b) for s, b in zip(steps, budget))
    return pd.Series([int(x[-1]) + 1 if len(x) else 0 for x in fits], dtype="int64")


@F.pandas_udf(LongType())
def tokens_before(steps: pd.Series, characters: pd.Series) -> pd.Series:
    """Tokens of the prefix of so many characters."""
    return pd.Series([int(np.frombuffer(s, "<i2")[:n].sum()) for s, n in zip(steps, characters)], dtype="int64")


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = read(spark, folder, "documents").select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("row"), "text")
    counts = prefix_token_counts(documents, tokenizer, "row")
    return counts.select("row.*", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
