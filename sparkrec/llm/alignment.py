"""Aligning the tokens that two tokenizers make of the same text.

Where a token of both ends at the same byte, the text is cut into groups of tokens that cover the same bytes. What a
range of bytes knows is a fragment: tokens before the first such cut, whole groups, and tokens after the last. Fragments
compose associatively, so a very long document is cut into ranges that go to many tasks, and a tree of compositions
puts it together again. The ranges are equal in size, even where that cuts a group or a token's word.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass, replace
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.byte_pairs import proto_field
from sparkrec.llm.chunks import PATTERN, Memo, cut, whole
from sparkrec.llm.packing import byte_characters
from sparkrec.llm.tables import keep, map_texts, read

#: Characters of a range. Longer documents are cut.
RANGE = 65_536
#: Neighbouring fragments that are composed in one step.
FAN = 8

#: Words whose fragments are remembered, and documents whose links are in memory at once.
WORDS, ROWS = 250_000, 500

#: Between two words with one space, where no token of either vocabulary reaches across.
_WORD = re.compile(r"(?<=\S)(?=[ \n]\S)")

Side = tuple[tuple[int, ...], tuple[int, ...]]
NOTHING: Side = ((), ())


@dataclass(frozen=True)
class Fragment:
    """What a range of a text is known to hold. ``cut`` tells whether tokens of both end together anywhere in it."""

    head: Side = NOTHING
    cut: bool = False
    groups: str = ""
    links: bytes = b""
    tail: Side = NOTHING
    n_a: int = 0
    n_b: int = 0
    same: bool = True


def both(x: Side, y: Side) -> Side:
    return x[0] + y[0], x[1] + y[1]


def pack(numbers: list[int] | tuple[int, ...]) -> bytes:
    return struct.pack(f"<{len(numbers)}I", *numbers)


def group(side: Side) -> tuple[str, bytes]:
    """A closed group as text and its link, the last ids of both."""
    a, b = side
    return f"{','.join(map(str, a))}|{','.join(map(str, b))}", pack([b[-1] | a[-1] << 16])


def compose(x: Fragment, y: Fragment) -> Fragment:
    """The fragment of two neighbouring ranges."""
    counts = {"n_a": x.n_a + y.n_a, "n_b": x.n_b + y.n_b, "same": x.same and y.same}
    if not y.cut:
        return replace(x, tail=both(x.tail, y.head), **counts) if x.cut else replace(x, head=both(x.head, y.head), **counts)
    if not x.cut:
        return replace(y, head=both(x.head, y.head), **counts)
    text, link = group(middle) if any(middle := both(x.tail, y.head)) else ("", b"")
    return Fragment(x.head, True, ";".join(filter(None, (x.groups, text, y.groups))), x.links + link + y.links, y.tail, **counts)


def fragment(a: list[tuple[int, int]], b: list[tuple[int, int]], after: int = 0, until: int | None = None) -> Fragment:
    """The fragment of the tokens (end, id) that end after one byte and not after another."""
    a, b = ([(end, i) for end, i in side if end > after and (until is None or end <= until)] for side in (a, b))
    ends = sorted({end for end, _ in a} & {end for end, _ in b})
    parts, at_a, at_b = [], 0, 0
    for end in ends:
        to_a, to_b = (next(k for k in range(at, len(side)) if side[k][0] == end) + 1 for side, at in ((a, at_a), (b, at_b)))
        parts.append((tuple(i for _, i in a[at_a:to_a]), tuple(i for _, i in b[at_b:to_b])))
        at_a, at_b = to_a, to_b
    rest = tuple(i for _, i in a[at_a:]), tuple(i for _, i in b[at_b:])
    if not parts:
        return Fragment(head=rest, n_a=len(a), n_b=len(b))
    made = [group(part) for part in parts[1:]]
    return Fragment(parts[0], True, ";".join(text for text, _ in made), b"".join(link for _, link in made), rest, len(a), len(b))


def finish(x: Fragment) -> Fragment:
    """The fragment of a whole text, whose head is its first group."""
    return compose(Fragment(cut=True), x)


class Aligner:
    """Tokenizes words once and remembers the fragments they make."""

    def __init__(self, bytes_file: str, pieces_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        with open(pieces_file, "rb") as file:  # words come with their space, so the setting that adds one is put off
            model = file.read() + proto_field(3, proto_field(3, 0))
        self.a, self.b = Tokenizer.from_file(bytes_file), SentencePieceProcessor(model_proto=model)
        self.merge, self.pattern, self.characters = self.a.model.tokenize, regex.compile(PATTERN), byte_characters()
        self.length_a = {i: len(t) for t, i in self.a.get_vocab().items()}  # one character stands for each byte
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("a piece reaches from one word into the next, so words can't be tokenized by themselves")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.names = [str(i) for i in range(1 << 16)]
        self.memo = Memo(self.closed, WORDS)

    def ids_a(self, word: str) -> list[int]:
        """Straight from the merges of its parts: special strings are ordinary text."""
        parts = (word,) if word[1:].isalpha() and word[0] == " " else self.pattern.findall(word)
        return [t.id for part in parts for t in self.merge(part.encode().decode("latin-1").translate(self.characters))]

    def tokens(self, word: str) -> tuple[list[tuple[int, int]], list[tuple[int, int]], bool]:
        """The tokens of both (end, id), and whether the bytes of the second are the word's."""
        a, b = self.ids_a(word), self.b.encode(word)
        ends_a = accumulate(self.length_a[i] for i in a)
        ends_b = accumulate(len(self.bytes_b[i]) for i in b)
        return list(zip(ends_a, a)), list(zip(ends_b, b)), b"".join(self.bytes_b[i] for i in b) == word.encode()

    def closed(self, chunks: list[str]) -> list[tuple]:
        """Groups as text, links, tokens of both, and whether the bytes are kept, of whole words."""
        words = [whole(c) for c in chunks]
        return [self.align_word(word, self.ids_a(word), b) for word, b in zip(words, self.b.encode(words, num_threads=1))]

    def align_word(self, word: str, a: list[int], b: list[int]) -> tuple:
        covered = [self.bytes_b[i] for i in b]
        if b"".join(covered) != word.encode():
            return "", b"", 0, 0, False
        names, length_a = self.names, self.length_a
        groups, links, from_a, from_b, at_a, ahead = [], [], 0, 0, 0, 0
        for at_b, part in enumerate(covered, 1):  # ``ahead``: bytes by which the tokens of A reach beyond those of B
            ahead -= len(part)
            while ahead < 0:
                ahead += length_a[a[at_a]]
                at_a += 1
            if not ahead:
                groups.append(",".join([names[i] for i in a[from_a:at_a]]) + "|" + ",".join([names[i] for i in b[from_b:at_b]]))
                links.append(b[at_b - 1] | a[at_a - 1] << 16)
                from_a, from_b = at_a, at_b
        return ";".join(groups), pack(links), len(a), len(b), True

    def words(self, texts: list[str]) -> Iterator[Fragment]:
        """Fragments of texts that begin and end between words."""
        for parts in self.memo.results([cut(text) for text in texts]):
            groups, links, n_a, n_b, same = zip(*parts)
            yield Fragment(NOTHING, True, ";".join(filter(None, groups)), b"".join(links), NOTHING, sum(n_a), sum(n_b), all(same))

    def range(self, text: str, after: int, until: int) -> Fragment:
        """What ends after byte ``after`` and not after ``until``, of words that hold this range."""
        ends = [0, *(m.start() for m in _WORD.finditer(text)), len(text)]
        first, last = text[:ends[1]], text[ends[-2]:] if len(ends) > 2 else ""
        a, b, same = self.tokens(first)
        out = replace(fragment(a, b, after, until), same=same)
        if last:
            before = len(text[:ends[-2]].encode())
            a, b, same = self.tokens(last)
            inner = next(self.words([text[ends[1]:ends[-2]]])) if len(ends) > 3 else Fragment()
            out = reduce(compose, [out, inner, replace(fragment(a, b, 0, until - before), same=same)])
        return out


@lru_cache(maxsize=1)
def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    return Aligner(bytes_file, pieces_file)


def ranges(text: str, size: int) -> Iterator[tuple[int, str, int, int]]:
    """Cut a text into ranges of ``size`` characters: number, the words that hold it, and its first and last byte there.

    A range that would end in a word longer than itself ends after that word, so that no long word is read often.
    """
    edges = np.array([0, *(m.start() for m in _WORD.finditer(text)), len(text)])
    start, number = 0, 0
    while start < len(text):
        end = min(start + size, len(text))
        after = int(edges[np.searchsorted(edges, end)])
        before = int(edges[np.searchsorted(edges, end, "right") - 1])
        end = after if after - before > size else end
        first = int(edges[np.searchsorted(edges, start, "right") - 1])
        skipped = len(text[first:start].encode())
        yield number, text[first:after], skipped, skipped + len(text[start:end].encode())
        start, number = end, number + 1


_FRAGMENT = ("head_a binary, head_b binary, cut boolean, groups string, links binary, tail_a binary, tail_b binary, "
             "n_a long, n_b long, same boolean")


def to_row(x: Fragment) -> tuple:
    head, cut_, groups, links, tail, *counts = astuple(x)
    return *map(pack, head), cut_, groups, links, *map(pack, tail), *counts


def from_row(row: tuple) -> Fragment:
    head_a, head_b, cut_, groups, links, tail_a, tail_b, *counts = row
    sides = [tuple(np.frombuffer(s, "<u4").tolist()) for s in (head_a, head_b, tail_a, tail_b)]
    return Fragment((sides[0], sides[1]), cut_, groups, links, (sides[2], sides[3]), *counts)


def summary(x: Fragment) -> tuple:
    """Of a whole text: tokens of both, groups, digest of the groups, and links. Nothing if the bytes differ."""
    x = finish(x) if x.same else Fragment()
    return x.n_a, x.n_b, len(x.links) // 4, sha256(x.groups.encode()).hexdigest() if x.groups else "", x.links


SUMMARY = "n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def compose_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose sorted fragments (``document``, ``part``, then a fragment's columns) whose part is the same after division."""
    held: list = []

    def made() -> pa.RecordBatch:
        row = held[0][0], held[0][1] // FAN, *to_row(reduce(compose, (from_row(tuple(r[2:])) for r in held)))
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names)

    for batch in batches:
        names, types = batch.schema.names, batch.schema.types
        for i in range(batch.num_rows):
            row = [column[i].as_py() for column in batch.columns]
            if held and (row[0], row[1] // FAN) != (held[0][0], held[0][1] // FAN):
                yield made()
                held = []
            held.append(row)
    if held:
        yield made()


def align_long(documents: DataFrame, start: Callable[[], Aligner], size: int) -> DataFrame:
    """``row`` and the summary of documents (``row``, ``text``) that are cut into ranges of ``size`` characters."""
    documents = keep(documents.withColumn("document", F.expr("uuid()")), "long-documents")
    cuts = keep(map_texts(documents, lambda: lambda texts: (list(ranges(" " + t, size)) for t in texts),
                          "part long, text string, after long, until long", "document", several=True), "ranges")

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            for document, part, text, after, until in zip(*(c.to_pylist() for c in batch.columns)):
                row = document, part, *to_row(make.range(text, after, until))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], fields)

    schema = f"document string, part long, {_FRAGMENT}"
    fields = [part.split()[0] for part in schema.split(", ")]
    last = cuts.agg(F.max("part")).first()[0] or 0
    parts = keep(cuts.repartition("document", "part").mapInArrow(fragments, schema), "fragments")
    while last:
        near = parts.repartition("document", F.floor(F.col("part") / FAN)).sortWithinPartitions("document", "part")
        parts, last = keep(near.mapInArrow(compose_neighbours, schema), "fragments"), last // FAN

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.column(0)[i].as_py(), *summary(from_row(tuple(c[i].as_py() for c in batch.columns[2:])))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], ["document", *(p.split()[0] for p in SUMMARY.split(", "))])

    done = parts.mapInArrow(summaries, f"document string, {SUMMARY}")
    return documents.select("document", "row").join(done, "document").drop("document")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def count_links(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (``a``, ``b``) ends together in all texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            pairs, counts = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<u4"), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], ["pair", "n"])

    return aligned.select("links").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align(df: DataFrame, bytes_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text", size: int = RANGE) -> DataFrame:
    """Align a byte-level BPE (A) and a sentencepiece BPE with byte fallback (B) on every whole text after a space.

    Gives ``id_col``, ``n_a``, ``n_b`` (tokens), ``n_groups``, ``n_links`` (tokens that end together), ``n_best`` (links
    that are the most frequent of their B id in all texts), ``count_sum`` (of all links' frequencies) and ``groups_sha256``.
    Null and empty texts, and those that B doesn't keep byte for byte, have zeros. Repeated rows count each.

    Of two tokens that end together one is the end of the other, so there are at most as many pairs as the
    vocabularies have bytes, less than a million: their counts fit into every task. Ids must be below 65,536.
    """
    def start() -> Aligner:
        return aligner(bytes_file, pieces_file)

    def short():
        make = start()

        def summaries(texts: list[str]) -> Iterator[tuple]:
            found = make.words([" " + t for t in texts])
            return (summary(x if t else Fragment()) for t, x in zip(texts, found))

        return summaries

    rows = df.select(F.struct(F.col(id_col)).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    aligned = map_texts(rows.where(F.length("text") <= size), short, SUMMARY, "row")
    aligned = keep(aligned.unionByName(align_long(rows.where(F.length("text") > size), start, size)), "aligned")

    counts = keep(count_links(aligned), "link-counts").orderBy("pair").toArrow()
    pairs, times = counts["pair"].to_numpy().astype(np.uint32), counts["n"].to_numpy()
    most = np.zeros(1 << 16, np.int64)
    np.maximum.at(most, pairs & 0xFFFF, times)
    best = times == most[pairs & 0xFFFF]

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            links = batch.column("links").to_pylist()
            ends = np.cumsum([0, *(len(x) // 4 for x in links)])
            found = np.searchsorted(pairs, np.frombuffer(b"".join(links), "<u4"))
            sums = (np.concatenate([[0], np.cumsum(values[found], dtype=np.int64)]) for values in (best, times))
            columns = [pa.array(np.diff(total[ends])) for total in sums]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*batch.schema.names[:-1], "n_best", "count_sum"])

    schema = f"row struct<`{id_col}`: {df.schema[id_col].dataType.simpleString()}>, {SUMMARY.removesuffix(', links binary')}"
    scored = aligned.mapInArrow(scores, f"{schema}, n_best long, count_sum long")
    return scored.select("row.*", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")


def align_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Align the corpus between a byte-level vocabulary and one of word pieces."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return align(read(spark, folder, "documents"), os.path.join(tokenizers, "byte_bpe_50k.json"), os.path.join(tokenizers, "piece_bpe_32k.model"))
