"""Packing documents into training sequences of a fixed length by the sum-of-squares rule.

For every residual gap the packer knows how many open sequences have it. It places a piece where the
sum of the squares of these counts becomes smallest, so that no gap becomes common and later
pieces find one that they fill.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from sparkrec.llm.chunks import Memo
from sparkrec.llm.tables import keep, map_texts, read

#: Pieces packed together in one task. Open sequences at a task's end are its only loss.
PIECES_A_TASK = 100_000


#: How the word vocabulary splits lower-case text. It drops white space, so no token reaches across it.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""


def byte_characters() -> dict[int, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def word_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to packed ids, as the whole tokenizer gives them, without added special tokens.

    New words go straight to the tokenizer's merges. Those that its normalisation
    or its special tokens could touch take the way through the whole tokenizer.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker for each core
    from tokenizers import Tokenizer

    tokenizer, pattern, characters = Tokenizer.from_file(path), regex.compile(WORDS), byte_characters()
    merge = tokenizer.model.tokenize

    def make_parts(parts: list[str]) -> list[bytes]:
        spelled = (x if x.isascii() else x.encode().decode("latin-1").translate(characters) for x in parts)
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in ([token.id for token in merge(x)] for x in spelled)]

    def make(words: list[str]) -> list[bytes]:
        lower = [w.replace("\u03a3", "\u03c3").lower() for w in words]  # one small sigma, wherever it stands
        plain = [w.isprintable() and "<|" not in w and is_normalized("NFC", w) for w in lower]
        parts = [((w,) if w.isalpha() else pattern.findall(w)) if ok else () for w, ok in zip(lower, plain)]
        ids = [b"".join(x) for x in known_parts.results(parts)]
        for i, ok in enumerate(plain):
            if not ok:
                ids[i] = np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, "<u4").tobytes()
        return ids

    known_parts, memo = Memo(make_parts), Memo(make)
    return lambda texts: [b"".join(ids) for ids in memo.results([t.replace("\n", " ").split(" ") for t in texts])]


def tokenized_pieces(df: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut each document's ids, ended by ``end_id``, into pieces of at most ``length``.

    Gives ``id_col``, ``piece``, ``start``, ``length`` and ``ids_crc32`` (of the packed ids). A null or
    empty text is one piece, of the end id alone.
    """
    end = np.array([end_id], "<u4").tobytes()

    def start():
        ids_of = word_encoder(tokenizer)

        def pieces(texts):
            for ids in ids_of(texts):
                ids += end
                yield [(k, k * length, len(part) // 4, zlib.crc32(part)) for k, part in
                       enumerate(ids[at:at + 4 * length] for at in range(0, len(ids), 4 * length))]

        return pieces

    return map_texts(df, start, "piece int, start long, length long, ids_crc32 long", id_col, text_col, several=True)


def sum_of_squares(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces, longest first: the sequence of each and its offset there."""
    counts = np.zeros(capacity + 1, np.int64)  # open sequences by gap
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        gaps = counts[size:capacity]
        # Moving one sequence from gap g to gap g - size changes the sum by 2 (n[g - size] - n[g]) + 2.
        change = np.where(gaps > 0, counts[:capacity - size] - gaps, np.iinfo(np.int64).max)
        best = int(change.argmin()) if size < capacity else -1
        if best >= 0 and gaps[best] > 0:
            gap = size + best
            counts[gap] -= 1
            sequence[i] = open_by_gap[gap].pop()
        else:
            gap, sequence[i], made = capacity, made, made + 1
        offset[i] = capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_by_gap[gap - size].append(int(sequence[i]))
    return sequence, offset


def pack(pieces: DataFrame, capacity: int = 2048, length_col: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces no longer than ``capacity``.

    Pieces are dealt evenly to tasks of about ``PIECES_A_TASK``, each of which packs its own. Every piece gets
    exactly one place, and places in a sequence follow each other without gaps. Ties
    go to the piece that came first. A piece of length 0 takes no room. No pieces give no rows.
    """
    tasks = -(-pieces.count() // PIECES_A_TASK) or 1
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None:
            sequence, offset = sum_of_squares(table[length_col].to_numpy(), capacity)
            sequence += TaskContext.get().partitionId() << 32
            for name, values in (("sequence_id", sequence), ("offset", offset)):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches(max_chunksize=10_000)

    return pieces.repartition(tasks).mapInArrow(run, f"{fields}, sequence_id long, offset long")


def packed_sequences(documents: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into sequences of 2,048 tokens."""
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(keep(tokenized_pieces(documents, tokenizer), "pieces"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the whole corpus: where each piece of each document goes."""
    return packed_sequences(read(spark, folder, "documents"))
