"""Byte-level BPE with sentencepiece: a rank vocabulary becomes a sentencepiece model as it is.

Every byte is one character of the model (byte ``b`` is the character ``256 + b``), a token is the
string of its bytes' characters, and its score is its negative rank, so the lowest rank merges
first. The model does no normalisation. Decoding maps pieces back to bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.chunks import PATTERN, Memo, cut, whole
from sparkrec.llm.tables import map_texts, read

#: Field types and values of a sentencepiece model file.
BPE, UNKNOWN = 2, 2
_TO_CHARS = {b: 256 + b for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token and rank on each line), which must count from 0."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def to_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(_TO_CHARS)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def proto_field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol buffer message: a varint, a 32-bit float or a run of bytes."""
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model whose ids are the ranks; the piece after them stands for unknown text."""
    pieces = [proto_field(1, proto_field(1, to_characters(t).encode()) + proto_field(2, -float(rank))) for rank, t in enumerate(tokens)]
    pieces.append(proto_field(1, proto_field(1, b"<unk>") + proto_field(2, 0.0) + proto_field(3, UNKNOWN)))
    trainer = proto_field(3, BPE) + proto_field(40, len(tokens))
    plain = proto_field(1, b"identity") + proto_field(3, 0) + proto_field(4, 0) + proto_field(5, 0)  # no prefix, trimming or escaping
    return b"".join(pieces) + proto_field(2, trainer) + proto_field(3, plain)


@lru_cache(maxsize=2)
def _loaded(path: str):
    """Loaded once in each Python process: the model and the tokens by id."""
    import sentencepiece

    tokens = read_ranks(path)
    return sentencepiece.SentencePieceProcessor(model_proto=serialise_model(tokens)), tokens


@lru_cache(maxsize=2)
def encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their ids, packed as little-endian unsigned 32-bit integers."""
    model, tokens = _loaded(path)
    pattern = regex.compile(PATTERN)
    # A pre-token that is a token as a whole has its id, whether or not merges lead to it.
    single = {token: struct.pack("<I", i) for i, token in enumerate(tokens)}

    def make(chunks: list[str]) -> list[bytes]:
        # Only letters: one pre-token, without asking the slower pattern.
        words = [(whole(c),) if c.isalpha() else pattern.findall(whole(c)) for c in chunks]
        parts = [x.encode() for found in words for x in found]
        rest = list(set(parts).difference(single))
        characters = to_characters(b"\xff".join(rest)).split(to_characters(b"\xff"))  # no text holds this byte
        merged = {x: struct.pack(f"<{len(ids)}I", *ids)
                  for x, ids in zip(rest, model.encode(characters, num_threads=1))}
        packed = iter([merged[x] if x in merged else single[x] for x in parts])
        return [next(packed) if len(found) == 1 else b"".join(islice(packed, len(found))) for found in words]

    memo = Memo(make)
    return lambda texts: [b"".join(ids) for ids in memo.results([cut(text) for text in texts])]


def decoder(path: str) -> Callable[[bytes], bytes]:
    """The inverse: packed ids to the bytes of the text."""
    token = _loaded(path)[1].__getitem__
    return lambda packed: b"".join(map(token, memoryview(packed).cast("I")))


def encode(df: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col``, ``ids`` (packed, 4 bytes each), ``n_tokens``.

    Special tokens are ordinary text. A null or empty text has no ids. Repeated rows give repeated rows.
    """
    def start():
        ids_of = encoder(ranks)
        return lambda texts: [(packed, len(packed) // 4) for packed in ids_of(texts)]

    return map_texts(df, start, "ids binary, n_tokens long", id_col, text_col)


def decode(df: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """Replace the packed ids by ``decoded``, the bytes of the text. Null ids give null."""
    @F.pandas_udf("binary")
    def decoded(ids):
        bytes_of = decoder(ranks)
        return ids.map(bytes_of, na_action="ignore")

    return df.withColumn("decoded", decoded(ids_col)).drop(ids_col)


def round_trip_digests(df: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again: ``id_col``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256``.

    Ids and decoded bytes of a few texts at a time are in memory, and neither leaves the Python process.
    """
    def start():
        ids_of, bytes_of = encoder(ranks), decoder(ranks)
        return lambda texts: ((len(ids) // 4, sha256(ids).hexdigest(), sha256(bytes_of(ids)).hexdigest())
                              for ids in ids_of(texts))

    return map_texts(df, start, "n_tokens long, ids_sha256 string, decoded_sha256 string", id_col, text_col)


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return digests of both for comparison across systems."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(read(spark, folder, "documents"), ranks)
