"""Byte-level BPE encoding and decoding with a sentencepiece model.

The model is written straight from a rank file, without training: each piece
is a token's bytes as letters, scored by its negative rank, so that the model
merges in rank order; nothing is normalised.  Texts are cut into pre-tokens
first, and decoding maps each id back to its bytes.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.pretokens import Encoder, gather
from vatio.llm.tasks import map_batches

#: Byte b is the letter with the code point LETTERS + b.
LETTERS = 0x100


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ranks, which run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"the ranks in {path} have gaps or repeat")
    return [token for _, token in ranked]


def _field(number: int, value: int | float | bytes) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3) + varint(value)


def as_letters(data: bytes) -> str:
    return "".join(chr(LETTERS + b) for b in data)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose ids are the tokens' ranks; one more id stands for unknown pieces."""
    pieces = [_field(1, as_letters(t).encode()) + _field(2, -float(rank)) + _field(3, 1) for rank, t in enumerate(tokens)]
    pieces.append(_field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    trainer = _field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class Table:
    """Byte strings by id, joined quickly for many ids."""

    def __init__(self, strings: list[bytes]):
        self.starts = np.concatenate([[0], np.cumsum([len(s) for s in strings])]).astype(np.int64)
        self.data = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, ids: np.ndarray) -> bytes:
        return b"".join(gather(self.data, self.starts, ids[i : i + 65536].astype(np.int64)).tobytes() for i in range(0, len(ids), 65536))


class ByteBpe:
    """Encodes texts to ids and ids to bytes by the ranks of ``path``."""

    def __init__(self, path: str):
        tokens = read_ranks(path)
        rank = {token: i for i, token in enumerate(tokens)}
        model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))

        def encode(texts: list[str]) -> list[list[int]]:
            data = [t.encode() for t in texts]
            found = model.encode([as_letters(x) for x in data], num_threads=1)
            return [[rank[x]] if x in rank else ids for x, ids in zip(data, found)]  # a whole token needs no merges

        self.encode = Encoder(encode)
        self.bytes = Table(tokens)
        self.decimals = Table([b"%d " % i for i in range(len(tokens))])

    def decode(self, ids: np.ndarray) -> bytes:
        return self.bytes.join(ids)


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    return ByteBpe(path)


def encode_texts(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` without its other columns of those names, with ``ids`` (array of int) and ``n_tokens`` of each whole text.

    Null and empty texts have no ids.  ``ranks`` is a rank file that every executor can read.
    """
    def encode(batch: pa.RecordBatch) -> pa.Table:
        found = list(byte_bpe(ranks).encode([t or "" for t in batch["_text"].to_pylist()]))
        ids = pa.array([x.astype(np.int32) for x in found], pa.list_(pa.int32()))
        lengths = pa.array([len(x) for x in found], pa.int64())
        return pa.Table.from_batches([batch]).drop_columns(["_text"]).append_column("ids", ids).append_column("n_tokens", lengths)

    rest = docs.drop("ids", "n_tokens")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return map_batches(rest.withColumn("_text", F.col(text)), encode, f"{schema}, ids array<int>, n_tokens bigint")


def round_trip_digests(docs: DataFrame, ranks: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of tokens and SHA-256 of its ids and of the bytes they decode to.

    The ids are written as decimal numbers joined by one space.  Every row gives one row, whatever its key.
    """
    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        coder = byte_bpe(ranks)
        rows = [(len(ids), hashlib.sha256(coder.decimals.join(ids)[:-1]).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()) for ids in coder.encode([t or "" for t in batch["text"].to_pylist()])]
        n, a, b = zip(*rows) if rows else ((), (), ())
        return pa.record_batch([batch["key"], pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())], ["key", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[key].dataType.simpleString()
    return map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), digest, f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string").withColumnRenamed("key", key)
