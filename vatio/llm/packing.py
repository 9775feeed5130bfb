"""Packing tokenised documents into training sequences of a fixed length.

Best-two-fit: a sequence takes the longest piece that fits until none does;
then its smallest piece gives way to the two pieces left that fill the gap
more tightly.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from vatio.llm.pretokens import Encoder
from vatio.llm.tasks import map_batches, send_package

#: Pieces packed together in one task, at most about; a task wastes less than one sequence.
GROUP = 10_000


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return Encoder(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)])


def best_two_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; no length may exceed ``size``."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=size + 1)
    top = np.cumsum(left)  # pieces of one length lie together in order, taken from the end
    places = np.arange(size + 1)
    longest = np.maximum.accumulate(np.where(left > 0, places, 0))  # the longest piece left, up to each length
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def take(length: int, back: int = 0) -> None:
        left[length] += back or -1
        if left[length] == (1 if back else 0):
            above = places[length + 1 :][left[length + 1 :] > 0]
            longest[length : above[0] if len(above) else size + 1] = length if back else longest[length - 1]

    def tighter_pair(room: int, than: int) -> tuple[int, int] | None:
        first = np.flatnonzero(left[: room + 1])
        second = longest[np.minimum(room - first, first)]
        alone = (second == first) & (left[first] < 2)
        second[alone] = longest[first[alone] - 1]
        total = np.where(second > 0, first + second, 0)
        best = int(np.argmax(total)) if len(total) else 0
        return (int(first[best]), int(second[best])) if len(total) and total[best] > than else None

    number = 0
    while longest[size]:
        chosen, room = [], size
        while room and (length := int(longest[room])):
            take(length)
            chosen.append(length)
            room -= length
        if room and (pair := tighter_pair(room + chosen[-1], chosen[-1])):
            take(chosen.pop(), back=1)
            for length in pair:
                take(length)
            chosen += pair
        at = 0
        for length in chosen:
            top[length] -= 1
            sequence[order[top[length]]], offset[order[top[length]]] = number, at
            at += length
        number += 1
    return sequence, offset


def pack(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of each document, with its place in a sequence of at most ``size`` tokens.

    A document is its ids and the id ``end``, so null and empty texts take one token.  Only longer ones are
    cut; their first piece holds what is left beside whole sequences.  Every row is packed, repeated keys too.
    """
    def cut(batch: pa.RecordBatch) -> pa.Table:
        keys, rows = [], []
        for i, ids in enumerate(encoder(tokenizer)([t or "" for t in batch["text"].to_pylist()])):
            ids = np.append(ids, np.uint32(end))
            bounds = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
            for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                keys.append(i)
                rows.append((piece, a, b - a, zlib.crc32(ids[a:b].astype("<u4").tobytes())))
        columns = np.array(rows, np.int64).reshape(-1, 4).T
        return pa.table([batch["key"].take(pa.array(keys, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])], ["key", "piece", "start", "length", "ids_crc32"])

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(table["length"].to_numpy(), size)
        group = table["group"][0].as_py()
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(sequence + (group << 32))).append_column("offset", pa.array(offset))

    send_package(docs.sparkSession)
    most = docs.agg(F.count("*") + F.coalesce(F.sum(F.octet_length(text)), F.lit(0)) / size).first()[0]  # a token has a byte or more
    groups = int(most) // GROUP + 1
    columns = f"key {docs.schema[key].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), cut, columns)
    group = F.pmod(F.xxhash64("key", "piece", "ids_crc32"), F.lit(groups))
    return pieces.withColumn("group", group).groupBy("group").applyInArrow(place, f"{columns}, sequence_id bigint, offset bigint").withColumnRenamed("key", key)
