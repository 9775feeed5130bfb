"""Keeping one of each group of equal or nearly equal lines across documents.

A line's shingles are five characters each, in any script.  Lines that agree
in a band of their signatures, and in half of a short look, become candidates;
exact Jaccard similarity on all shingles confirms the links, and union-find joins
them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.arrays import distinct, int64, mix, run_hashes, runs, utf8
from vatio.llm.components import Sieve, bucket_cells, bucket_links, connected_components, link_families
from vatio.llm.rewrite import remove_parts
from vatio.llm.tasks import map_batches
from vatio.session import reliable_checkpoint

SHINGLE = 5
#: Smallest hashes of a line, and the bands drawn from them: two lines at 80 % agree in one, and look alike, with a chance of 99.5 %.
VALUES, BANDS, ROWS = 64, 16, 5
FACTORS = np.random.default_rng(6).integers(1, 1 << 31, VALUES, np.uint32) * np.uint32(2) + np.uint32(1)
PICKS = np.arange(BANDS * ROWS).reshape(BANDS, ROWS) % VALUES
#: Bytes whose signatures are computed together.
SPAN = 1 << 16


def lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts; start, end and hash of each non-empty line; the text it belongs to."""
    data, offsets = utf8(column)
    starts, ends, _ = runs((data != 10).astype(np.uint8), offsets)
    return data, starts, ends, run_hashes(data, starts, ends), np.searchsorted(offsets, starts, side="right") - 1


def characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each character of UTF-8 text starts, and its bytes as one number."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    size = np.minimum(np.diff(np.append(at, len(data))), 4)
    padded = np.concatenate([data, np.zeros(3, np.uint8)])
    values = np.ndarray((len(data),), "<u4", padded, strides=(1,))[at]
    return at, values & np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)[size]


def hashed_runs(values: np.ndarray) -> np.ndarray:
    """A hash of each run of as many characters as a shingle has."""
    n = max(0, len(values) - SHINGLE + 1)
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE):
        total = total * np.uint64(0x9E3779B97F4A7C15) + values[i : i + n]
    return mix(total)


def long_enough(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which lines have at least a shingle."""
    inner = np.flatnonzero((data & 0xC0) == 0x80)  # bytes within characters
    return ends - starts - (np.searchsorted(inner, ends) - np.searchsorted(inner, starts)) >= SHINGLE


def shingles(line: bytes) -> np.ndarray:
    """The distinct shingles of a line."""
    return distinct(hashed_runs(characters(np.frombuffer(line, np.uint8))[1]))


def bands(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A row of band hashes and a look (four bits each of 16 hashes) for each line, all at least a shingle long."""
    out, looks = np.empty((len(starts), BANDS), np.uint64), np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN, side="right")))
        low = starts[i]
        places, values = characters(data[low : ends[j - 1]])
        first = np.searchsorted(places, starts[i:j] - low)
        n = np.searchsorted(places, ends[i:j] - low) - first - SHINGLE + 1
        inside = np.zeros(len(values) - SHINGLE + 2, np.int8)
        inside[first] += 1
        inside[first + n] -= 1
        values = (hashed_runs(values)[np.cumsum(inside[:-1], dtype=np.int8) > 0] >> np.uint64(32)).astype(np.uint32)
        at = np.cumsum(n) - n
        least = np.stack([np.minimum.reduceat(values * f, at) for f in FACTORS], 1).astype(np.uint64)
        hashed = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (j - i, BANDS))
        for row in range(ROWS):
            hashed = mix(hashed * np.uint64(0x9E3779B97F4A7C15) + least[:, PICKS[:, row]])
        out[i:j] = hashed
        for k in range(16):
            looks[i:j] |= (least[:, -1 - k] & np.uint64(15)) << np.uint64(4 * k)
        i = j
    return out, looks


def repeated_lines(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, part`` of each line (from 0, as ``text.split("\\n")`` numbers them) that is not the first of its group.

    A group is joined by links between equal lines and lines whose sets of shingles share ``percent`` of a
    hundred of their joint members; its first line has the smallest document key, then the smallest number.
    Lines shorter than a shingle only equal themselves; empty lines and rows without a key take no part.
    """
    source = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")

    def place(batch: pa.RecordBatch) -> pa.Table:
        data, starts, _, hashes, owner = lines(batch["text"])
        breaks = np.flatnonzero(data == 10)
        _, offsets = utf8(batch["text"])
        part = np.searchsorted(breaks, starts) - np.searchsorted(breaks, offsets)[owner]
        return pa.table({"line": int64(hashes), "id": batch["id"].to_numpy()[owner], "part": part.astype(np.int32)})

    def sketch(batch: pa.RecordBatch) -> pa.Table:
        data, starts, ends, hashes, _ = lines(batch["text"])
        long = np.flatnonzero(long_enough(data, starts, ends))
        chosen = np.sort(long[np.unique(hashes[long], return_index=True)[1]])
        found, looks = bands(data, starts[chosen], ends[chosen])
        return bucket_cells(found.ravel(), np.repeat(int64(hashes[chosen]), BANDS), np.repeat(looks, BANDS))

    places = map_batches(source, place, "line bigint, id bigint, part int")
    families = connected_components(bucket_links(map_batches(source.select("text"), sketch, "part bigint, cells binary")))
    families = reliable_checkpoint(families.select(F.col("id").alias("line"), F.col("component").alias("family")))
    known = reliable_checkpoint(places)
    sieve = Sieve(families, F.col("line"))

    def items(batch: pa.RecordBatch) -> pa.Table:
        data, starts, ends, hashes, _ = lines(batch["text"])
        long = np.flatnonzero(long_enough(data, starts, ends) & sieve.passes(int64(hashes)))
        chosen = long[np.unique(hashes[long], return_index=True)[1]]
        found = [data[a:b].tobytes() for a, b in zip(starts[chosen], ends[chosen])]
        return pa.table({"line": int64(hashes[chosen]), "items": pa.array(found, pa.binary())})

    sets = map_batches(source.select("text"), items, "line bigint, items binary")
    members = sets.join(families, "line").groupBy("line", "family").agg(F.first("items").alias("items"))
    members = reliable_checkpoint(members.select("family", F.col("line").alias("id"), "items"))
    groups = connected_components(link_families(members, percent, shingles)).withColumnsRenamed({"id": "line", "component": "grouped"})
    placed = known.join(groups, "line", "left").select(F.coalesce("grouped", "line").alias("grouped"), "id", "part")
    firsts = placed.groupBy("grouped").agg(F.min(F.struct("id", "part")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return placed.join(firsts, "grouped").where(F.struct("id", "part") != F.col("first")).select("id", "part").distinct()


def drop_repeated_lines(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the first line of each group of equal or similar lines; see ``repeated_lines``.

    Documents stay, even when no line does; null texts stay null.
    """
    def keep(value: str, gone: set[int]) -> str:
        return "\n".join(line for i, line in enumerate(value.split("\n")) if i not in gone)

    return remove_parts(docs, reliable_checkpoint(repeated_lines(docs, percent, key, text)), keep, key, text)
