"""Document fingerprints from closed syncmers.

A run of 16 characters is an anchor when its smallest inner run of 6 lies at
one of its ends.  That depends on nothing outside the run, so a passage keeps
its anchors wherever it stands.  A fingerprint holds the anchors with the
smallest hashes and their places; two are compared by the anchors that match
in order.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.arrays import mix
from vatio.llm.tasks import send_package

#: Characters of an anchor and of its inner runs, and anchors that a fingerprint keeps.
OUTER, INNER, KEPT = 16, 6, 64
ANCHOR = np.dtype([("hash", "<u4"), ("place", "<u4")])
#: Documents between two key bounds when each is put beside the next.
SLAB = 5000


def fingerprint(text: str) -> np.ndarray:
    """The anchors kept of a text, in text order.  A text too short for one is a single anchor; an empty one has none."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    if len(codes) < OUTER:
        short = hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=4).digest() if text else b""
        return np.array([(x, 0) for x in np.frombuffer(short, "<u4")], ANCHOR)

    def window(values: np.ndarray, n: int, size: int) -> np.ndarray:
        total = np.zeros(n, np.uint64)
        for i in range(size):
            total = total * np.uint64(0x9E3779B97F4A7C15) + values[i : i + n]
        return mix(total)

    inner = window(codes, len(codes) - INNER + 1, INNER)
    inside = OUTER - INNER
    n = len(inner) - inside
    least = inner.copy()
    width = 1
    while width * 2 <= inside + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[inside + 1 - width : inside + 1 - width + n])
    place = np.flatnonzero((inner[:n] == least) | (inner[inside : inside + n] == least))
    hashes = mix(inner[place] ^ mix(inner[place + inside // 2] ^ mix(inner[place + inside])))
    hashes, first = np.unique((hashes >> np.uint64(32)).astype(np.uint32), return_index=True)
    chosen = np.zeros(min(KEPT, len(hashes)), ANCHOR)
    chosen["hash"], chosen["place"] = hashes[:KEPT], place[first[:KEPT]]
    return chosen[np.argsort(chosen["place"], kind="stable")]


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Between 0 and 1: about the share of the texts' anchors that match in the same order.  Two empty texts are alike."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    union = np.union1d(a["hash"], b["hash"])[: max(len(a), len(b))]
    place = dict(zip(b["hash"].tolist(), b["place"].tolist()))
    ends: list[int] = []  # of the longest sequences of matches that rise in both texts
    for h in a["hash"][a["hash"] <= union[-1]].tolist():
        if h in place:
            at = bisect_left(ends, place[h])
            ends[at : at + 1] = [place[h]]
    share = len(ends) / len(union)
    return 2 * share / (1 + share)


def printed(anchors: np.ndarray) -> str:
    return base64.b64encode(anchors.tobytes()).decode()


def beside_next(docs: DataFrame, key: str, text: str) -> tuple[DataFrame, str]:
    """Rows of packed texts, sorted within tasks so that each document is followed by the next by ascending key.

    The first document of each range of keys also ends the range before it (the first of all ends the last).
    """
    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    sort = F.coalesce(F.col("key").cast("bigint"), F.lit(-(1 << 63)))
    keys = docs.select(F.col(key).alias("key")).select(sort.alias("at"))
    slabs = -(-keys.count() // SLAB)
    cuts = np.array(sorted(set(keys.approxQuantile("at", [i / slabs for i in range(1, slabs)], 0.1 / slabs) if slabs > 1 else [])), np.float64)

    def least(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.sort(batch["at"].to_numpy())
            slab, first = np.unique(np.searchsorted(cuts, at.astype(np.float64), side="right"), return_index=True)
            yield pa.record_batch([slab, at[first]], ["slab", "at"])

    # Quantiles are doubles, which miss large keys: each range begins at the smallest key in it.
    found = keys.mapInArrow(least, "slab bigint, at bigint").groupBy("slab").agg(F.min("at").alias("at")).collect()
    bounds = np.array(sorted(r["at"] for r in found), np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        pack = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            at = batch["at"].to_numpy()
            slab = np.searchsorted(bounds, at, side="right") - 1
            packed = pa.array([pack(t.encode()) for t in batch["text"].to_pylist()], pa.binary())
            table = pa.table({"slab": slab, "last": np.zeros(len(at), bool), "at": at, "key": batch["key"], "packed": packed})
            first = np.flatnonzero(at == bounds[slab])
            ends = pa.table({"slab": (slab[first] - 1) % len(bounds), "last": np.ones(len(first), bool), "at": at[first], "key": batch["key"].take(pa.array(first)), "packed": packed.take(pa.array(first))})
            yield from pa.concat_tables([table, ends]).to_batches()

    columns = f"slab bigint, last boolean, at bigint, key {kind}, packed binary"
    dealt = rows.withColumn("at", sort).mapInArrow(deal, columns)
    return dealt.repartition("slab").sortWithinPartitions("slab", "last", "at", "packed"), kind


def compare_with_edits(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, with their likeness and that to the next text.

    In the copy the last quarter of the characters gives way to as many from the start of the next document by
    ascending key (after the last: the first).  Null texts are empty, null keys come first, repeated keys are in
    the order of their packed texts.
    """
    send_package(docs.sparkSession)
    rows, kind = beside_next(docs, key, text)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        held = None
        names = ["key", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        kinds = [None, pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        for batch in batches:
            kinds[0] = batch["key"].type
            out = []
            for slab, last, key, packed in zip(*(batch[c].to_pylist() for c in ("slab", "last", "key", "packed"))):
                if held and held[0] != slab:
                    held = None
                if held is None and last:
                    continue
                value = unpack(packed).decode()
                own = fingerprint(value)
                if held:
                    _, before, old, anchors = held
                    moved = len(old) // 4
                    edited = old[: len(old) - moved] + value[:moved]
                    changed = fingerprint(edited)
                    out.append((before, len(old), hashlib.sha256(edited.encode()).hexdigest(), printed(anchors), printed(changed), likeness(anchors, changed), likeness(anchors, own)))
                held = None if last else (slab, key, value, own)
            columns = list(zip(*out)) or [[]] * len(names)
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    schema = f"key {kind}, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return rows.mapInArrow(compare, schema).withColumnRenamed("key", key)
