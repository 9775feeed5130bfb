"""Distributed union-find over links between rows, and exact links within families of candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.llm.arrays import mix
from vatio.llm.tasks import map_batches, send_package
from vatio.session import reliable_checkpoint

#: Members of a family compared with each other in one task, and bytes of their sets, at most.
BLOCK, BLOCK_BYTES = 1024, 8 << 20
#: Members that every block of a larger family is first compared with.
HUBS = 4
#: Rows of small families that share a task's group.
BUNDLE = 2000
#: Links that a task joins at once.
LINKS = 1 << 16
#: Leading bits of a bucket's key that name its part, and bytes of a part that are linked at once.
PART_BITS, PART_BYTES = 11, 64 << 20


def smallest_reached(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id in the links but the smallest of its component, and that one."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    label = np.arange(len(ids))
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    joined = label != np.arange(len(ids))
    return ids[joined], ids[label[joined]]


def fewer_links(links: DataFrame) -> DataFrame:
    """Distinct links with the same components: each task links what it can reach to the smallest id among it.

    Tasks take up to ``LINKS`` links at once, first as they come, then brought together in as many tasks as that needs.
    """
    send_package(links.sparkSession)

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= LINKS:
                yield joined(held)
                held, size = [], 0
        if held:
            yield joined(held)

    def joined(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        return pa.record_batch(list(smallest_reached(table["a"].to_numpy(), table["b"].to_numpy())), ["a", "b"])

    first = reliable_checkpoint(links.where("a <> b").select("a", "b").mapInArrow(shorten, "a bigint, b bigint"))
    tasks = -(-first.count() // LINKS) or 1
    return reliable_checkpoint(first.coalesce(tasks).mapInArrow(shorten, "a bigint, b bigint").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links(a, b)``: the smallest id that it is linked with, over any number of links.

    What is linked within a task is joined there.  Over the tasks, each round joins every id's larger neighbours, then
    its smaller ones, to the smallest; the rounds grow with the logarithm of the longest chain that is left, and no id's
    neighbours are ever gathered in one place.
    """
    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    def settled(pairs: DataFrame) -> bool:
        """Whether every id has either one smaller neighbour or only larger ones."""
        ups = pairs.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        roles = ups.union(pairs.select("b", F.lit(0), F.lit(1)))
        return roles.groupBy("id").agg((F.sum("up") + F.max("down")).alias("n")).where("n > 1").isEmpty()

    links = fewer_links(links)
    while not settled(links):
        both = links.union(links.select("b", "a"))
        low = smallest(both).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        low = smallest(large)
        small = large.join(low, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = fewer_links(small.union(low.select("a", F.col("m").alias("b"))))
    roots = links.select(F.col("b").alias("id")).distinct().withColumn("component", F.col("id"))
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Intersection sizes of all pairs of sets of distinct numbers."""
    lengths = [len(s) for s in sets]
    if len(sets) == 2:
        both = np.intersect1d(*sets, assume_unique=True).size
        return np.array([[lengths[0], both], [both, lengths[1]]])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), lengths)
    shared = uses[column] > 1
    order = np.argsort(column[shared], kind="stable")
    row, column = row[shared][order], np.cumsum(np.diff(column[shared][order], prepend=-1) > 0) - 1
    found = np.zeros((len(sets), len(sets)), np.float32)
    columns = int(column[-1]) + 1 if len(column) else 0
    width = max(1, min(columns, max(256, (1 << 22) // len(sets))))
    for a in range(0, columns, width):
        low, high = np.searchsorted(column, [a, a + width])
        part = np.zeros((len(sets), width), np.float32)
        part[row[low:high], column[low:high] - a] = 1
        found += part @ part.T
    found = found.astype(np.int64)
    np.fill_diagonal(found, lengths)
    return found


def roots(linked: np.ndarray) -> np.ndarray:
    """The first member of each row's component in a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        new = np.where(linked, label, len(label)).min(axis=1, initial=len(label))
        new = np.minimum(label, new)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs share at least ``percent`` of a hundred of their joint members."""
    common = overlaps(sets)
    size = np.diag(common)
    return 100 * common >= percent * (size[:, None] + size[None, :] - common)


def numbers(items: bytes) -> np.ndarray:
    """A set stored as its distinct 64-bit numbers."""
    return np.frombuffer(items, np.uint64)


def link_families(members: DataFrame, percent: int, unpack: Callable[[bytes], np.ndarray] = numbers) -> DataFrame:
    """Links ``a, b`` that connect exactly the members of each family joined by pairs of similar sets.

    ``members`` has ``family``, ``id`` and ``items``, which ``unpack`` turns into a set.  Small families are
    compared whole.  A larger one is dealt into blocks: each is compared within and with a few hubs; whoever
    is then outside the family's largest component meets every block.
    """
    send_package(members.sparkSession)
    needed = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.length("items")) / BLOCK_BYTES))
    sizes = members.groupBy("family").agg(F.count("*").alias("n"), F.least(needed, F.count("*")).alias("blocks"))
    sized = members.join(sizes, "family")

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("block", "ascending"), ("id", "ascending")])
        family, block, ids = (table[c].to_numpy() for c in ("family", "block", "id"))
        items = table["items"].combine_chunks()
        edge = np.flatnonzero((np.diff(family) != 0) | (np.diff(block) != 0)) + 1
        a, b = [], []
        for low, high in zip([0, *edge], [*edge, len(ids)]):
            if high - low > 1:
                linked = similar([unpack(x.as_py()) for x in items[low:high]], percent)
                first = roots(linked)
                joined = first != np.arange(high - low)
                a.append(ids[low:high][joined])
                b.append(ids[low:high][first[joined]])
        none = [np.zeros(0, np.int64)]
        return pa.table({"a": np.concatenate(a or none), "b": np.concatenate(b or none)})

    def compare(rows: DataFrame) -> DataFrame:
        return rows.groupBy("part").applyInArrow(link, "a bigint, b bigint")

    columns = ["family", "block", "id", "items"]
    bundles = -(-members.count() // BUNDLE) or 1
    small = sized.where("blocks = 1").withColumns({"block": F.lit(0).cast("bigint"), "part": F.pmod(F.xxhash64("family"), F.lit(bundles))})
    links = compare(small.select("part", *columns))
    large = sized.where("blocks > 1")
    if large.isEmpty():
        return links

    part = F.xxhash64("family", "block")
    own = large.withColumns({"block": F.pmod(F.xxhash64("id"), F.col("blocks"))})
    hubs = large.where(F.pmod(F.xxhash64("id", F.lit(2)), F.greatest(F.col("n") / HUBS, F.lit(1)).cast("bigint")) == 0)
    everywhere = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    guests = hubs.withColumns({"block": everywhere}).where(F.pmod(F.xxhash64("id"), F.col("blocks")) != F.col("block"))
    first = reliable_checkpoint(compare(own.unionByName(guests).withColumn("part", part).select("part", *columns)))
    label = connected_components(first)
    known = large.select("family", "id", "n", "blocks").join(label, "id", "left").withColumn("component", F.coalesce("component", "id"))
    main = known.groupBy("family", "component").count().groupBy("family").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    outside = reliable_checkpoint(known.join(main, "family").where("component <> main").select("family", "id", "n", "blocks"))
    chunks = outside.groupBy("family").agg(F.ceil(F.count("*") * F.first("blocks") / F.first("n")).alias("chunks"))
    late = large.join(outside.select("family", "id"), ["family", "id"]).join(chunks, "family")
    chunk = F.pmod(F.xxhash64("id", F.lit(1)), F.col("chunks"))
    late = late.withColumns({"block": everywhere, "chunk": chunk})
    there = own.join(chunks, "family").withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
    late = late.where(F.pmod(F.xxhash64("id"), F.col("blocks")) != F.col("block"))
    again = there.unionByName(late).withColumn("part", F.xxhash64("family", "block", "chunk"))
    return links.union(first).union(compare(again.select("part", *columns)))


class Sieve:
    """A fixed-size filter of 64-bit ids: it passes all that it was made of, and few others."""

    WORDS = 1 << 18

    def __init__(self, ids: DataFrame, spread: Column | None = None):
        """``spread`` (by default a hash of ``id``) is what ``passes`` is given later."""
        spread = F.xxhash64("id") if spread is None else spread
        bit = F.expr("shiftleft(1L, cast(h & 63 as int))")
        rows = ids.select(spread.alias("h")).groupBy(F.pmod(F.shiftright("h", 6), F.lit(self.WORDS)).alias("word")).agg(F.bit_or(bit).alias("bits")).collect()
        self.words = np.zeros(self.WORDS, np.int64)
        for row in rows:
            self.words[row["word"]] = row["bits"]

    def passes(self, spread: np.ndarray) -> np.ndarray:
        return self.words[(spread >> 6) % self.WORDS] >> (spread & 63) & 1 == 1


def alike(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether at least 8 of the 16 values, of four bits each, that two looks consist of are equal."""
    differ = a ^ b
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    return np.bitwise_count(differ & np.uint64(0x1111111111111111)) <= 8


class Hubs:
    """Members of buckets that others are compared with.  Who doesn't look like its bucket's hub moves on to a bucket of its kind."""

    def __init__(self):
        self.keys, self.ids, self.looks = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def link(self, keys: np.ndarray, ids: np.ndarray, looks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Links from rows to the hubs that they look like; the smallest of a new bucket becomes its hub."""
        order = np.argsort(ids, kind="stable")
        keys, ids, looks = keys[order], ids[order], looks[order]
        while len(keys):
            new, first = np.unique(keys, return_index=True)
            first = first[~np.isin(new, self.keys, assume_unique=True)]
            if len(first):
                found = zip((self.keys, self.ids, self.looks), (keys[first], ids[first], looks[first]))
                self.keys, self.ids, self.looks = (np.concatenate(c) for c in found)
                order = np.argsort(self.keys)
                self.keys, self.ids, self.looks = self.keys[order], self.ids[order], self.looks[order]
            at = np.searchsorted(self.keys, keys)
            near = alike(looks, self.looks[at])
            other = near & (ids != self.ids[at])
            yield ids[other], self.ids[at[other]]
            keys, ids, looks = mix(keys[~near] + np.uint64(1)), ids[~near], looks[~near]


def sorted_links(batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within buckets whose rows follow each other; only the hubs of the last bucket are carried along."""
    last, hubs = None, Hubs()
    for keys, ids, looks in batches:
        if not len(keys):
            continue
        if keys[0] != last:
            hubs = Hubs()
        begun, end = np.searchsorted(keys, keys[0], "right"), np.searchsorted(keys, keys[-1])
        yield from hubs.link(keys[:begun], ids[:begun], looks[:begun])
        if end:  # there is more than one bucket: those in between that have several members, then the last
            same = keys[begun + 1 : end] == keys[begun : max(begun, end - 1)]
            several = begun + np.flatnonzero(np.append(same, False) | np.append(False, same)) if len(same) else slice(0, 0)
            yield from Hubs().link(keys[several], ids[several], looks[several])
            hubs = Hubs()
            yield from hubs.link(keys[end:], ids[end:], looks[end:])
        last = keys[-1]


def bucket_cells(keys: np.ndarray, ids: np.ndarray, looks: np.ndarray) -> pa.Table:
    """``part, cells``: members of buckets, sorted, with all those of a part's buckets in one value."""
    order = np.argsort(keys)
    cells = np.stack([keys, ids.view(np.uint64), looks], 1)[order]
    part = (cells[:, 0] >> np.uint64(64 - PART_BITS)).astype(np.int64)
    edge = np.flatnonzero(np.diff(part, prepend=-1))
    found = [cells[a:b].tobytes() for a, b in zip(edge, [*edge[1:], len(cells)])]
    return pa.table({"part": part[edge], "cells": pa.array(found, pa.binary())})


def part_links(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the buckets of each part, whose rows follow each other.

    A part with more than ``PART_BYTES`` is taken piece by piece; only the hubs of its buckets are carried along.
    """
    def unpacked(held: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        cells = np.frombuffer(b"".join(held), np.uint64).reshape(-1, 3)
        cells = cells[np.argsort(cells[:, 0], kind="stable")]
        return cells[:, 0], cells[:, 1].view(np.int64), cells[:, 2]

    for _, values in groupby(rows, itemgetter(0)):
        hubs, held, size = None, [], 0
        for _, cells in values:
            held.append(cells)
            size += len(cells)
            if size > PART_BYTES:
                hubs = hubs or Hubs()
                yield from hubs.link(*unpacked(held))
                held, size = [], 0
        yield from hubs.link(*unpacked(held)) if hubs else sorted_links(iter([unpacked(held)]))


def bucket_links(rows: DataFrame) -> DataFrame:
    """Links ``a, b`` between members of a bucket that look alike; ``rows`` are those of ``bucket_cells``.

    Unrelated members that share a bucket by chance stay apart.  Spark brings the parts together, each with
    thousands of buckets, so it handles few rows; no bucket has to fit into memory.
    """
    send_package(rows.sparkSession)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = (row for b in batches for row in zip(b["part"].to_pylist(), b["cells"].to_pylist()))
        for a, b in part_links(cells):
            if len(a):
                yield pa.record_batch([a, b], ["a", "b"])

    return rows.repartition("part").sortWithinPartitions("part").mapInArrow(link, "a bigint, b bigint")
