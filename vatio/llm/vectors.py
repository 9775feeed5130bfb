"""Nearest neighbours by largest inner product over balanced posting lists.

Centres fitted on a sample divide the vectors into lists of similar size.  A
vector near a boundary is put into several lists.  A query finds its nearest
centres by a walk over a graph that fits into memory and searches the lists
whose distance is within a ratio of the nearest's.  That ratio is measured: some
queries are first compared with every vector, and it must reach their neighbours.
The nearest lists are searched first; the others then only return scores that can
still be among the best.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.llm.tasks import map_batches, send_package
from vatio.session import reliable_checkpoint

#: Vectors that the centres are fitted on, at most; every vector is indexed.
SAMPLE = 50_000
#: Vectors a list has on average, and lists a vector may be in.
LIST, COPIES = 200, 4
#: A vector joins lists whose squared distance is within this ratio of the nearest's.
JOIN_RATIO = 1.15
#: Share of the true neighbours that the searched lists hold, and queries it is measured on.
RECALL, PROBES = 0.95, 100
#: Members of a list searched in one task, and queries.
CHUNK = 4096
#: Lists searched first for each query; each further step searches so many times more.
FIRST, GROWTH = 4, 4
#: Links of a centre to its nearest others, from others that have it among their nearest, and to any others.
LINKS, BACK, LEAPS = 32, 64, 8
#: Centres that a walk over the graph keeps in view at least.
VIEW = 160


@dataclass
class Centres:
    """Centres of the lists and, for each, the nearest others."""

    points: np.ndarray
    graph: np.ndarray

    def nearest(self, x: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Centres and squared distances of the ``n`` found nearest to each row, by a walk of all rows over the graph.

        Where a walk would see about as many centres as there are, all are measured.
        """
        n, size = min(n, len(self.points)), len(self.points)
        width, own = max(2 * n, VIEW), (x**2).sum(axis=1)[:, None]
        norms = (self.points**2).sum(axis=1)
        if size <= width * self.graph.shape[1] // 4:
            far = norms - 2 * x @ self.points.T
            best = np.argsort(far, axis=1, kind="stable")[:, :n]
            return best, np.take_along_axis(far, best, 1) + own

        rows = np.arange(len(x))[:, None]
        far = np.full((len(x), size), np.inf, np.float32)  # of the centres seen so far
        open_ = np.zeros((len(x), size), bool)  # seen, but their links not followed yet
        more = np.broadcast_to(np.linspace(0, size - 1, width).astype(np.int64), (len(x), width))
        while True:
            new = np.isinf(far[rows, more])
            measured = norms[more] - 2 * np.einsum("id,ijd->ij", x, self.points[more])
            open_[rows, more] |= new
            far[rows, more] = measured
            best = np.argpartition(far, width - 1, axis=1)[:, :width]
            follow = np.where(open_[rows, best], far[rows, best], np.inf)
            order = np.argsort(follow, axis=1)[:, :8]
            if np.isinf(np.take_along_axis(follow, order, 1)).all():
                break
            chosen = np.take_along_axis(best, order, 1)
            open_[rows, chosen] = False
            more = self.graph[chosen].reshape(len(x), -1)
        order = np.argsort(far[rows, best], axis=1, kind="stable")[:, :n]
        best = np.take_along_axis(best, order, 1)
        return best, far[rows, best] + own

    def within(self, x: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres of each query in order, and which of them are within ``ratio`` of the nearest's distance."""
        n = 16
        while True:
            near, distance = self.nearest(x, n)
            inside = distance <= distance[:, :1] * ratio + 1e-9
            if n >= len(self.points) or not inside[:, -1].any():
                return near, inside
            n *= 4

    def joined(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres of each stored vector, and which of their lists it joins."""
        near, distance = self.nearest(x, COPIES)
        return near, distance <= distance[:, :1] * JOIN_RATIO + 1e-12


def fit_centres(sample: np.ndarray, count: int, seed: int = 0) -> Centres:
    """K-means whose crowded centres look farther away in each round, which balances the lists."""
    random = np.random.default_rng(seed)
    points = sample[random.permutation(len(sample))[: max(1, min(count, len(sample)))]]
    weight, scale = np.zeros(len(points)), sample.var(axis=0).sum() + 1e-12
    for _ in range(12):
        own = np.concatenate([np.argmin((points**2).sum(axis=1) + weight - 2 * part @ points.T, axis=1) for part in np.array_split(sample, -(-len(sample) // 4096))])
        uses = np.bincount(own, minlength=len(points))
        sums = np.zeros_like(points)
        np.add.at(sums, own, sample)
        points = np.where(uses[:, None] > 0, sums / np.maximum(uses, 1)[:, None], sample[random.integers(0, len(sample), len(points))])
        weight += 0.05 * scale * (uses / uses.mean() - 1).clip(-1, 1)
    degree = min(len(points), LINKS + 1)
    norms = (points**2).sum(axis=1)
    graph = np.concatenate([np.argpartition(norms - 2 * part @ points.T, degree - 1, axis=1)[:, :degree] for part in np.array_split(points, -(-len(points) // 1024))])
    # links back, from the least linked first, so that every centre can be reached
    here, there = np.repeat(np.arange(len(points)), degree), graph.ravel()
    order = np.lexsort((np.bincount(there, minlength=len(points))[here], there))
    here, there = here[order], there[order]
    place = np.arange(len(there)) - np.searchsorted(there, there)
    back = np.repeat(np.arange(len(points))[:, None], BACK, axis=1)
    back[there[place < BACK], place[place < BACK]] = here[place < BACK]
    return Centres(points, np.hstack([graph, back, random.integers(0, len(points), (len(points), LEAPS))]))


def ratio_to_search(points: DataFrame, probes: np.ndarray, centres: Centres, lifted: Callable[[np.ndarray, bool], np.ndarray], k: int) -> float:
    """Lists within this ratio of the nearest's distance hold ``RECALL`` of the ``k`` true neighbours of the probes."""
    count, size = probes.shape

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score, kept = np.full((count, k), -np.inf), np.zeros((count, k, size))
        for batch in batches:
            rows = batch["x"].flatten().to_numpy().reshape(-1, size)
            if not len(rows):
                continue
            own = probes @ rows.T
            top = np.argpartition(-own, min(k, len(rows) - 1), axis=1)[:, : k + 1]
            found, own = rows[top], np.take_along_axis(own, top, 1)
            own[(found == probes[:, None]).all(axis=2)] = -np.inf
            score, kept = np.hstack([score, own]), np.hstack([kept, found])
            best = np.argsort(-score, axis=1)[:, :k]
            score, kept = np.take_along_axis(score, best, 1), np.take_along_axis(kept, best[:, :, None], 1)
        needed = np.empty((count, k))
        for i in range(count):
            near, joins = centres.joined(lifted(kept[i], False))
            own = ((centres.points - lifted(probes[i : i + 1], True)) ** 2).sum(axis=1)
            needed[i] = np.where(joins, own[near], np.inf).min(axis=1) / (own.min() + 1e-12)
        yield pa.record_batch([pa.array([score.tobytes()]), pa.array([needed.tobytes()])], ["score", "needed"])

    parts = points.select("x").mapInArrow(compare, "score binary, needed binary").collect()
    score = np.hstack([np.frombuffer(r["score"]).reshape(count, k) for r in parts])
    needed = np.hstack([np.frombuffer(r["needed"]).reshape(count, k) for r in parts])
    best = np.argsort(-score, axis=1)[:, :k]
    needed = np.sort(np.take_along_axis(needed, best, 1)[np.take_along_axis(score, best, 1) > -np.inf])
    return float(needed[int(np.ceil(RECALL * len(needed))) - 1]) if len(needed) else 1.0


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product found for each query.

    ``queries`` has columns like ``vectors``; a query's own key is no answer.  Ties go to the smaller key.
    Scores are exact, in double precision.  Vectors without a key, null, zero, of another length than most, or
    with null or non-finite components take no part.  Equal vectors are indexed as one; the smallest ``k + 1``
    keys of each are enough for any answer.
    """
    send_package(vectors.sparkSession)
    x = F.col(column).cast("array<double>")
    good = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("x", lambda v: v != 0)

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(key).alias("id"), x.alias("x")).where(F.col("id").isNotNull() & F.col("x").isNotNull()).where(good).distinct()

    norm = F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v)
    usual = clean(vectors).groupBy(F.size("x").alias("n")).agg(F.count("*").alias("uses"), F.max(norm).alias("longest")).orderBy(F.desc("uses"), "n").first()
    if usual is None:
        return clean(vectors).select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    size, longest = usual["n"], usual["longest"]
    few = clean(vectors).where(F.size("x") == size).withColumn("r", F.row_number().over(Window.partitionBy("x").orderBy("id"))).where(F.col("r") <= k + 1)
    points = reliable_checkpoint(few.groupBy("x").agg(F.sort_array(F.collect_set("id")).alias("ids")).withColumn("point", F.col("ids")[0]))
    total = points.count()

    def lifted(rows: np.ndarray, query: bool) -> np.ndarray:
        """One more component, with which the largest inner product is the smallest distance."""
        last = np.zeros(len(rows)) if query else np.sqrt(np.maximum(0, longest - (rows**2).sum(axis=1)))
        return np.hstack([rows, last[:, None]])

    def some(rows: DataFrame, column: str, n: int, of: int) -> np.ndarray:
        """About ``n`` of ``of`` vectors, chosen by hash before they are sent."""
        share = min(1.0, 1.2 * n / max(of, 1))
        chosen = rows.where(F.pmod(F.xxhash64(column), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
        return np.array([r["x"] for r in chosen.orderBy(F.xxhash64(column)).select("x").limit(n).collect()], np.float64).reshape(-1, size)

    centres = fit_centres(lifted(some(points, "point", SAMPLE, total), False), -(-total // LIST))

    asked = reliable_checkpoint(clean(queries).where(F.size("x") == size))
    alike = reliable_checkpoint(asked.groupBy("x").agg(F.min("id").alias("query")))  # equal queries are searched once
    probes = some(alike, "query", PROBES, alike.count())
    ratio = ratio_to_search(points, probes, centres, lifted, k) if len(probes) else 1.0

    def lists(batch: pa.RecordBatch, query: bool) -> pa.Table:
        rows = lifted(batch["x"].flatten().to_numpy().reshape(-1, size), query)
        # a query may search hundreds of lists, so its vector isn't repeated for each
        kept = batch.select(["query"]) if query else batch
        rows_at, found, places = ([np.zeros(0, np.int64)] for _ in range(3))
        for low in range(0, len(rows), 256):
            part = rows[low : low + 256]
            near, joins = centres.within(part, ratio) if query else centres.joined(part)
            row, place = np.nonzero(joins)
            rows_at.append(row + low)
            found.append(near[row, place])
            places.append(place)
        table = pa.Table.from_batches([kept]).take(pa.array(np.concatenate(rows_at))).append_column("list", pa.array(np.concatenate(found)))
        return table.append_column("place", pa.array(np.concatenate(places))) if query else table

    kind = vectors.schema[key].dataType.simpleString()
    members = reliable_checkpoint(map_batches(points.select("point", "x"), lambda b: lists(b, False), f"point {kind}, x array<double>, list bigint"))
    chunks = reliable_checkpoint(members.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).alias("chunks")))
    wanted = reliable_checkpoint(map_batches(alike.select("query", "x"), lambda b: lists(b, True), f"query {kind}, list bigint, place bigint"))
    last = wanted.agg(F.max("place")).first()[0] or 0

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        point, ids, least = left["point"].combine_chunks(), right["query"].combine_chunks(), right["least"].to_numpy()
        a, b = (t["x"].combine_chunks().flatten().to_numpy().reshape(-1, size) for t in (left, right))
        out = [pa.table({"query": ids[:0], "point": point[:0], "score": pa.array([], pa.float64())})]
        for low in range(0, len(b) if len(a) else 0, 512):
            score = b[low : low + 512] @ a.T
            n = min(k + 1, len(a))
            top = np.argpartition(-score, n - 1, axis=1)[:, :n]
            row = np.repeat(np.arange(len(score)), n)
            exact = (b[row + low] * a[top.ravel()]).sum(axis=1)
            good = exact >= least[row + low]
            out.append(pa.table({"query": ids.take(pa.array((row + low)[good])), "point": point.take(pa.array(top.ravel()[good])), "score": exact[good]}))
        return pa.concat_tables(out)

    best = Window.partitionBy("query").orderBy(F.desc("score"), "point")
    pairs, low, high = None, 0, FIRST
    while low <= last:
        # the lists of this step, each with the score that an answer must reach by now
        now = wanted.where((F.col("place") >= low) & (F.col("place") < high)).join(alike.hint("merge"), "query")
        if pairs is None:
            now = now.withColumn("least", F.lit(float("-inf")))
        else:
            full = pairs.groupBy("query").agg(F.count("*").alias("n"), F.min("score").alias("least")).where(F.col("n") > k).drop("n")
            now = now.join(full, "query", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
        # members of a long list are divided, and the queries that share a list; sizes of vectors are misjudged, so never broadcast them
        crowd = now.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).alias("parts")).join(chunks, "list")
        own = members.hint("merge").join(crowd, "list").withColumn("chunk", F.pmod(F.xxhash64("point"), F.col("chunks")))
        own = own.withColumn("part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
        now = now.hint("merge").join(crowd, "list").withColumn("part", F.pmod(F.xxhash64("query"), F.col("parts")))
        now = now.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)))
        dealt = ["list", "chunk", "part"]
        found = own.select(*dealt, "point", "x").groupBy(*dealt).cogroup(now.select(*dealt, "query", "x", "least").groupBy(*dealt)).applyInArrow(search, f"query {kind}, point {kind}, score double")
        found = (found if pairs is None else found.unionByName(pairs)).groupBy("query", "point").agg(F.max("score").alias("score"))
        pairs = reliable_checkpoint(found.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).drop("r"))
        low, high = high, high * GROWTH

    asked = asked.join(alike, "x").select(F.col("id").alias("query_id"), "query")
    found = asked.join(pairs, "query").join(points.select("point", "ids"), "point").select("query_id", F.explode("ids").alias("vec_id"), "score").where("vec_id <> query_id")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
