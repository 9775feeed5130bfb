"""Hard negatives: vectors of another label that score almost as high as an anchor's positives.

Scores are inner products of vectors rounded down to integers.  Every vector is
stored with its angle to the nearest of some reference directions.  By the
triangle inequality on the sphere, an anchor's own angle to that reference
confines the angle between the two, and their lengths turn this interval into
bounds of the score.  Stored in order of reference and angle, vectors form short
windows; only windows whose bounds overlap the scores that an anchor still needs
are scored.

What an anchor needs is narrowed by growing samples: the best found in an eighth
of the rows are a bar that few of all rows pass, and none of the true answers miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.llm.tasks import map_batches, send_package
from vatio.session import reliable_checkpoint, work_dir

#: Rows of the first sample, on average at most, and how many of them are reference directions at most.
FIRST, REFERENCES = 2048, 1024
#: Each sample is so many times the one before it.
STEP = 8
#: Anchors searched at once, and rows of a window at most.
BLOCK, WINDOW = 4096, 256
#: Integer scores up to this size are exact in the arithmetic used.
EXACT = 2**53
FOUND = "anchor int, slot int, id bigint, score bigint"
RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def angles(x: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angles between rows and references; a right angle where one is zero."""
    length = np.outer(np.sqrt((x**2).sum(axis=1)), np.sqrt((references**2).sum(axis=1)))
    return np.arccos(np.clip(np.divide(x @ references.T, length, out=np.zeros_like(length), where=length > 0), -1, 1))


def nearest_reference(x: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest reference and the angle to it."""
    nearest, angle = np.zeros(len(x), np.int64), np.zeros(len(x))
    for low in range(0, len(x), WINDOW):
        found = angles(x[low : low + WINDOW], references)
        nearest[low : low + WINDOW], angle[low : low + WINDOW] = found.argmin(axis=1), found.min(axis=1)
    return nearest, angle


def bounds(own: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """Smallest and largest cosine between anchors and rows, by their angles to one reference: ``own``, and ``low`` to ``high``."""
    nearest = np.maximum(0, np.maximum(low - own, own - high))
    farthest = np.where(own + high <= np.pi, own + high, np.where(own + low >= np.pi, 2 * np.pi - own - low, np.pi))
    return np.cos(farthest), np.cos(nearest)


@dataclass
class Wanted:
    """Anchors and, for each of their slots, the scores wanted: within a range, and as good as a score and key found."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray
    angles: np.ndarray
    same: bool
    low: np.ndarray
    high: np.ndarray
    last_id: np.ndarray

    def windows(self, reference: np.ndarray) -> Iterator[tuple[int, int]]:
        """Runs of rows with the same reference, cut to the size of a window."""
        edges = [0, *(np.flatnonzero(np.diff(reference)) + 1), len(reference)]
        for start, end in zip(edges[:-1], edges[1:]):
            for low in range(start, end, WINDOW):
                yield low, min(end, low + WINDOW)

    def search(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray, reference: np.ndarray, angle: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Anchor, slot, key and score of all wanted rows, window by window."""
        length, own_length = np.sqrt((x**2).sum(axis=1)), np.sqrt((self.x**2).sum(axis=1))
        least, most = self.low.min(axis=1), self.high.max(axis=1)
        for a, b in self.windows(reference):
            low, high = bounds(self.angles[:, reference[a]], angle[a:b].min(), angle[a:b].max())
            short, long = length[a:b].min() * own_length, length[a:b].max() * own_length
            slack = 1 + 1e-6 * long
            possible = np.where(high > 0, long, short) * high + slack >= least
            possible &= np.where(low > 0, short, long) * low - slack <= most
            chosen = np.flatnonzero(possible)
            score = x[a:b] @ self.x[chosen].T
            fits = (score >= least[chosen]) & (score <= most[chosen]) & ((labels[a:b, None] == self.labels[chosen]) == self.same)
            row, column = np.nonzero(fits)
            score, anchor, row = score[row, column], chosen[column], row + a
            other = ids[row] != self.ids[anchor]
            score, anchor, row = score[other], anchor[other], row[other]
            for slot in range(self.low.shape[1]):
                better = (score > self.low[anchor, slot]) | ((score == self.low[anchor, slot]) & (ids[row] <= self.last_id[anchor, slot]))
                good = better & (score <= self.high[anchor, slot])
                yield anchor[good].astype(np.int32), np.full(good.sum(), slot, np.int32), ids[row[good]], score[good].astype(np.int64)

    def raise_bar(self, found: tuple[np.ndarray, ...], k: int) -> None:
        """Want only what is at least as good as the ``k``-th found; ``found`` holds at most ``k`` of each slot, best first."""
        anchor, slot, ids, score = found
        group = anchor.astype(np.int64) * self.low.shape[1] + slot
        last = np.flatnonzero(np.append(group[1:] != group[:-1], True)) if len(group) else np.zeros(0, np.int64)
        last = last[np.diff(np.append(-1, last)) == k]
        self.low[anchor[last], slot[last]] = score[last]
        self.last_id[anchor[last], slot[last]] = ids[last]


def best(parts: list[tuple[np.ndarray, ...]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best of each anchor and slot, in order."""
    anchor, slot, ids, score = (np.concatenate(c) for c in zip(*parts))
    order = np.lexsort((ids, -score, slot, anchor))
    anchor, slot, ids, score = anchor[order], slot[order], ids[order], score[order]
    new = np.append(True, (anchor[1:] != anchor[:-1]) | (slot[1:] != slot[:-1])) if len(anchor) else np.zeros(0, bool)
    rank = np.arange(len(anchor)) - np.maximum.accumulate(np.where(new, np.arange(len(anchor)), 0))
    return tuple(c[rank < k] for c in (anchor, slot, ids, score))


def arrays(batch: pa.RecordBatch | pa.Table, size: int) -> tuple[np.ndarray, ...]:
    """Keys, labels and vectors of a batch."""
    x = pa.array([], pa.list_(pa.float64())) if not batch.num_rows else batch["x"]
    x = x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x
    return batch["id"].to_numpy(), batch["label"].to_numpy(), x.flatten().to_numpy().reshape(-1, size)


def search(rows: DataFrame, wanted: Wanted, size: int, k: int) -> DataFrame:
    """The ``k`` best rows for each anchor and slot of ``wanted``, with their ``rank``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                for found in wanted.search(*arrays(batch, size), batch["reference"].to_numpy(), batch["angle"].to_numpy()):
                    if len(found[0]):
                        yield pa.record_batch([pa.array(c) for c in found], ["anchor", "slot", "id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return rows.drop("spread").mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def usable(vectors: DataFrame, scale: int, key: str, column: str, label: str) -> DataFrame:
    """``id, label, x`` of the rows that take part; ``x`` is rounded down to whole numbers."""
    x = F.transform(F.col(column), lambda v: F.floor(v.cast("double") * scale).cast("double"))
    finite = F.forall(F.col(column), lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(column) > 0) & finite)
    rows = rows.select(F.col(key).cast("bigint").alias("id"), F.xxhash64(F.col(label)).alias("label"), x.alias("x"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.label", "row.x")


def hard_negatives(
    vectors: DataFrame, every: int = 100, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256,
    key: str = "vec_id", column: str = "embedding", label: str = "label",
) -> DataFrame:
    """For each anchor and positive the best rows of another label that score at most as high, and ``percent`` of it at least.

    Anchors are the rows whose key ``every`` divides; their positives are the best rows of the same label.  Ties
    go to the smaller key.  The result is exact.  Rows without a key, label or vector, of another length than
    most, or with null or non-finite components take no part; of rows with the same key, one does.  Vectors so
    long that scores would lose digits are refused.
    """
    spark = vectors.sparkSession
    send_package(spark)
    known = reliable_checkpoint(usable(vectors, scale, key, column, label))
    norm = F.aggregate("x", F.lit(0.0), lambda total, v: total + v * v)
    usual = known.groupBy(F.size("x").alias("size")).agg(F.count("*").alias("n"), F.max(norm).alias("longest")).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], RESULT)
    size, n = usual["size"], usual["n"]
    if usual["longest"] >= EXACT:
        raise ValueError("vectors are too long for exact scores; choose a smaller scale")
    known = known.where(F.size("x") == size).withColumn("spread", F.xxhash64("id", F.lit(13)))

    def share(part: int) -> Column:
        return F.pmod("spread", F.lit(part)) == 0

    parts = [STEP]
    while n / parts[-1] > FIRST:
        parts.append(parts[-1] * STEP)
    first = arrays(known.where(share(parts[-1])).select("id", "label", "x").toArrow(), size)
    references = np.vstack([first[2][: min(REFERENCES, int(n**0.5))], np.eye(1, size)])

    def place(batch: pa.RecordBatch) -> pa.Table:
        nearest, angle = nearest_reference(arrays(batch, size)[2], references)
        return pa.Table.from_batches([batch]).append_column("reference", pa.array(nearest)).append_column("angle", pa.array(angle))

    stored = map_batches(known, place, "id bigint, label bigint, x array<double>, spread bigint, reference bigint, angle double")
    order = ["reference", "angle", "id"]
    stored = reliable_checkpoint(reliable_checkpoint(stored).repartitionByRange(*order).sortWithinPartitions(*order))
    first = (*first, *nearest_reference(first[2], references))
    first = [c[np.argsort(first[3], kind="stable")] for c in first]

    def narrowed(wanted: Wanted, k: int) -> DataFrame:
        """The answer over all rows, once the bar is raised by each sample."""
        nothing = tuple(np.zeros(0, t) for t in (np.int32, np.int32, np.int64, np.int64))
        wanted.raise_bar(best([nothing, *wanted.search(*first)], k), k)
        for part in parts[-2::-1]:
            found = search(stored.where(share(part)), wanted, size, k).orderBy("anchor", "slot", "rank").toArrow()
            wanted.raise_bar(tuple(found[c].to_numpy() for c in ("anchor", "slot", "id", "score")), k)
        return search(stored, wanted, size, k)

    anchors = known.where(F.col("id") % every == 0)
    blocks = -(-anchors.count() // BLOCK)
    folder = work_dir(spark, "hard-negatives")
    for block in range(blocks):
        ids, labels, x = arrays(anchors.where(F.pmod("spread", F.lit(blocks)) == block).select("id", "label", "x").toArrow(), size)
        if not len(ids):
            continue
        shape, turned = (len(ids), 1), angles(x, references).astype(np.float32)
        wanted = Wanted(ids, labels, x, turned, True, np.full(shape, -np.inf), np.full(shape, np.inf), np.zeros(shape, np.int64))
        found = narrowed(wanted, positives).toArrow()
        anchor, rank = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
        score, positive, least, most = (np.full((len(ids), positives), v) for v in (0, 0, np.inf, -np.inf))
        score[anchor, rank], positive[anchor, rank] = found["score"].to_numpy(), found["id"].to_numpy()
        least[anchor, rank], most[anchor, rank] = -(-percent * score[anchor, rank] // 100), score[anchor, rank]
        wanted = Wanted(ids, labels, x, turned, False, least, most, np.full(score.shape, np.iinfo(np.int64).max))
        names = spark.createDataFrame(
            pa.table({
                "anchor": np.repeat(np.arange(len(ids), dtype=np.int32), positives), "slot": np.tile(np.arange(positives, dtype=np.int32), len(ids)),
                "anchor_id": np.repeat(ids, positives), "positive_id": positive.ravel(), "positive_score": score.ravel(),
            })
        )
        rows = narrowed(wanted, negatives).join(F.broadcast(names), ["anchor", "slot"])
        rows = rows.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        rows.write.parquet(f"{folder}/block={block}")
    return spark.read.schema(RESULT).parquet(folder).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score") if blocks else spark.createDataFrame([], RESULT)
