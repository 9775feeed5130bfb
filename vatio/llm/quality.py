"""A quality classifier on random-indexing word vectors.

Every word, or run of other signs, has a sparse random index vector.  Its word
vector sums the index vectors of its neighbours over the whole corpus.  A
document pools the vectors of its words; a small two-layer network, trained on
labelled documents and calibrated by a temperature, turns that into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.arrays import run_hashes, runs, utf8
from vatio.llm.tasks import map_batches, send_package, small_batches
from vatio.session import reliable_checkpoint

#: Words are told apart by WORDS hash values; their vectors have SIZE components, sent around in slabs.
WORDS, SIZE, SLABS = 1 << 14, 32, 16
#: Components of an index vector that are not zero, and words to each side that count as neighbours.
ONES, NEAR = 2, 2
#: At most so many labelled documents train the network.
SAMPLE = 40_000
HIDDEN, EPOCHS = 32, 40

_random = np.random.default_rng(9)
PLACE = _random.integers(0, SIZE, (WORDS, ONES))
SIGN = _random.choice([-1.0, 1.0], (WORDS, ONES))
INDEX = np.zeros((WORDS, SIZE), np.float32)
np.add.at(INDEX, (np.arange(WORDS)[:, None], PLACE), SIGN)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash value of each word or run of other signs, case kept, and where each text starts among them."""
    data, offsets = utf8(column)
    kinds = np.full(256, 2, np.uint8)
    kinds[:33] = 0
    kinds[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    starts, ends, _ = runs(kinds[data], offsets)
    return (run_hashes(data, starts, ends) % np.uint64(WORDS)).astype(np.int64), np.searchsorted(starts, offsets)


def neighbour_sums(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """The sum of the index vectors beside each word, all in one row; texts are read a few megabytes at a time."""
    total = np.zeros(WORDS * SIZE)
    for batch in small_batches(batches):
        found, offsets = tokens(batch["text"])
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for near in range(1, NEAR + 1):
            together = owner[near:] == owner[:-near]
            left, right = found[:-near][together], found[near:][together]
            for word, other in ((left, right), (right, left)):
                for one in range(ONES):
                    total += np.bincount(word * SIZE + PLACE[other, one], SIGN[other, one], WORDS * SIZE)
    return total


def word_vectors(docs: DataFrame, text: str = "text") -> np.ndarray:
    """The word vectors of a corpus, one row per hash value, centred and of length 1; their size is fixed."""
    send_package(docs.sparkSession)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = neighbour_sums(batches).reshape(SLABS, -1).astype(np.float32)
        yield pa.record_batch([pa.array(range(SLABS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["slab", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for slab, sums in zip(batch["slab"].to_pylist(), batch["sums"].to_pylist()):
                total[slab] = total.get(slab, 0) + np.frombuffer(sums, np.float32)
        yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["slab", "sums"])

    kinds = "slab int, sums binary"
    rows = docs.select(F.col(text).alias("text")).mapInArrow(gather, kinds).repartition(SLABS, "slab").mapInArrow(add, kinds).collect()
    sums = np.zeros((SLABS, WORDS * SIZE // SLABS), np.float32)
    for row in rows:
        sums[row["slab"]] = np.frombuffer(row["sums"], np.float32)
    vectors = sums.reshape(WORDS, SIZE)
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return vectors - vectors.mean(axis=0)


def pool(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row per text: its mean word and index vectors, their lengths, and its number of words."""
    found, offsets = tokens(column)
    counts = np.diff(offsets)
    out = np.zeros((len(counts), 2 * SIZE + 3), np.float32)
    both = np.hstack([vectors, INDEX])
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
        if b > a:
            uses = np.bincount(found[a:b], minlength=WORDS) if b - a > WORDS else None
            out[i, : 2 * SIZE] = (uses @ both if uses is not None else both[found[a:b]].sum(axis=0)) / (b - a)
    out[:, -3] = np.linalg.norm(out[:, :SIZE], axis=1)
    out[:, -2] = np.linalg.norm(out[:, SIZE : 2 * SIZE], axis=1)
    out[:, -1] = np.log1p(counts)
    return out


@dataclass
class Network:
    """Two layers over standardised inputs; a temperature makes its probabilities honest."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, seed: int = 0) -> Network:
    """Fit on four fifths of the rows; the temperature comes from the rest.  Without rows, every score is 0.5."""
    random = np.random.default_rng(seed)
    width = x.shape[1]
    net = Network(np.zeros(width), np.ones(width), [random.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)])
    if not len(x):
        return net
    x = x.astype(np.float64)
    order = random.permutation(len(x))
    held, rest = order[: len(x) // 5], order[len(x) // 5 :]
    net.mean, net.scale = x[rest].mean(axis=0), x[rest].std(axis=0) + 1e-6
    first, second, step = [0.0] * 4, [0.0] * 4, 0
    for _ in range(EPOCHS):
        for part in np.array_split(random.permutation(rest), -(-len(rest) // 256)):
            w1, b1, w2, b2 = net.layers
            inputs = (x[part] - net.mean) / net.scale
            hidden = np.tanh(inputs @ w1 + b1)
            error = (1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[part]) / len(part)
            back = error[:, None] * w2 * (1 - hidden**2)
            step += 1
            for i, slope in enumerate((inputs.T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True))):
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                net.layers[i] = net.layers[i] - 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])
        loss = {t: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)}
        net.temperature = float(min(loss, key=loss.get))
    return net


def quality_scores(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, threshold: float = 0.3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``held_out``, ``score`` and ``predicted`` of every row of ``docs``.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad); labels of held-out keys, a fifth of all by CRC-32,
    and null labels are not learned from, and at most ``sample`` others are.  Null and empty texts get the
    score of a text without words.
    """
    vectors = word_vectors(docs, text)

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch([batch["key"], pa.array([x.tobytes() for x in pool(batch["text"], vectors)], pa.binary())], ["key", "features"])

    kind = docs.schema[key].dataType.simpleString()
    pooled = reliable_checkpoint(map_batches(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), features, f"key {kind}, features binary"))
    held_out = F.coalesce(F.crc32(F.col("key").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    learned = labels.select(F.col(key).alias("key"), "quality").where(F.col("quality").isNotNull() & ~held_out).distinct()
    known = pooled.join(learned, "key")
    share = min(1.0, 1.2 * sample / max(known.count(), 1))  # chosen by hash before they are sent, so each task sends its part only
    known = known.where(F.pmod(F.xxhash64("key"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
    rows = known.orderBy(F.xxhash64("key"), "key", "quality").limit(sample).select("features", "quality").collect()
    width = 2 * SIZE + 3
    net = train(np.frombuffer(b"".join(bytes(r["features"]) for r in rows), np.float32).reshape(-1, width), np.array([r["quality"] for r in rows], np.float64))

    def score(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = np.frombuffer(b"".join(batch["features"].to_pylist()), np.float32).reshape(-1, width)
        return pa.record_batch([batch["key"], pa.array(net(x).astype(np.float64))], ["key", "score"])

    scored = map_batches(pooled, score, f"key {kind}, score double")
    return scored.select(F.col("key").alias(key), held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
