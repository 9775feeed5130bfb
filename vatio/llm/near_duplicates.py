"""Near-duplicate documents by a chosen-path similarity join.

A document's signature holds the smallest hash of its shingles under many
hash functions.  Each of several independent trees sends every document down
randomly chosen branches: a branch picks one place of the signature, and
documents with the same value there meet in a node.  Small nodes are compared
exhaustively by signature.  Large ones first let go of those that resemble
their hub, and the rest branch again.  Documents that may be similar form
families, within which links are confirmed on full shingle sets.

Costs grow with the documents: equal sets are one from the start, and a node
that holds a third of all documents shrinks at once by comparison with its hub.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.arrays import int64, mix, shingles, words
from vatio.llm.components import Sieve, connected_components, link_families, roots
from vatio.llm.tasks import map_batches, send_package
from vatio.session import reliable_checkpoint

#: Places of a signature, and the independent trees; together they miss a pair at 80 % about once in 1,000.
PLACES, TREES = 64, 12
#: Nodes up to this size are compared exhaustively; at DEPTH, all that still share a node are one family.
LEAF, DEPTH = 2048, 5
#: Shares of equal signature places from which two may be similar, may share a similar third, or need no more branches.
MAYBE, RELATED, CLOSE = 0.6, 0.4, 0.75


FACTORS = np.random.default_rng(1).integers(1, 1 << 62, PLACES, np.uint64) * np.uint64(2) + np.uint64(1)
#: Items whose signatures are computed together.
SPAN = 1 << 15


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """For each non-empty set, the smallest of its items' hashes under each hash function."""
    out = np.empty((len(sets), PLACES), np.uint32)
    ends = np.cumsum([len(s) for s in sets])
    i = 0
    while i < len(sets):
        j = max(i + 1, int(np.searchsorted(ends, ends[i] + SPAN)))
        items, at = np.concatenate(sets[i:j]), np.concatenate([[0], ends[i : j - 1] - (ends[i] - len(sets[i]))])
        for k, factor in enumerate(FACTORS):
            out[i:j, k] = np.minimum.reduceat(items * factor, at) >> np.uint64(32)
        i = j
    return out


def branch(signatures: np.ndarray, nodes: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows and nodes one level further down.

    Each place of a node is chosen with probability 1 / (similarity * PLACES), by the node alone, so that
    similar documents choose alike and on average one branch keeps them together.
    """
    place = np.arange(PLACES, dtype=np.uint64)
    chance = mix(nodes[:, None] + (place * np.uint64(0x9E3779B97F4A7C15))[None, :])
    row, column = np.nonzero(chance < np.uint64(int((1 << 64) / (similarity * PLACES))))
    return row, mix(chance[row, column] ^ (signatures[row, column].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))


def _signatures(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, PLACES)


def sketches(docs: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``id, n_shingles, content`` (digest of the whole set) and ``signature`` per document."""
    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes, offsets = words(batch["text"])
        sets = [shingles(hashes[a:b], size) for a, b in zip(offsets[:-1], offsets[1:])]
        found = iter(signatures([s for s in sets if len(s)]))
        columns = [[len(s) for s in sets], [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], [next(found).tobytes() if len(s) else None for s in sets]]
        return pa.record_batch([batch["id"], *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.binary(), pa.binary())))], ["id", "n_shingles", "content", "signature"])

    return map_batches(docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")), sketch, "id bigint, n_shingles bigint, content binary, signature binary")


def candidate_links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that put all pairs that may be similar into one family; ``sets`` has ``id, signature``."""
    send_package(sets.sparkSession)

    def plant(batch: pa.RecordBatch) -> pa.Table:
        signatures, ids = _signatures(batch["signature"]), batch["id"].to_numpy()
        found = [branch(signatures, np.full(len(ids), mix(np.array([tree + 1], np.uint64))[0]), similarity) for tree in range(TREES)]
        row, node = (np.concatenate(x) for x in zip(*found))
        return pa.table({"node": int64(node), "id": ids[row]})

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("node", "ascending"), ("id", "ascending")])
        node, ids, signatures = table["node"].to_numpy(), table["id"].to_numpy(), _signatures(table["signature"])
        edge = np.flatnonzero(np.diff(node)) + 1
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for low, high in zip([0, *edge], [*edge, len(ids)]):
            own = signatures[low:high]
            first = roots(np.stack([(own == x).mean(axis=1) >= MAYBE for x in own]))
            joined = first != np.arange(high - low)
            a.append(ids[low:high][joined])
            b.append(ids[low:high][first[joined]])
        return pa.table({"a": np.concatenate(a), "b": np.concatenate(b)})

    def descend(batch: pa.RecordBatch) -> pa.Table:
        """Links to the hub (``node`` is null), and the next nodes of those that differ from it (``hub`` is null)."""
        signatures, ids = _signatures(batch["signature"]), batch["id"].to_numpy()
        share = (signatures == _signatures(batch["hub_signature"])).mean(axis=1)
        far = np.flatnonzero(share < CLOSE)
        row, node = branch(signatures[far], batch["node"].to_numpy()[far].view(np.uint64), similarity)
        links = pa.table({"id": ids, "hub": batch["hub"]}).filter(pa.array(share >= RELATED))
        return pa.concat_tables([links, pa.table({"id": ids[far[row]], "node": int64(node)})], promote_options="default").select(["node", "id", "hub"])

    nodes = map_batches(sets, plant, "node bigint, id bigint")
    links = []
    for depth in range(1, DEPTH + 1):
        shared = nodes.groupBy("node").agg(F.count("*").alias("n"), F.min("id").alias("hub")).where("n > 1")
        nodes = reliable_checkpoint(nodes.join(shared, "node"))
        small = nodes.where(F.col("n") <= LEAF)
        bundles = -(-small.count() // 4096) or 1
        part = F.pmod(F.xxhash64("node"), F.lit(bundles)).alias("part")
        links.append(small.join(sets, "id").select(part, "node", "id", "signature").groupBy("part").applyInArrow(compare, "a bigint, b bigint"))
        large = nodes.where(F.col("n") > LEAF)
        if large.isEmpty():
            break
        if depth == DEPTH:
            links.append(large.select(F.col("id").alias("a"), F.col("hub").alias("b")))
            break
        hubs = shared.where(F.col("n") > LEAF).join(sets.withColumnsRenamed({"id": "hub", "signature": "hub_signature"}), "hub").select("node", "hub_signature")
        rows = large.join(sets, "id").join(hubs, "node").select("node", "id", "hub", "signature", "hub_signature")
        below = reliable_checkpoint(map_batches(rows, descend, "node bigint, id bigint, hub bigint"))
        links.append(below.where("hub is not null").select(F.col("id").alias("a"), F.col("hub").alias("b")))
        nodes = below.where("node is not null").select("node", "id")
    out = links[0]
    for more in links[1:]:
        out = out.union(more)
    return out


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document its number of shingles, its component of near-duplicates and whether it is the one to keep.

    Two documents are linked when their sets of distinct shingles share at least ``percent`` of a hundred of
    their joint members.  ``component_id`` is the smallest key that a document reaches over links, ``kept``
    holds for that document.  Texts without words (null and empty ones too) are linked with nothing.  Rows that
    repeat a key stand for one document and share its verdict; rows without a key are kept, each on its own.
    """
    known = reliable_checkpoint(sketches(docs, shingle_words, key, text))
    full = known.where("n_shingles > 0 and id is not null")
    sets = reliable_checkpoint(full.groupBy("content").agg(F.min("id").alias("id"), F.first("signature").alias("signature")).drop("content"))
    families = connected_components(candidate_links(sets, percent / 100)).withColumnRenamed("component", "family")
    families = reliable_checkpoint(families)

    sieve = Sieve(families)

    def items(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch = batch.filter(pa.array(sieve.passes(batch["spread"].to_numpy())))
        hashes, offsets = words(batch["text"])
        found = [shingles(hashes[a:b], shingle_words).tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.record_batch([batch["id"], pa.array(found, pa.binary())], ["id", "items"])

    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text")).where("id is not null")
    members = map_batches(texts.withColumn("spread", F.xxhash64("id")), items, "id bigint, items binary")
    members = reliable_checkpoint(members.join(families, "id").select("family", "id", "items"))
    copies = full.join(full.groupBy("content").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1"), "content")
    links = link_families(members, percent).union(copies.select(F.col("id").alias("a"), "b"))
    label = connected_components(links)
    found = known.select("id", "n_shingles").join(label, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
    return found.select(F.col("id").alias(key), "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
