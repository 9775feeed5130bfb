"""A Merkle manifest of a table: one digest that vouches for every row, and a proof for each.

Leaves are combined three at a time within a group of rows, and the groups'
digests likewise into the root.  The tree is computed by time-forward
processing: nodes are visited in the order of their labels (level, then place),
and a queue ordered by label delivers each digest to its parent.  A second sweep
in reverse order delivers to each child what its parent's proof holds.

Within a block of leaves the queue is a heap; between blocks it is Spark's
shuffle, which writes the digests to disk and sorts them.  No group of rows,
however large, is gathered in one task.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vatio.llm.tasks import send_package
from vatio.operators.energy import dense_rank_ids
from vatio.session import reliable_checkpoint

#: Children of a node, levels of the tree that one task sweeps, and nodes that share a task's group.
FAN, LEVELS, BUNDLE = 3, 7, 4096
#: Consecutive leaves whose family is looked up together.
STRETCH = 1 << 14
#: The columns of ``documents`` that a leaf vouches for.
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
PROOF = "array<struct<before:string,after:string>>"
NODES = "family bigint, place bigint, n bigint, digest string"


def record_digest(columns: list[str | Column]) -> Column:
    """Lowercase hex sha256 of a row's values: ``-`` for null, else its length in bytes, ``:`` and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: str, proof: str) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, F.col(leaf), lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def digest(nodes: list[str]) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def levels(n: int) -> int:
    """Levels above ``n`` consecutive nodes until a single one remains."""
    found = 0
    while n > 1:
        n, found = -(-n // FAN), found + 1
    return found


def forward(leaves: list[str], height: int) -> tuple[str, list[list[tuple[tuple[int, int], str]]]]:
    """The digest ``height`` levels above a block's leaves, and the children of each node in the order of labels."""
    queue = [((0, place), value) for place, value in enumerate(leaves)]
    families = []
    while queue[0][0][0] < height:
        (level, place), value = heapq.heappop(queue)
        children = [((level, place), value)]
        while queue and queue[0][0][0] == level and queue[0][0][1] // FAN == place // FAN:
            children.append(heapq.heappop(queue))
        heapq.heappush(queue, ((level + 1, place // FAN), digest([value for _, value in children])))
        families.append(children)
    return queue[0][1], families


def backward(families: list[list[tuple[tuple[int, int], str]]], height: int, above: tuple | None) -> dict[tuple[int, int], tuple | None]:
    """Each node's proof as nested pairs of a step and the parent's proof, given that of the block's top."""
    proofs = {(height, 0): above}
    for children in reversed(families):
        (level, place), _ = children[0]
        rest = proofs.pop((level + 1, place // FAN))
        values = [value for _, value in children]
        for i, (label, _) in enumerate(children):
            proofs[label] = ({"before": "".join(values[:i]), "after": "".join(values[i + 1 :])}, rest)
    return proofs


def steps(proof: tuple | None) -> list[dict[str, str]]:
    out = []
    while proof is not None:
        step, proof = proof
        out.append(step)
    return out


def blocks(table: pa.Table, tall: int) -> list[tuple[int, int, int]]:
    """Start, end and height (``tall`` at most) of each block's subtree in a table sorted by family and place."""
    size = FAN**tall
    family, place, n = (table[c].to_pylist() for c in ("family", "place", "n"))
    edges = [i for i in range(1, len(family)) if (family[i], place[i] // size) != (family[i - 1], place[i - 1] // size)]
    return [(a, b, min(tall, levels(n[a]))) for a, b in zip([0, *edges], [*edges, len(family)]) if b > a]


def climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the shrinking tables of digests above them, up to one node per family."""
    tall, size = LEVELS, FAN**LEVELS

    def rise(table: pa.Table) -> pa.Table:
        table = table.sort_by([("family", "ascending"), ("place", "ascending")])
        values, rows = table["digest"].to_pylist(), []
        for low, high, height in blocks(table, tall):
            at = {c: table[c][low].as_py() for c in ("family", "place", "n")}
            rows.append({"family": at["family"], "place": at["place"] // size, "n": -(-at["n"] // size), "digest": forward(values[low:high], height)[0]})
        return pa.Table.from_pylist(rows, pa.schema([("family", pa.int64()), ("place", pa.int64()), ("n", pa.int64()), ("digest", pa.string())]))

    tables = [nodes]
    while not tables[-1].where("n > 1").isEmpty():
        tables.append(reliable_checkpoint(bundled(tables[-1]).groupBy("part").applyInArrow(rise, NODES)))
    return tables


def bundled(nodes: DataFrame) -> DataFrame:
    """``nodes`` with a ``part`` shared by whole blocks; a part holds some thousand nodes."""
    parts = -(-nodes.count() // BUNDLE) or 1
    return nodes.withColumn("part", F.pmod(F.xxhash64("family", F.floor(F.col("place") / FAN**LEVELS)), F.lit(parts)))


def descend(tables: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest table with each node's ``top`` and ``proof``; ``tops`` has ``family, top, proof`` for the highest."""
    tall, size = LEVELS, FAN**LEVELS

    def sink(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes = nodes.drop_columns(["part"]).sort_by([("family", "ascending"), ("place", "ascending")])
        known = {(r["family"], r["place"]): r for r in above.to_pylist()}
        values, tops, found = nodes["digest"].to_pylist(), [], []
        for low, high, height in blocks(nodes, tall):
            parent, rest = known[nodes["family"][low].as_py(), nodes["place"][low].as_py() // size], None
            for step in reversed(parent["proof"]):
                rest = (step, rest)
            proofs = backward(forward(values[low:high], height)[1], height, rest)
            found += [steps(proofs[0, i]) for i in range(high - low)]
            tops += [parent["top"]] * (high - low)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return nodes.append_column("top", pa.array(tops, pa.string())).append_column("proof", pa.array(found, kind))

    proofs = tables[-1].join(tops, "family").select(*tables[-1].columns, "top", "proof")
    for nodes in reversed(tables[:-1]):
        parts = -(-nodes.count() // BUNDLE) or 1
        above = proofs.select("family", "place", "top", "proof").withColumn("part", F.pmod(F.xxhash64("family", "place"), F.lit(parts)))
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        proofs = bundled(nodes).groupBy("part").cogroup(above.groupBy("part")).applyInArrow(sink, f"{kinds}, top string, proof {PROOF}")
    return proofs


def prove(leaves: DataFrame) -> DataFrame:
    """``leaves(key, family_name, digest, ...)`` with ``subroot``, ``root`` and ``proof`` for each.

    Leaves ascend by key within a family, families by name, null first.  ``proof`` lists, from the leaf up to
    the root, the joined digests of the siblings before and after the node on the way.
    """
    send_package(leaves.sparkSession)
    ranked = dense_rank_ids(leaves, ["family_name", "key", "digest"], start=0)
    families = reliable_checkpoint(ranked.groupBy("family_name").agg(F.min("id").alias("family"), F.count("*").alias("n")))
    # a row per stretch of a family's places, so that no family's leaves meet in one task
    stretch = F.explode(F.sequence(F.floor(F.col("family") / STRETCH), F.floor((F.col("family") + F.col("n") - 1) / STRETCH))).alias("stretch")
    spread = families.select(F.col("family_name").alias("own_name"), "family", "n", stretch)
    same = F.col("family_name").eqNullSafe(F.col("own_name")) & (F.floor(F.col("id") / STRETCH) == F.col("stretch"))
    nodes = ranked.join(spread, same).withColumn("place", F.col("id") - F.col("family")).drop("own_name", "family_name", "stretch", "id")
    trees = climb(reliable_checkpoint(nodes))

    subroots = dense_rank_ids(trees[-1].select(F.col("family").alias("owner"), "digest"), ["owner"], start=0)
    count = F.lit(families.count()).alias("n")
    crown = climb(reliable_checkpoint(subroots.select(F.lit(0).cast("bigint").alias("family"), F.col("id").alias("place"), count, "digest", "owner")))
    root = crown[-1].first()
    top = crown[-1].select("family", F.col("digest").alias("top"), F.array().cast(PROOF).alias("proof"))
    subroots = descend(crown, top).select(F.col("owner").alias("family"), F.col("digest").alias("top"), "proof")
    proved = descend(trees, reliable_checkpoint(subroots)).withColumnRenamed("top", "subroot")
    return proved.withColumn("root", F.lit(root["digest"] if root else None).cast("string")).drop("family", "place", "n")


def audit(docs: DataFrame, found: dict[str, str], columns: list[str] = FIELDS, key: str = "doc_id", group: str = "source") -> DataFrame:
    """Each row's place in the manifest of ``docs``, and whether a copy of it still leads to the root.

    The copy has the values of other columns in the place of some: ``found`` maps a column to the one that holds
    what was found.  Rows are leaves even where they repeat or have null keys; equal rows have equal leaves.
    Every copy is folded with its proof, also where nothing in it differs.  An empty table gives no rows.  Texts of any length are hashed whole, where they are read.
    """
    leaf, copy = record_digest(columns), record_digest([found.get(c, c) for c in columns])
    leaves = docs.select(F.col(key).alias("key"), F.col(group).alias("family_name"), leaf.alias("digest"), copy.alias("copy"))
    proved = prove(reliable_checkpoint(leaves))
    siblings = F.concat_ws("", F.transform("proof", lambda step: F.concat(step["before"], step["after"])))
    rows = proved.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold("copy", "proof").alias("folded_root"))
    return rows.withColumn("verified", F.col("folded_root") == F.col("root"))
