"""The manifest of small tables against a direct computation."""

import hashlib

import pytest
from pyspark.sql import functions as F

from vatio.llm import manifest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_above(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([digest(*out[-1][i : i + 3]) for i in range(0, len(out[-1]), 3)])
    return out


def siblings(levels, place):
    out = []
    for nodes in levels[:-1]:
        run = place - place % 3
        out.append((nodes[run:place], nodes[place + 1 : run + 3]))
        place //= 3
    return out


def expected(rows):
    """Leaf, subroot, root, digest of the proof and root of the altered copy, from lists in memory."""
    def leaf(row, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], text)))

    groups = {}
    for row in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_above([leaf(r, r[2]) for r in groups[s]]) for s in names}
    crown = levels_above([trees[s][-1][0] for s in names])
    out = {}
    for i, s in enumerate(names):
        for place, row in enumerate(groups[s]):
            steps = siblings(trees[s], place) + siblings(crown, i)
            folded = leaf(row, row[3])
            for before, after in steps:
                folded = digest(*before, folded, *after)
            proof = digest(*(d for before, after in steps for d in before + after))
            out[row[0]] = (trees[s][0][place], trees[s][-1][0], crown[-1][0], proof, folded, folded == crown[-1][0])
    return out


@pytest.mark.parametrize("levels, bundle", [(7, 4096), (1, 5), (2, 3)])
def test_manifest_matches_direct_computation(spark, monkeypatch, levels, bundle):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BUNDLE", bundle)
    monkeypatch.setattr(manifest, "STRETCH", 4)
    sizes = {None: 4, "": 1, "b": 30, "é": 3, "z": 10, "a": 9}
    rows = [(7 * i % 1009, s, None if i % 5 == 0 else f"text {i}\né", f"text {i}\né" if i % 3 else "other") for s, n in sizes.items() for i in range(len(s or "x") * 100, len(s or "x") * 100 + n)]
    rows = [(i, *r[1:]) for i, r in enumerate(sorted(rows, key=str))]
    rows = [(i, s, t, None if t is None else c) for i, s, t, c in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, found string")
    docs = docs.withColumns({"family": F.lit(1), "digest": F.lit("x"), "part": F.lit("y"), "id": F.lit(0)})
    got = manifest.audit(docs, {"text": "found"}, ["doc_id", "source", "text"])
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(rows)


def test_manifest_of_odd_tables(spark):
    kind = "doc_id bigint, source string, text string"
    assert manifest.audit(spark.createDataFrame([], kind), {}, ["text"]).count() == 0
    one = manifest.audit(spark.createDataFrame([(1, "a", "x" * 3_000_000)], kind), {}, ["text"]).first()
    assert one["leaf"] == one["subroot"] == one["root"] == digest("3000000:", "x" * 3_000_000)
    assert one["proof_sha256"] == digest() and one["verified"]
    rows = manifest.audit(spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, None)], kind), {}, ["text"]).collect()
    assert len(rows) == 3 and len({r["leaf"] for r in rows}) == 2 and all(r["verified"] for r in rows)


def test_every_copy_is_folded_with_its_proof(spark, monkeypatch):
    monkeypatch.setattr(manifest, "fold", lambda leaf, proof: F.concat(leaf, F.lit("!")))
    docs = spark.createDataFrame([(1, "a", "x", "x"), (2, "a", "y", "z")], "doc_id bigint, source string, text string, found string")
    rows = manifest.audit(docs, {"text": "found"}, ["text"]).collect()
    assert {r["folded_root"] for r in rows} == {digest("1:x") + "!", digest("1:z") + "!"} and not any(r["verified"] for r in rows)
