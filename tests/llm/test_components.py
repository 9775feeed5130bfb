"""Links within families too large to be compared in one task."""

import itertools
import random

import numpy as np
import pytest

from vatio.llm import components


@pytest.mark.parametrize("limit, value", [("BLOCK", 8), ("BLOCK_BYTES", 1500)])
def test_families_in_blocks_match_brute_force(spark, monkeypatch, limit, value):
    monkeypatch.setattr(components, limit, value)
    draw = random.Random(3)
    bases = [0] * 20 + [b for b in range(1, 9) for _ in range(2)] + list(range(9, 15))
    sets = [{100 * b + i for i in range(30)} - {100 * b + draw.randrange(30) for _ in range(draw.randrange(5))} for b in bases]
    rows = [(1, i, np.array(sorted(s), np.uint64).tobytes()) for i, s in enumerate(sets)]
    members = spark.createDataFrame(rows, "family bigint, id bigint, items binary")
    found = components.connected_components(components.link_families(members, 80))
    got = {r["id"]: r["component"] for r in found.collect()}
    label = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    assert [got.get(i, i) for i in range(len(sets))] == label


@pytest.mark.parametrize("at_once, most", [(1 << 16, 2), (500, 12)])
def test_long_chains_take_few_rounds(spark, monkeypatch, at_once, most):
    monkeypatch.setattr(components, "LINKS", at_once)
    steps, checkpoint = [], components.reliable_checkpoint
    monkeypatch.setattr(components, "reliable_checkpoint", lambda df: steps.append(1) or checkpoint(df))
    order = random.Random(4).sample(range(3000), 3000)
    links = [(a, b) for a, b in zip(order, order[1:]) if a % 1000 and b % 1000] + [(7, 7), (5000, 5001), (5001, 5000)]
    found = components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    label = {i: i for link in links for i in link if link[0] != link[1]}
    chain = []
    for i in [*order, 0]:
        if i % 1000:
            chain.append(i)
        else:
            label |= {x: min(chain) for x in chain if x in label}
            chain = []
    assert {r["id"]: r["component"] for r in found} == label | {5001: 5000} and len(found) == len(label)
    assert len(steps) <= most
