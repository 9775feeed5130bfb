"""Repeated lines against brute force, columns with awkward names, and the size of what is worked on at once."""

import itertools
import random

import numpy as np
import pyarrow as pa

from vatio.llm import components, fuzzy_lines, repeated_spans, tasks

LETTERS = "abcdefghijklmnopqrstuvwxyz éж"


def invented_lines(draw):
    """Invented lines, some with typos, some long, many sharing half of their text."""
    lines = ["".join(draw.choices(LETTERS, k=draw.randint(3, 200))) for _ in range(150)]
    halves = ["".join(draw.choices(LETTERS, k=60)) for _ in range(4)]
    lines += [draw.choice(halves) + "".join(draw.choices(LETTERS, k=60)) for _ in range(80)]
    for _ in range(200):
        line = list(draw.choice(lines))
        for _ in range(draw.randint(0, 3)):
            line[draw.randrange(len(line))] = draw.choice(LETTERS)
        lines.append("".join(line))
    draw.shuffle(lines)
    return lines


def test_lines_match_brute_force(spark):
    texts = ["\n".join(part) for part in np.array_split(invented_lines(random.Random(7)), 40)]
    lines = [(i, k, line) for i, text in enumerate(texts) for k, line in enumerate(text.split("\n"))]
    sets = [{line[i : i + 5] for i in range(len(line) - 4)} for _, _, line in lines]
    label = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        common = len(sets[a] & sets[b])
        if lines[a][2] == lines[b][2] or common and 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = [new if x == old else x for x in label]
    want = {lines[i][:2] for i, first in enumerate(label) if first != i and lines[i][2]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {tuple(r) for r in fuzzy_lines.repeated_lines(docs).collect()}
    assert got <= want and len(got) >= 0.99 * len(want) > 100


def test_columns_with_names_used_inside_stay(spark):
    passage = " ".join(f"word{i}" for i in range(80)) + "."
    rows = [(i, f"{passage}\nown line {i}", i, "a", [i], 1.5) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _id int, Touched string, parts array<int>, id double")
    for operator in (fuzzy_lines.drop_repeated_lines, repeated_spans.drop_repeated_spans):
        got = operator(docs).orderBy("doc_id").collect()
        assert [r.asDict() | {"text": ""} for r in got] == [r.asDict() | {"text": ""} for r in docs.collect()]
        assert passage in got[0]["text"] and passage not in got[1]["text"] + got[2]["text"]
        assert operator(docs.limit(0)).count() == 0


def test_large_batches_are_worked_on_in_slices():
    batch = pa.record_batch([pa.array(["x" * 1000] * 20_000 + ["y" * 9_000_000])], ["text"])
    parts = list(tasks.slices(batch))
    assert pa.Table.from_batches(parts) == pa.Table.from_batches([batch])
    assert sorted(p.nbytes <= tasks.SLICE for p in parts) == [False] + [True] * (len(parts) - 1)


def test_bucket_members_that_look_different_stay_apart():
    one, two = 0x1111111111111111, 0x2222222222222222
    rows = [(1, 0, one), (2, 1, one), (2, 2, two), (2, 3, one), (2, 4, two ^ 1), (3, 5, two), (3, 6, two), (4, 7, one), (5, 8, one), (5, 9, one)]
    for size in range(1, 11):
        parts = [tuple(np.array(c, t) for c, t in zip(zip(*rows[i : i + size]), (np.uint64, np.int64, np.uint64))) for i in range(0, 10, size)]
        links = sorted((int(x), int(y)) for a, b in components.sorted_links(iter(parts)) for x, y in zip(a, b))
        assert links == [(3, 1), (4, 2), (6, 5), (9, 8)]


def test_many_bucket_members_travel_in_few_rows(monkeypatch):
    draw = np.random.default_rng(5)
    keys, ids = draw.integers(0, 1 << 64, 30_000, np.uint64, endpoint=False), np.arange(60_000)
    table = components.bucket_cells(np.tile(keys, 2), ids, np.zeros(60_000, np.uint64))
    assert table.num_rows <= 1 << components.PART_BITS
    rows = list(zip(table["part"].to_pylist(), table["cells"].to_pylist()))
    halves = [(part, half) for part, cells in rows for half in (cells[:24], cells[24:])]
    for limit in (components.PART_BYTES, 1):  # at once, and piece by piece
        monkeypatch.setattr(components, "PART_BYTES", limit)
        links = {(int(x), int(y)) for a, b in components.part_links(iter(halves)) for x, y in zip(a, b)}
        assert {(max(x), min(x)) for x in links} == {(i + 30_000, i) for i in range(30_000)}


def test_repeated_passages_leave_as_one_stretch_each(spark):
    passage = " ".join(f"word{i}" for i in range(200)) + "."
    docs = spark.createDataFrame([(i, f"{passage}\nown line {i}") for i in range(4)] * 2, "doc_id bigint, text string")
    rows = repeated_spans.repeated_stretches(docs).orderBy("id").collect()
    assert [(r["id"], r["first"]) for r in rows] == [(1, 0), (2, 0), (3, 0)] and len({r["last"] for r in rows}) == 1


def test_runs_and_stretches_go_on_over_batches():
    runs = [(1, 4, 0, 2), (1, 4, 0, 2), (1, 5, 1, 3), (2, 3, 0, 2), (2, 5, 2, 4), (2, 5, 6, 8), (3, 5, 9, 9)]
    later = [(5, 1, 3), (5, 2, 4), (5, 6, 8)]
    for size in range(1, 8):
        parts = [pa.RecordBatch.from_pylist([dict(zip(("span", "id", "first", "last"), r)) for r in runs[i : i + size]]) for i in range(0, 7, size)]
        found = list(repeated_spans.later_runs(iter(parts)))
        assert [tuple(r.values()) for b in found for r in b.to_pylist()] == later
        assert [tuple(r.values()) for b in repeated_spans.stretches(iter(found)) for r in b.to_pylist()] == [(5, 1, 4), (5, 6, 8)]
