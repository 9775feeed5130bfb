"""Hard negatives of small tables against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vatio.llm import hard_negatives

KIND = "vec_id bigint, embedding array<float>, label int"


def expected(rows, every, scale=256):
    points = {i: (label, np.floor(np.array(x, np.float32).astype(float) * scale).astype(np.int64)) for i, x, label in rows}
    out = []
    for anchor, (label, x) in points.items():
        if anchor % every:
            continue
        scored = sorted((-int(x @ y), i, other == label) for i, (other, y) in points.items() if i != anchor)
        for p, positive, _ in [r for r in scored if r[2]][:5]:
            fits = [(-s, i) for s, i, same in scored if not same and 80 * -p <= 100 * -s <= 100 * -p][:5]
            out += [(anchor, positive, rank, i, -p, s) for rank, (s, i) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("clustered", [True, False])
def test_hard_negatives_match_brute_force(spark, monkeypatch, clustered):
    monkeypatch.setattr(hard_negatives, "FIRST", 8)
    monkeypatch.setattr(hard_negatives, "BLOCK", 30)
    random = np.random.default_rng(5)
    centres = random.normal(size=(6, 8)) * (1 if clustered else 0)
    x = centres[random.integers(0, 6, 900)] + random.normal(size=(900, 8)) * 0.2
    x[::9] = x[0]  # many equal vectors
    x[5] = 0
    rows = [(i, v.tolist(), int(random.integers(0, 4))) for i, v in enumerate(x)]
    odd = [(None, rows[0][1], 1), (2000, None, 1), (2010, rows[1][1], None), (2020, [None] * 8, 1), (2030, [float("nan")] * 8, 1), (2040, [1.0], 1), (2050, [], 1), rows[3]]
    vectors = spark.createDataFrame(rows + odd, KIND).withColumns({"id": F.lit("x"), "spread": F.lit(0), "x": F.lit(1)})
    got = hard_negatives.hard_negatives(vectors, every=10)
    assert sorted(tuple(r) for r in got.collect()) == expected(rows, 10)


def test_hard_negatives_of_few_rows(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], KIND)).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], KIND)).count() == 0
    few = [(0, [1.0, 0.0], 1), (1, [0.5, 0.0], 1), (2, [0.45, 1.0], 2), (3, [0.6, 1.0], 2)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(few, KIND)).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 256 * 128, 256 * 115)]
