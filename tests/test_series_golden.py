"""Hand-worked cases for counter rates and gauge alignment."""

import datetime as dt

import pytest

from vatio.functions.names import CPU_COUNTER, MEMORY_GAUGE, MIB, SERVICE_LABEL
from vatio.operators import series as ts
from vatio.plans.metrics import memory_usage_of

BASE = dt.datetime(2026, 3, 2, 10, 0, 0, tzinfo=dt.timezone.utc)
NAIVE = BASE.replace(tzinfo=None)  # collected timestamps are naive, in the UTC session zone
SCHEMA = "name string, labels map<string,string>, ts timestamp, value double, received_at timestamp"


def samples(spark, name, points, labels=None):
    labels = labels or {SERVICE_LABEL: "svc", "instance": "a"}
    rows = [(name, labels, BASE + dt.timedelta(seconds=s), float(v), BASE + dt.timedelta(seconds=s + 1)) for s, v in points]
    return spark.createDataFrame(rows, SCHEMA)


def rate_at_60(spark, points):
    df = ts.distinct_samples(samples(spark, CPU_COUNTER, points), drop_nan=True)
    out = ts.counter_rate(df, BASE + dt.timedelta(seconds=60), BASE + dt.timedelta(seconds=61), 1, 60).collect()
    return [r["rate"] * 100 for r in out]


@pytest.mark.parametrize(
    "points, percent",
    [
        ([(10, 105), (20, 110), (30, 115), (40, 120), (50, 125), (60, 130)], 50.0),
        ([(10, 100), (20, 110), (30, 5), (40, 15), (50, 25), (60, 35)], 90.0),
        ([(40, 1), (50, 11), (60, 21)], 35.0),
        ([(10, 100), (20, 110), (30, 120)], 58.333333333333336),
    ],
    ids=["steady", "reset", "new-counter", "series-stops"],
)
def test_counter_rate_cases(spark, points, percent):
    got = rate_at_60(spark, points)
    assert len(got) == 1 and got[0] == pytest.approx(percent, rel=1e-12)


def test_counter_rate_left_edge_is_open(spark):
    assert rate_at_60(spark, [(0, 0), (60, 30)]) == []


def test_counter_rate_ignores_nan_and_repeats(spark):
    points = [(10, 105), (20, 110), (30, float("nan")), (30, 115), (40, 120), (50, 125), (60, 130), (60, 130)]
    assert rate_at_60(spark, points) == [pytest.approx(50.0)]


def test_gauge_alignment_and_sum(spark):
    x = samples(spark, MEMORY_GAUGE, [(0, MIB), (10, 2 * MIB)], {SERVICE_LABEL: "c", "id": "x"})
    y = samples(spark, MEMORY_GAUGE, [(5, 3 * MIB)], {SERVICE_LABEL: "c", "id": "y"})
    out = memory_usage_of(x.unionByName(y), BASE, BASE + dt.timedelta(seconds=400)).collect()
    by_tick = {int((r["instante"] - NAIVE).total_seconds()): r["valor"] for r in out}
    expected = {0: 1, 5: 4, 10: 5, 304: 5, 305: 2, 309: 2}
    for tick, value in expected.items():
        assert by_tick[tick] == pytest.approx(value)
    assert 310 not in by_tick


def test_rate_matches_brute_force_on_random_series(spark):
    import random

    rnd = random.Random(7)
    rows, t, v = [], 0.0, 100.0
    for _ in range(400):
        t += rnd.choice([0.4, 1.0, 1.0, 2.5, 7.0])
        v = v + rnd.random() * 3 if rnd.random() > 0.05 else rnd.random()
        rows.append((round(t, 3), v))
    df = ts.distinct_samples(samples(spark, CPU_COUNTER, rows), drop_nan=True)
    start, end = BASE + dt.timedelta(seconds=30), BASE + dt.timedelta(seconds=300)
    got = {r["instante"]: r["rate"] for r in ts.counter_rate(df, start, end, 1, 60).collect()}

    def brute(g):
        inr = [(s, val) for s, val in rows if g - 60 < s <= g]
        if len(inr) < 2:
            return None
        inc = inr[-1][1] - inr[0][1] + sum(p[1] for p, c in zip(inr, inr[1:]) if c[1] < p[1])
        span = inr[-1][0] - inr[0][0]
        gap = span / (len(inr) - 1)
        head, tail = inr[0][0] - (g - 60), g - inr[-1][0]
        head = gap / 2 if head >= 1.1 * gap else head
        tail = gap / 2 if tail >= 1.1 * gap else tail
        if inc > 0 and inr[0][1] >= 0:
            head = min(head, span * inr[0][1] / inc)
        return inc * (span + head + tail) / span / 60

    for g in range(30, 300):
        want = brute(g)
        key = NAIVE + dt.timedelta(seconds=g)
        if want is None:
            assert key not in got
        else:
            assert got[key] == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_series_key_sorts_labels(spark):
    df = samples(spark, MEMORY_GAUGE, [(0, 1)], {"b": "2", "a": "1"})
    key = ts.series_names(df).first()["series"]
    assert key == MEMORY_GAUGE + "{a=1,b=2}"


def test_whole_string_pattern(spark):
    labels = ["api-gateway", "API-GATEWAY", "api-gateway ", "api-gateway-canary", "web-00"]
    rows = [(MEMORY_GAUGE, {SERVICE_LABEL: s}, BASE, 1.0, BASE) for s in labels]
    rows.append((MEMORY_GAUGE, {"instance": "x"}, BASE, 1.0, BASE))
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(r["s"] for r in ts.select_series(df, MEMORY_GAUGE, "api-gateway|.*-00").selectExpr(
        f"labels['{SERVICE_LABEL}'] AS s").collect())
    assert got == ["api-gateway", "web-00"]


def test_clip_requires_bounds(spark):
    df = samples(spark, MEMORY_GAUGE, [(0, 1)])
    with pytest.raises(ValueError):
        ts.clip(df, None, BASE)
    with pytest.raises(ValueError):
        ts.clip(df, BASE, BASE)
    assert ts.clip(df, BASE, BASE + dt.timedelta(seconds=1)).count() == 1
