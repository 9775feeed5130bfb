"""What late samples change in written windows, against each window built on its own."""

import datetime as dt
import math

from pyspark.sql import functions as F

from vatio.functions.names import CPU_COUNTER, MEMORY_GAUGE, SERVICE_LABEL
from vatio.plans.lateness import late_impact
from vatio.plans.metrics import build_history
from vatio.streaming.closed_windows import SAMPLES_SCHEMA

BASE = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)
MIB = 1048576.0


def samples(spark, late):
    """Invented samples of two containers, one every five seconds for twelve minutes; ``late`` gives delays by second."""
    rows = []
    for s in range(0, 720, 5):
        at = BASE + dt.timedelta(seconds=s)
        for name in ("a", "b"):
            seen = at + dt.timedelta(seconds=late.get((name, s), 2))
            rows.append((MEMORY_GAUGE, {SERVICE_LABEL: name}, at, MIB * (1 + s % 7), seen))
            rows.append((CPU_COUNTER, {SERVICE_LABEL: name}, at, 0.5 * s + s % 3, seen))
    return spark.createDataFrame(rows, SAMPLES_SCHEMA)


def rows(df):
    return {(r["window_start"].minute, r["metrica"]): (r["filas"], r["filas_nuevas"], r["filas_cambiadas"], r["diferencia_max"]) for r in df.collect()}


def test_nothing_late_changes_nothing(spark):
    df = samples(spark, {})
    got = rows(late_impact(df.union(df.withColumn("received_at", F.col("received_at") + F.expr("interval 9 minutes")))))
    assert sorted(got) == [(0, "cpu_usage"), (0, "memory_usage"), (5, "cpu_usage"), (5, "memory_usage"), (10, "cpu_usage"), (10, "memory_usage")]
    assert all(v[1:] == (0, 0, None) for v in got.values())
    assert got[(0, "memory_usage")][0] == 600


def test_late_samples_match_windows_built_one_by_one(spark):
    delays = {("b", s): 700 for s in range(0, 720, 5)} | {("a", 295): 500, ("a", 100): 700}
    delays |= {("b", 600): 1}
    df = samples(spark, delays)
    got = rows(late_impact(df))
    newest = max(BASE + dt.timedelta(seconds=s + delays.get((n, s), 2)) for n in "ab" for s in range(0, 720, 5))
    want = {}
    for minute in range(0, 60, 5):
        a = BASE + dt.timedelta(minutes=minute)
        b = a + dt.timedelta(minutes=5)
        close = b + dt.timedelta(minutes=2)
        if close > newest:
            continue
        key = lambda r: (r["instante"], r["contenedor"], r["metrica"])
        old = {key(r): r["valor"] for r in build_history(df.where(F.col("received_at") < F.lit(close)), a, b).collect()}
        new = {key(r): r["valor"] for r in build_history(df, a, b).collect()}
        for metric in {k[2] for k in new}:
            pairs = [(old[k], v) for k, v in new.items() if k[2] == metric and k in old]
            gaps = [abs(x - y) for x, y in pairs if not math.isclose(x, y, rel_tol=1e-6)]
            fresh = sum(k[2] == metric and k not in old for k in new)
            want[(minute, metric)] = (sum(k[2] == metric for k in old), fresh, len(gaps), max(gaps, default=None))
    assert got == want and any(v[1] for v in got.values()) and any(v[2] for v in got.values())


def test_without_samples_there_is_no_window(spark):
    assert late_impact(spark.createDataFrame([], SAMPLES_SCHEMA)).count() == 0
