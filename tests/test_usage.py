"""Usage per hour, lives between restarts, filled hours, outliers and load correlation, worked by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests.test_storage import BASE, SAMPLES
from vatio.functions.names import CPU_COUNTER, MEMORY_GAUGE, MIB, SERVICE_LABEL
from vatio.operators import profiles, usage

READINGS = "id bigint, fecha timestamp, consumo decimal(10,3), generacion decimal(10,3), hora_dia int, idexcel int"
WEB = {SERVICE_LABEL: "web", "instance": "a"}


def samples(spark, name, labels, points):
    start = BASE.replace(minute=0, second=0, microsecond=0)
    rows = [(name, labels, start + dt.timedelta(seconds=t), v, start + dt.timedelta(seconds=t)) for t, v in points]
    return spark.createDataFrame(rows, SAMPLES)


def test_use_is_spread_over_the_hours_between_samples(spark):
    cpu = samples(spark, CPU_COUNTER, WEB, [(1800, 10.0), (5400, 70.0), (5410, 4.0)])  # the last one after a restart
    memory = samples(spark, MEMORY_GAUGE, WEB, [(0, 60 * MIB), (60, MIB), (3600, MIB)])  # too long a gap before the last
    got = {r["hora"].hour - BASE.hour: tuple(r)[2:] for r in usage.hourly_usage(cpu.union(memory)).collect()}
    assert got == {0: (30.0, 1.0, 0.0, 0.0), 1: (34.0, 0.0, 0.0, 0.0)}
    assert not usage.hourly_usage(cpu.limit(0)).collect()


def test_lives_hold_the_memory_of_their_time(spark):
    cpu = samples(spark, CPU_COUNTER, WEB, [(0, 1.0), (10, 5.0), (20, 2.0), (30, 3.0)])
    memory = samples(spark, MEMORY_GAUGE, {"instance": "a"}, [(0, 2 * MIB), (12, 9 * MIB), (19, 8 * MIB), (20, MIB)])
    other = samples(spark, MEMORY_GAUGE, {"instance": "a", "name": ""}, [(5, 99 * MIB)])
    got = sorted(tuple(r)[2:3] + tuple(r)[5:] for r in usage.lifetimes(cpu.union(memory).union(other)).collect())
    assert got == [(1, True, 4.0, 9.0, 8.0), (2, False, 3.0, 1.0, 1.0)]
    assert [r["memoria_max_mib"] for r in usage.lifetimes(cpu).collect()] == [None, None]


def test_missing_hours_lie_between_the_days_around_them(spark):
    day = dt.datetime(2024, 5, 1, 13)
    rows = [(1, day, Decimal(10), None, 13, 1), (2, day + dt.timedelta(days=3), Decimal(40), Decimal(7), 13, 1), (3, None, Decimal(1), None, 1, 1)]
    filled = profiles.fill_hours(spark.createDataFrame(rows, READINGS))
    assert filled.count() == 73
    got = filled.where(F.hour("hora") == 13).orderBy("hora").collect()
    assert [tuple(r)[2:] for r in got] == [(10.0, 7.0, False, True), (20.0, 7.0, True, True), (30.0, 7.0, True, True), (40.0, 7.0, False, False)]
    assert filled.where(F.hour("hora") == 12).where("consumo is not null").count() == 0


def test_outliers_are_judged_by_exact_medians(spark):
    day, values = dt.datetime(2024, 5, 1, 13), [*range(1, 20), 5000]  # median 10.5, median distance 5
    rows = [(i, day, Decimal(v), Decimal(3 if i else 4), 13, 1) for i, v in enumerate(values)]
    got = {tuple(r)[0:1] + tuple(r)[3:] for r in profiles.outliers(spark.createDataFrame(rows, READINGS)).collect()}
    assert got == {(19, "consumo", Decimal("5000.000"), 10.5, 5.0), (0, "generacion", Decimal("4.000"), 3.0, 0.0)}
    assert not profiles.outliers(spark.createDataFrame(rows[1:], READINGS)).count()


def test_a_follower_is_found_at_its_delay(spark):
    load = [3.0, 9.0, 1.0, 7.0, 2.0, 8.0, 4.0, 4.5]
    minutes = [(BASE + dt.timedelta(minutes=i), "a", v) for i, v in enumerate(load)] + [(BASE + dt.timedelta(minutes=i + 2), None, -v) for i, v in enumerate(load)]
    minutes += [(BASE + dt.timedelta(minutes=i), "still", 1.0) for i in range(8)]
    rows = spark.createDataFrame([("site", m, c, "cpu_usage", v) for m, c, v in minutes], "carpeta string, minuto timestamp, contenedor string, metrica string, valor_medio double")
    got = {(r["contenedor"], r["desfase_min"]): r for r in usage.load_correlation(rows).collect()}
    assert abs(got["a", 2]["correlacion"] + 1) < 1e-12 and got["a", 2]["minutos"] == 8 and got["a", 2]["seguidor"] is None
    assert not any("still" in (r["contenedor"], r["seguidor"]) for r in got.values())
