"""Restarts, minute history, repaired readings and the export report, worked by hand."""

import datetime as dt
from decimal import Decimal

from vatio.functions.names import CPU_COUNTER, SERVICE_LABEL
from vatio.operators import energy as en
from vatio.operators import history as hist
from vatio.operators import series as ts
from vatio.plans import storage
from tests.test_storage import BASE, SAMPLES, make_samples

LINES = "file_path string, line_no int, instante string, contenedor string, metrica string, valor string, unidad string"
READINGS = "id bigint, fecha timestamp, consumo decimal(10,3), generacion decimal(10,3), hora_dia int, idexcel int"


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def test_restart_is_found_once_with_the_value_lost(spark):
    web = {SERVICE_LABEL: "web "}
    points = [(0, 5.0, 0), (10, 9.0, 11), (10, 9.0, 400), (20, 1.0, 21), (20, 2.0, 21), (30, 3.0, 31), (900, 0.5, 901)]
    rows = [(CPU_COUNTER, web, at(t), v, at(r)) for t, v, r in points]
    rows += [(CPU_COUNTER, {"cpu": "0"}, at(t), v, at(t)) for t, v in [(0, 1.0), (10, float("nan")), (20, 1.0)]]
    lost = ts.lost_counts(ts.distinct_samples(spark.createDataFrame(rows, SAMPLES), drop_nan=True))
    got = sorted((r["contenedor"], r["instante"].minute * 60 + r["instante"].second, r["valor_perdido"]) for r in lost.collect())
    assert got == [("web ", 20, 9.0), ("web ", 900, 3.0)]


def test_minutes_count_each_second_once(spark):
    rows = [
        ("a/m.csv", 1, "2026-03-02 08:00:01", "web", "cpu", "1", "u"),
        ("a/n.csv", 1, "2026-03-02 08:00:01", "web", "cpu", "3", "u"),  # overlaps the first file and is read later
        ("a/n.csv", 2, "2026-03-02 08:00:59", "web", "cpu", "5", "u"),
        ("a/n.csv", 3, "2026-03-02 08:00:59", "web", "cpu", "NaN", "u"),
        ("a/n.csv", 4, "2026-03-02 08:01:00", "", "cpu", "7", "u"),
        ("n.csv", 1, "2026-03-02 08:00:01", "web", "cpu", "9", "u"),
        ("n.csv.tmp", 1, "2026-03-02 08:00:02", "web", "cpu", "9", "u"),
        (None, 1, "no time", None, None, None, None),
    ]
    got = {tuple(r)[:1] + (r["minuto"].minute,) + tuple(r)[2:] for r in hist.by_minute(spark.createDataFrame(rows, LINES)).collect()}
    assert got == {("a", 0, "web", "cpu", 2, 3.0, 4.0, 5.0), ("a", 1, None, "cpu", 1, 7.0, 7.0, 7.0), ("", 0, "web", "cpu", 1, 9.0, 9.0, 9.0)}


def test_repeated_readings_stay_once(spark):
    t, one, two = dt.datetime(2024, 5, 1, 13), Decimal("1.000"), Decimal("2.000")
    rows = [(3, t, one, two, 4, 1), (7, t, one, two, 13, 1), (8, t, one, two, 13, 2), (9, t, None, two, 13, 1), (10, t, None, two, 13, 1), (11, None, one, two, 5, 1)]
    energy = spark.createDataFrame(rows, READINGS)
    removed = en.repeated_readings(energy)
    assert [tuple(r) for r in removed.collect()] == [(7, 3)]
    fixed = en.repair(energy, removed)
    assert sorted((r["id"], r["hora_dia"]) for r in fixed.collect()) == [(3, 13), (8, 13), (9, 13), (10, 13), (11, 5)]
    assert en.repeated_readings(fixed).isEmpty()


def test_export_report_names_each_result(spark, tmp_path):
    samples, folder = make_samples(spark, 300), str(tmp_path / "out")
    stored = spark.createDataFrame([(storage.stamp_name(at(300)),)], "file_name string")

    def report():
        rows = storage.export_report(samples, [BASE, at(300), at(3000)], folder, stored, ".+").collect()
        return [(r["resultado"], r["filas"]) for r in sorted(rows)]

    assert report() == [("exportada", 1200), ("ya_exportada", 0), ("sin_muestras", 0)]
    assert report() == [("ya_exportada", 0), ("ya_exportada", 0), ("sin_muestras", 0)]
