"""Write-once window files, replaced run files, snapshots and line-numbered reads."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from vatio.functions.names import CPU_COUNTER, MEMORY_GAUGE, SERVICE_LABEL
from vatio.plans import storage
from vatio.sources.files import list_names, read_lines, write_named_files

BASE = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
SAMPLES = "name string, labels map<string,string>, ts timestamp, value double, received_at timestamp"


def make_samples(spark, seconds=700):
    rows = []
    for s in range(-60, seconds):
        t = BASE + dt.timedelta(seconds=s)
        for svc in ("a", "b"):
            rows.append((MEMORY_GAUGE, {SERVICE_LABEL: svc}, t, 1048576.0 * (2 + s % 3), t))
            rows.append((CPU_COUNTER, {SERVICE_LABEL: svc}, t, 0.5 * (s + 60), t))
    return spark.createDataFrame(rows, SAMPLES)


def test_full_window_and_export_once(spark, tmp_path):
    samples = make_samples(spark)
    out = str(tmp_path / "hist")
    first = storage.export_windows(samples, [BASE, BASE + dt.timedelta(seconds=300)], out)
    counts = {r["window_name"]: r["count"] for r in first.groupBy("window_name").count().collect()}
    assert counts == {"metricas_20260302T080000Z_20260302T080500Z": 1200, "metricas_20260302T080500Z_20260302T081000Z": 1200}
    assert list_names(spark, out, ".csv") == sorted(n + ".csv" for n in counts)
    again = storage.export_windows(samples, [BASE], out)
    assert again.count() == 0
    with open(os.path.join(out, "metricas_20260302T080000Z_20260302T080500Z.csv")) as fh:
        head = fh.readline().strip()
    assert head == "2026-03-02 08:00:00,a,cpu_usage,50.0,percent"


def test_windows_far_apart_are_built_alone(spark, tmp_path):
    samples = make_samples(spark, 1000)
    ends = [BASE, BASE + dt.timedelta(seconds=900)]
    far = storage.export_windows(samples, ends, str(tmp_path / "a")).drop("window_name").collect()
    alone = [r for i, s in enumerate(ends) for r in storage.export_windows(samples, [s], str(tmp_path / f"b{i}")).drop("window_name").collect()]
    assert sorted(far) == sorted(alone) and len(far) > 1200


def test_stored_window_is_skipped_and_backfill_bounds(spark, tmp_path):
    samples = make_samples(spark)
    stored = spark.createDataFrame([("metricas_20260302T080000Z_20260302T080500Z.csv",)], "file_name string")
    rows = storage.backfill(samples, "2026-03-02T08:01:30Z", "2026-03-02T09:07:00+01:00", str(tmp_path / "h"), stored)
    assert {r[0] for r in rows.select("window_name").distinct().collect()} == {"metricas_20260302T080500Z_20260302T081000Z"}
    with pytest.raises(ValueError):
        storage.backfill(samples, None, "2026-03-02T08:07:00Z", str(tmp_path / "x"))
    with pytest.raises(ValueError):
        storage.backfill(samples, "2026-03-02T08:07:00Z", "2026-03-02T08:07:00Z", str(tmp_path / "x"))


def test_forecast_store_replaces_run(spark, tmp_path):
    schema = storage.FORECAST_SCHEMA
    t = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = [(t, t + dt.timedelta(minutes=i), "a", "cpu_usage", float(i), "percent", "m", None) for i in range(1, 16)]
    df = spark.createDataFrame(rows + rows[:1], schema)
    out = str(tmp_path / "runs")
    storage.store_forecasts(df, out)
    storage.store_forecasts(df, out)
    back = storage.read_forecast_files(spark, out)
    assert back.count() == 16
    assert {r[0] for r in back.select("run_name").distinct().collect()} == {"prediccion_cpu_20260302T080000Z.csv"}
    assert back.where(F.col("pendiente_pct_min").isNull()).count() == 16
    with open(os.path.join(out, "prediccion_cpu_20260302T080000Z.csv")) as fh:
        assert fh.readline().strip() == "2026-03-02 08:00:00,2026-03-02 08:01:00,a,cpu_usage,1.0,percent,m,"


def test_snapshot_round_trip(spark, tmp_path):
    from decimal import Decimal

    schema = "id bigint, fecha timestamp, consumo decimal(10,3), generacion decimal(10,3), hora_dia int, idexcel int"
    rows = [(1, dt.datetime(2024, 1, 1, 5), Decimal("1.250"), None, 5, None), (2, None, None, Decimal("-3.000"), None, 4)]
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "snap")
    storage.write_snapshot(df, out)
    back = storage.write_snapshot(df, out)
    got = {r["id"]: tuple(r) for r in back.collect()}
    want = {r["id"]: (r["consumo"], r["fecha"], r["generacion"], r["hora_dia"], r["id"], r["idexcel"]) for r in df.collect()}
    assert got == want


def test_line_numbers_survive_file_splits(spark, tmp_path):
    folder = tmp_path / "h"
    folder.mkdir()
    expected = {}
    for f in range(3):
        lines = [f"2026-03-02 08:00:{i % 60:02d},c{f},cpu_usage,{i}.5,percent" for i in range(2000)]
        (folder / f"metricas_{f}.csv").write_text("\n".join(lines) + "\n")
        expected.update({(f"/metricas_{f}.csv", i + 1): line for i, line in enumerate(lines)})
    (folder / "metricas_9.csv.tmp").write_text("partial\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = {(r["file_path"], r["line_no"]): r["line"] for r in read_lines(spark, str(folder), relative_to=str(folder)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected


def test_named_files_in_sub_folders(spark, tmp_path):
    df = spark.createDataFrame([("a/x.csv", 2, "b"), ("a/x.csv", 1, "a"), ("c/y.csv", 1, "z")], "p string, n int, v string")
    written = write_named_files(df, "p", str(tmp_path), ["v"], ["n"])
    assert written == ["a/x.csv", "c/y.csv"]
    assert (tmp_path / "a" / "x.csv").read_text() == "a\nb\n"


def test_upsert_later_file_wins_and_is_idempotent(spark, tmp_path):
    schema = "file_path string, line_no int, instante string, contenedor string, metrica string, valor string, unidad string"
    first = spark.createDataFrame([
        ("/h/metricas_a.csv", 1, "2026-03-02 08:00:00", "k", "cpu_usage", "1", "percent"),
        ("/h/metricas_a.csv", 2, "2026-03-02 08:00:01", "k", "cpu_usage", "2", "percent"),
        ("/h/metricas_a.csv", 3, "bad time", "k", "cpu_usage", "3", "percent"),
    ], schema)
    later = spark.createDataFrame([
        ("/h/metricas_b.csv", 1, "2026-03-02 08:00:00", "k", "cpu_usage", "NaN", "percent"),
        ("/h/metricas_0.csv", 9, "2026-03-02 08:00:01", "k", "cpu_usage", "7", "percent"),
    ], schema)
    table, rejected = str(tmp_path / "t"), str(tmp_path / "r")
    storage.upsert_history(first, table, rejected)
    storage.upsert_history(later, table, rejected)
    again = storage.upsert_history(later, table, rejected)
    got = {(r["instante"].second, r["contenedor"]): r["valor"] for r in again.collect()}
    assert len(got) == 2 and got[(1, "k")] == 2.0 and got[(0, "k")] != got[(0, "k")]
    assert spark.read.parquet(rejected).count() == 1


def test_upsert_job_matches_direct_merge(spark, data_dir):
    from vatio.plans import history

    tables = os.path.join(data_dir, "sf0.001")
    a = sorted(map(str, storage.history_upsert(spark, tables).collect()))
    b = sorted(map(str, history.history_upsert(spark, tables).collect()))
    assert a == b
