"""Merges that rewrite only what they touch, and writers that meet."""

import datetime as dt
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tests.test_storage import BASE, make_samples
from vatio.operators import history as hist
from vatio.operators.forecast import fit_trend
from vatio.plans import backfill, storage
from vatio.sources import slices
from vatio.streaming.forecast_refresh import read_runs, start_refresh, update_fit

LINES = "file_path string, line_no int, instante string, contenedor string, metrica string, valor string, unidad string"


def lines(spark, rows):
    return spark.createDataFrame([(f, n, t, c, "cpu_usage", v, "percent") for f, n, t, c, v in rows], LINES)


def invented(name, day, values, container="web"):
    """Invented lines of one file, one a minute."""
    return [(name, i + 1, f"2026-03-{day:02d} 08:{i:02d}:00", container, str(v)) for i, v in enumerate(values)]


def files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_a_merge_leaves_other_days_alone(spark, tmp_path, monkeypatch):
    table, rejected = tmp_path / "t", str(tmp_path / "r")
    storage.upsert_history(lines(spark, invented("a.csv", 1, [1, 2]) + invented("a.csv", 2, [3])), str(table), rejected)
    before, first = files(table), slices.versions(spark, str(table))[1]
    got = storage.upsert_history(lines(spark, invented("b.csv", 2, [7, 8])), str(table), rejected)
    assert sorted(r["valor"] for r in got.collect()) == [1, 2, 7, 8]
    assert before.items() <= files(table).items()
    second = slices.versions(spark, str(table))[1]
    assert first["2026-03-01"] == second["2026-03-01"] and first["2026-03-02"] != second["2026-03-02"]

    with monkeypatch.context() as broken:  # stopped after writing its rows
        broken.setattr(slices, "write_named_files", lambda *a, **k: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            storage.upsert_history(lines(spark, invented("c.csv", 1, [9])), str(table), rejected)
    assert sorted(r["valor"] for r in storage.read_keyed_history(spark, str(table)).collect()) == [1, 2, 7, 8]

    with monkeypatch.context() as overtaken:  # another merge has written the next list
        overtaken.setattr(slices, "versions", lambda *a: (1, first))
        with pytest.raises(slices.MergeConflict):
            storage.upsert_history(lines(spark, invented("c.csv", 1, [9])), str(table), rejected)


def test_only_one_of_two_exporters_writes_a_window(spark, tmp_path):
    samples = make_samples(spark, 700)
    starts = [BASE, BASE + dt.timedelta(seconds=300)]
    with ThreadPoolExecutor(2) as pool:
        rows = sum(pool.map(lambda _: storage.export_windows(samples, starts, str(tmp_path)).count(), range(2)))
    assert rows == 2400


def test_refits_follow_new_files_and_equal_a_full_fit(spark, tmp_path):
    def store(folder, name, rows):
        (tmp_path / "h" / folder).mkdir(parents=True, exist_ok=True)
        (tmp_path / "h" / folder / name).write_text("".join(f"{t},{c},cpu_usage,{v},percent\n" for _, _, t, c, v in rows))

    def refresh():
        start_refresh(spark, str(tmp_path / "h" / "*"), str(tmp_path / "runs"), str(tmp_path / "state"), str(tmp_path / "ck")).awaitTermination()
        return {r["generado_en"] for r in read_runs(spark, str(tmp_path / "runs")).select("generado_en").distinct().collect()}

    store("a", "1.csv", invented("", 2, range(9)))
    assert refresh() == {dt.datetime(2026, 3, 2, 8, 8)}
    store("b", "0.csv", invented("", 1, [5, "NaN", 7]))  # an older file, in a new folder
    assert refresh() == {dt.datetime(2026, 3, 2, 8, 8), dt.datetime(2026, 3, 2, 8, 8, 1)}
    assert len(refresh()) == 2

    new = lines(spark, invented("c.csv", 1, [1, 2, 3]))
    state = str(tmp_path / "own")
    update_fit(lines(spark, invented("a.csv", 2, range(9)) + invented("b.csv", 1, [5, "x", 7])), state)
    got = update_fit(new, state).first()
    want = fit_trend(hist.dedup_cpu(lines(spark, invented("a.csv", 2, range(9)) + invented("b.csv", 1, [5, "x", 7])).union(new))).first()
    assert got[:4] == want[:4] and got[4:] == pytest.approx(want[4:])


def test_backfill_replaces_keys_and_reports_its_hours(spark, tmp_path):
    table = str(tmp_path / "t")
    window = "s/metricas_20260302T080000Z_20260302T080500Z.csv"
    stored = invented(window, 2, [1, 2, 3]) + invented("o/metricas_20260302T080000Z_20260302T080500Z.csv", 2, [1])
    stored += [(window, 9, "2026-03-02 07:00:00", "web", "4"), (window, 10, "no time", "web", "4")]
    again = [("s/a.csv", 1, "2026-03-02 08:00:00", "web", "1"), ("s/a.csv", 2, "2026-03-02 08:01:00", "web", "NaN"), ("s/a.csv", 3, "2026-03-02 08:09:00", "", "5")]
    backfill.merge_history(lines(spark, stored), table)
    old = lines(spark, stored).where(backfill.is_window_file())
    assert old.count() == len(stored)

    def merge():
        hours = backfill.merge_history(lines(spark, again), table)
        return hours, [tuple(r)[:1] + tuple(r)[2:] for r in backfill.merge_report(spark, table, hours).collect()]

    assert merge() == (["20260302T08"], [("s", 3, 1, 1, 4)])
    assert merge() == (["20260302T08"], [("s", 4, 0, 0, 4)])
    assert slices.read_slices(spark, table, backfill.SITE_HISTORY).where(F.hour("instante") == 7).count() == 1
