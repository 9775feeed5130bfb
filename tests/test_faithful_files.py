"""Files keep every name and value as it is, and a failed write loses nothing."""

import datetime as dt

import pytest

from vatio.plans import storage
from vatio.sources import files

T0 = dt.datetime(2026, 3, 2, 8, 0, tzinfo=dt.timezone.utc)


def history(spark):
    rows = [(T0, name, "cpu_usage", 1.5, "percent") for name in ("web", "web ", " web")]
    return spark.createDataFrame(rows, "instante timestamp, contenedor string, metrica string, valor double, unidad string")


def test_spaces_around_names_stay(spark, tmp_path):
    folder = str(tmp_path)
    names = storage.write_history_windows(history(spark), folder)
    assert sorted(r["contenedor"] for r in storage.read_history_files(spark, folder, names).collect()) == [" web", "web", "web "]


def test_failed_rename_raises_and_keeps_rows(spark, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("no rename")

    monkeypatch.setattr(files, "_rename", fail)
    with pytest.raises(OSError):
        storage.write_history_windows(history(spark), str(tmp_path))
    assert list(tmp_path.glob("_staging-*/*/part-*"))


def forecasts(spark, name):
    row = (T0, T0, name, "cpu_usage", 1.5, "percent", "m", 0.25)
    return spark.createDataFrame([row], storage.FORECAST_SCHEMA)


def test_run_files_are_unquoted(spark, tmp_path):
    name = storage.store_forecasts(forecasts(spark, ""), str(tmp_path))[0]
    assert (tmp_path / name).read_text() == "2026-03-02 08:00:00,2026-03-02 08:00:00,,cpu_usage,1.5,percent,m,0.25\n"
    with pytest.raises(Exception, match="comma"):
        storage.store_forecasts(forecasts(spark, "a,b"), str(tmp_path))


def test_repeated_merge_keeps_rejected_lines_once(spark, tmp_path):
    rows = [("f.csv", 1, "not a time", "web", "cpu_usage", "1", "percent"), ("f.csv", 2, "2026-03-02 08:00:00", "web", "cpu_usage", "1", "percent")]
    lines = spark.createDataFrame(rows, "file_path string, line_no int, instante string, contenedor string, metrica string, valor string, unidad string")
    table, rejected = str(tmp_path / "table"), str(tmp_path / "rejected")
    for _ in range(2):
        assert storage.upsert_history(lines, table, rejected).count() == 1
    assert spark.read.parquet(rejected).count() == 1
    (tmp_path / "table" / "data" / "unfinished").mkdir()
    assert storage.upsert_history(lines, table, rejected).count() == 1
