"""Streaming jobs: closed windows emitted once, late samples kept aside, restarts lose nothing."""

import datetime as dt
import os

import pandas as pd
from pyspark.sql import functions as F

from vatio.functions.names import CPU_COUNTER, MEMORY_GAUGE, SERVICE_LABEL
from vatio.plans.metrics import build_history
from vatio.sources.files import list_names
from vatio.streaming import closed_windows as cw

BASE = dt.datetime(2026, 3, 2, 8, 0, 0, tzinfo=dt.timezone.utc)
NAIVE = BASE.replace(tzinfo=None)
SCHEMA = cw.SAMPLES_SCHEMA


def arrivals(spark):
    """Samples for 08:00-08:15 arriving 2 s late, plus a few that arrive minutes late."""
    rows = []
    for s in range(-30, 900):
        t = BASE + dt.timedelta(seconds=s)
        for svc in ("a", "b"):
            rows.append((MEMORY_GAUGE, {SERVICE_LABEL: svc}, t, 1048576.0 * (1 + s % 4), t + dt.timedelta(seconds=2)))
            rows.append((CPU_COUNTER, {SERVICE_LABEL: svc}, t, 0.25 * (s + 30), t + dt.timedelta(seconds=2)))
    for s in (10, 20, 320):
        t = BASE + dt.timedelta(seconds=s)
        rows.append((MEMORY_GAUGE, {SERVICE_LABEL: "late"}, t, 5.0, t + dt.timedelta(seconds=600)))
    return spark.createDataFrame(rows, SCHEMA)


def write_slices(spark, df, folder, first, last):
    """Arrival slices of 2 minutes as parquet files, in arrival order (indexes first..last-1)."""
    pdf = df.toPandas()
    slot = ((pdf["received_at"] - pd.Timestamp(NAIVE)).dt.total_seconds() // 120).astype(int)
    for i in sorted(set(slot)):
        if first <= i - slot.min() < last:
            path = os.path.join(folder, f"s{i - slot.min():04d}.parquet")
            spark.createDataFrame(pdf[slot == i], SCHEMA).coalesce(1).write.parquet(path + ".d")
            part = [p for p in os.listdir(path + ".d") if p.endswith(".parquet")][0]
            os.rename(os.path.join(path + ".d", part), path)
            os.utime(path, (1e9 + i, 1e9 + i))


def run(spark, source, job, checkpoint):
    cw.start(spark, source, job, checkpoint).awaitTermination()


def test_windows_once_with_restart(spark, tmp_path):
    df = arrivals(spark)
    src = tmp_path / "src"
    src.mkdir()
    job = cw.WindowJob(state=str(tmp_path / "state"), counts=str(tmp_path / "counts"),
                       quarantine=str(tmp_path / "late"), history=str(tmp_path / "hist"))
    write_slices(spark, df, str(src), 0, 4)
    run(spark, str(src), job, str(tmp_path / "ck"))
    first_files = list_names(spark, job.history, ".csv")
    write_slices(spark, df, str(src), 4, 100)
    run(spark, str(src), job, str(tmp_path / "ck"))

    counts = {(r["window_start"], r["contenedor"]): r["muestras"] for r in cw.read_counts(spark, job).collect()}
    # the newest arrival is 08:15:20: [08:05, 08:10) closed at 08:12, [08:10, 08:15) stays open until 08:17
    assert counts[(NAIVE, "a")] == 600 and counts[(NAIVE, "b")] == 600
    assert (NAIVE, "late") not in counts
    assert counts[(NAIVE + dt.timedelta(minutes=5), "a")] == 600
    assert (NAIVE + dt.timedelta(minutes=10), "a") not in counts
    late = cw.read_quarantine(spark, job).collect()
    assert sorted(r["retraso_s"] for r in late) == [310.0, 320.0, 320.0]

    files = list_names(spark, job.history, ".csv")
    assert set(first_files) <= set(files)
    assert "metricas_20260302T080000Z_20260302T080500Z.csv" in files
    streamed = spark.read.schema("instante timestamp, contenedor string, metrica string, valor double, unidad string") \
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(os.path.join(job.history, "metricas_20260302T080500Z_20260302T081000Z.csv"))
    close = BASE + dt.timedelta(minutes=12)
    batch = build_history(df.where(F.col("received_at") < F.lit(close)), BASE + dt.timedelta(minutes=5),
                          BASE + dt.timedelta(minutes=10))
    on_time = {(r[0], r[1], r[2]): r[3] for r in batch.collect()}
    got = {(r[0], r[1], r[2]): r[3] for r in streamed.collect()}
    assert sorted(set(got) - set(on_time))[:3] == [] and sorted(set(on_time) - set(got))[:3] == []
    assert all(abs(got[k] - on_time[k]) < 1e-9 for k in got)
    # the 08:00:20 "late" sample arrived before this window closed and serves as its look-back
    # until 08:05:19; the 08:05:20 one arrived after the close and must not count
    late_ticks = sorted(k[0] for k in got if k[1] == "late")
    assert late_ticks == [NAIVE + dt.timedelta(minutes=5, seconds=s) for s in range(20)]


def test_state_stays_level_and_late_reads_are_kept_aside(spark, tmp_path):
    """Invented samples over two hours, one batch every ten minutes; the last batch repeats a file that was held up."""
    job = cw.WindowJob(state=str(tmp_path / "state"), counts=str(tmp_path / "counts"), quarantine=str(tmp_path / "late"))

    def batch(first, last):
        at = [BASE + dt.timedelta(seconds=s) for s in range(first, last, 10)]
        return spark.createDataFrame([(MEMORY_GAUGE, {SERVICE_LABEL: "a"}, t, 1.0, t) for t in at], SCHEMA)

    sizes = []
    for i in range(12):
        cw.process_batch(spark, job, batch(600 * i, 600 * i + 600), i)
        if i == 5:  # a batch replayed after a failure changes nothing
            cw.process_batch(spark, job, batch(600 * i, 600 * i + 600), i)
        sizes.append(sum(spark.read.parquet(f"{job.state}/open-{k}").count() for k in (0, 1) if os.path.exists(f"{job.state}/open-{k}")))
    assert max(sizes[3:]) == sizes[3]
    counts = cw.read_counts(spark, job).collect()
    assert len(counts) == 23 and {r["muestras"] for r in counts} == {30}
    assert cw.read_quarantine(spark, job).count() == 0
    cw.process_batch(spark, job, batch(1200, 1260), 12)
    assert len(cw.read_counts(spark, job).collect()) == len(counts)
    assert cw.read_quarantine(spark, job).count() == 6


def test_batches_are_not_held_in_memory(spark, tmp_path, monkeypatch):
    held, df = [], arrivals(spark)
    monkeypatch.setattr(type(df), "persist", lambda self, *level: held.append(self) or self)
    monkeypatch.setattr(type(df), "cache", lambda self: held.append(self) or self)
    job = cw.WindowJob(state=str(tmp_path / "state"), counts=str(tmp_path / "counts"), quarantine=str(tmp_path / "late"))
    assert cw.process_batch(spark, job, df, 0)
    assert not held and cw.read_quarantine(spark, job).count() == 3
