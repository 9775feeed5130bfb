"""Closed-window stream jobs over raw samples read in arrival order.

A window ``W = [a, a + w)`` (by sample time ``ts``, aligned to the epoch)
closes once some sample has ``received_at >= a + w + L``; only samples that
arrived before that count for it, and a closed window is emitted once and
never amended.  Samples arriving after their window closed are late and go
to a quarantine table instead of being lost.

Spark's watermark is defined on the grouping time, whereas here windows are
by ``ts`` and closing is by ``received_at``, so the job keeps its own small
state with ``foreachBatch``: the newest arrival so far, and the samples that
some open window can still use.  Two state folders take turns.  Each micro-batch
reads the one of the batch before it and overwrites the other, so that a batch
replayed after a failure or restart starts from the same state, and samples
that no open window reaches back to disappear.  Outputs are keyed by the batch id
(dynamic partition overwrite) or write-once (history files), and the query
checkpoint guarantees each input file is read exactly once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vatio.functions.timefmt import MICROS
from vatio.functions.values import service
from vatio.operators.windows import LOOK_BACK_S
from vatio.plans.metrics import build_history
from vatio.plans.storage import write_history_windows
from vatio.sources.files import exists
from vatio.streaming.clock import read_clock, write_clock

SAMPLES_SCHEMA = "name string, labels map<string,string>, ts timestamp, value double, received_at timestamp"
OPEN_SCHEMA = SAMPLES_SCHEMA + ", wstart long"
SAMPLE_COLUMNS = ["name", "labels", "ts", "value", "received_at"]


@dataclass
class WindowJob:
    """Folders of one closed-window job; outputs left as None are not produced."""

    state: str
    counts: str | None = None
    quarantine: str | None = None
    history: str | None = None
    window_s: int = 300
    lateness_s: int = 120
    pattern: str = ".+"
    step_s: int = 1


def _overwrite(df: DataFrame, path: str, *parts: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def earlier_windows(job: WindowJob) -> int:
    """How many windows before its own a window's look-back reaches."""
    return -(-LOOK_BACK_S // job.window_s)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def process_batch(spark: SparkSession, job: WindowJob, batch: DataFrame, batch_id: int) -> list[int]:
    """One micro-batch: quarantine, renew the state, then emit newly closed windows. Returns their starts (µs)."""
    w_us, l_us = job.window_s * MICROS, job.lateness_s * MICROS
    before, old = read_clock(spark, job.state, batch_id)
    ts_us = F.unix_micros("ts")
    # every step reads the batch's files again: kept in memory, samples take many times their size there
    tagged = batch.select(*SAMPLE_COLUMNS).withColumn("wstart", ts_us - F.pmod(ts_us, F.lit(w_us)))
    closes = F.col("wstart") + F.lit(w_us + l_us)
    if job.quarantine:
        # too late for their window: by arrival, or because it had closed before they were read
        missed = F.lit(False) if before is None else closes <= F.lit(before)
        late = tagged.where(missed | (F.unix_micros("received_at") >= closes))
        _overwrite(
            late.select(
                *SAMPLE_COLUMNS,
                F.timestamp_micros("wstart").alias("window_start"),
                ((F.unix_micros("received_at") - F.col("wstart") - F.lit(w_us)) / F.lit(float(MICROS))).alias(
                    "retraso_s"
                ),
                F.lit(batch_id).alias("batch_id"),
            ),
            job.quarantine,
            "batch_id",
        )
    arrived = tagged.agg(F.max(F.unix_micros("received_at"))).first()[0]
    newest = max((t for t in (before, arrived) if t is not None), default=None)
    if newest is None:
        return []
    kept = _read(spark, f"{job.state}/open-{old}", OPEN_SCHEMA).unionByName(tagged)
    if before is not None:
        kept = kept.where(closes + F.lit(w_us * earlier_windows(job)) > F.lit(before))
    kept.write.mode("overwrite").parquet(f"{job.state}/open-{1 - old}")
    write_clock(spark, job.state, 1 - old, newest, batch_id)

    stored = _read(spark, f"{job.state}/open-{1 - old}", OPEN_SCHEMA)
    reached = F.sequence(F.col("wstart"), F.col("wstart") + F.lit(w_us * earlier_windows(job)), F.lit(w_us))
    closed = stored.select("wstart").distinct().select(F.explode(reached).alias("wstart")).distinct().where(closes <= F.lit(newest))
    if before is not None:
        closed = closed.where(closes > F.lit(before))
    starts = sorted(r[0] for r in closed.collect())
    if starts:
        _emit(spark, job, stored, starts, batch_id)
    return starts


def _on_time(stored: DataFrame, job: WindowJob, starts: list[int]) -> DataFrame:
    """Samples of the given windows and of those their look-back reaches, tagged with the window they serve."""
    w_us, l_us = job.window_s * MICROS, job.lateness_s * MICROS
    serves = [(s, s - w_us * k) for s in starts for k in range(earlier_windows(job) + 1)]
    wanted = stored.sparkSession.createDataFrame(serves, "serves long, wstart long")
    return stored.join(F.broadcast(wanted), "wstart").where(
        F.unix_micros("received_at") < F.col("serves") + F.lit(w_us + l_us)
    )


def _emit(spark: SparkSession, job: WindowJob, stored: DataFrame, starts: list[int], batch_id: int) -> None:
    w_us = job.window_s * MICROS
    rows = _on_time(stored, job, starts)
    if job.counts:
        counted = (
            rows.where(F.col("wstart") == F.col("serves"))
            .groupBy("serves", service("labels").alias("contenedor"))
            .agg(F.count(F.lit(1)).alias("muestras"))
            .select(
                F.timestamp_micros("serves").alias("window_start"),
                F.timestamp_micros(F.col("serves") + F.lit(w_us)).alias("window_end"),
                "contenedor",
                "muestras",
                F.lit(batch_id).alias("batch_id"),
            )
        )
        _overwrite(counted, job.counts, "batch_id")
    if job.history:
        # every newly closed window in one plan: each window is its own scope,
        # evaluated only on the samples that arrived before it closed
        epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        lo = epoch + dt.timedelta(microseconds=starts[0])
        hi = epoch + dt.timedelta(microseconds=starts[-1] + w_us)
        scoped = rows.select(*SAMPLE_COLUMNS, "serves")
        built = build_history(scoped, lo, hi, job.step_s, job.pattern, scope="serves", scope_s=job.window_s)
        write_history_windows(built.drop("serves"), job.history, job.window_s)


def start(
    spark: SparkSession,
    source: str,
    job: WindowJob,
    checkpoint: str,
    available_now: bool = True,
    interval: str = "300 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the job over the Parquet sample files of ``source``, oldest first; each trigger takes all new files unless limited."""
    reader = spark.readStream.schema(SAMPLES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = reader.parquet(source).writeStream.foreachBatch(lambda df, i: process_batch(spark, job, df, i)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_counts(spark: SparkSession, job: WindowJob) -> DataFrame:
    return _read(
        spark, job.counts, "window_start timestamp, window_end timestamp, contenedor string, muestras long, batch_id int"
    ).drop("batch_id")


def read_quarantine(spark: SparkSession, job: WindowJob) -> DataFrame:
    return _read(
        spark, job.quarantine, SAMPLES_SCHEMA + ", window_start timestamp, retraso_s double, batch_id int"
    ).drop("batch_id")
