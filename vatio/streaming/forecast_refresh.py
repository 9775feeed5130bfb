"""Refit the CPU forecast whenever new history window files are stored.

Each micro-batch merges the samples of its new files into a table kept by day
and recomputes the regression sums of the days it touched.  The lines are fitted
to the sums of all days, so the work of a batch follows its files, not the
length of the history.  Every batch adds a run; one replayed after a failure
replaces its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vatio.functions.timefmt import MICROS
from vatio.operators import forecast as fc
from vatio.operators import history as hist
from vatio.operators.moments import fit_slots, slot_sums
from vatio.plans.storage import read_forecast_files, store_forecasts
from vatio.sources.history_files import history_lines
from vatio.sources.slices import merge_slices, read_slices
from vatio.streaming.clock import read_clock, write_clock

SAMPLES = "contenedor string, instante timestamp, valor double, file_path string, line_no int"
SUMS = (
    "contenedor string, slot timestamp, muestras long, sx double, sy double, sxx double, sxy double, "
    "primer_instante timestamp, ultimo_instante timestamp"
)
DAY_S = 86400
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def update_fit(lines: DataFrame, state: str) -> DataFrame:
    """The fit of all lines seen so far, these included; of repeated samples the last by file and line counts."""
    spark = lines.sparkSession

    def keep_last(stored: DataFrame, new: DataFrame) -> DataFrame:
        return hist.keep_last(stored.unionByName(new), ["slice", "contenedor", "instante"], ["valor", "file_path", "line_no"])

    day = F.date_format("instante", "yyyy-MM-dd")
    touched = merge_slices(hist.clean_cpu(lines).withColumn("slice", day), f"{state}/samples", SAMPLES, keep_last)
    if touched:
        sums = slot_sums(read_slices(spark, f"{state}/samples", SAMPLES, touched), DAY_S)
        sums = sums.withColumn("slice", F.date_format("slot", "yyyy-MM-dd"))
        merge_slices(sums, f"{state}/sums", SUMS, lambda _, new: new)
    return fit_slots(read_slices(spark, f"{state}/sums", SUMS))


def start_refresh(
    spark: SparkSession,
    source: str,
    runs: str,
    state: str,
    checkpoint: str,
    min_samples: int = 5,
    available_now: bool = True,
    interval: str = "300 seconds",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start refitting as ``*.csv`` files arrive in ``source`` (a folder or glob), storing a run for each batch.

    A run's time is that of the newest sample, or a second after the run before where no sample is newer.
    A batch that leaves every container below ``min_samples`` stores no run.
    """
    reader = spark.readStream.format("text").option("pathGlobFilter", "*.csv")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(source).select(F.col("_metadata.file_path").alias("path"))

    def refit(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.distinct().collect()]
        if not paths:
            return
        fit = update_fit(history_lines(spark, paths), state)
        newest = fit.where(F.col("muestras") >= min_samples).agg(F.max(F.unix_micros("ultimo_instante"))).first()[0]
        if newest is None:
            return
        before, place = read_clock(spark, state, batch_id)
        time_us = newest // MICROS * MICROS if before is None else max(newest // MICROS * MICROS, before + MICROS)
        store_forecasts(fc.project(fit, EPOCH + dt.timedelta(microseconds=time_us), min_samples=min_samples), runs)
        write_clock(spark, state, 1 - place, time_us, batch_id)

    writer = files.writeStream.foreachBatch(refit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_runs(spark: SparkSession, runs: str) -> DataFrame:
    return read_forecast_files(spark, runs)
