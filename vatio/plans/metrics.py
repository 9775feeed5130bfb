"""Jobs over raw scraped samples and saved range replies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions.names import (
    CPU_COUNTER,
    CPU_METRIC,
    CPU_UNIT,
    DIRECTION_RECEIVED,
    DIRECTION_SENT,
    MEMORY_GAUGE,
    MEMORY_METRIC,
    MEMORY_UNIT,
    MIB,
    NET_RECEIVE_COUNTER,
    NET_TRANSMIT_COUNTER,
)
from vatio.operators import series as ts
from vatio.operators import usage, windows
from vatio.sources import replies as rp
from vatio.sources.tables import load

START = "2026-03-02 08:00:00"
END = "2026-03-02 08:05:00"
TimeLike = str | dt.datetime


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "metric_samples")


# ---- DataFrame-level composites -------------------------------------------------


def memory_usage_of(
    samples: DataFrame,
    start: TimeLike,
    end: TimeLike,
    step_s: int = 1,
    pattern: str = ".+",
    lookback_s: int = 300,
    scope: str | None = None,
    scope_s: int = 300,
) -> DataFrame:
    """MiB per container per tick: aligned gauge values of its series, summed.

    With ``scope``, every scope value (a window start) is evaluated on its own
    samples only and over its own window; the column is kept in the output.
    """
    chosen = ts.near(ts.select_series(samples, MEMORY_GAUGE, pattern), start, end, lookback_s)
    aligned = ts.align_gauge(
        ts.distinct_samples(chosen, scope=scope), start, end, step_s, lookback_s, scope, scope_s
    )
    return ts.sum_by_service(aligned, "valor", 1.0 / MIB, [scope] if scope else None)


def cpu_usage_of(
    samples: DataFrame,
    start: TimeLike,
    end: TimeLike,
    step_s: int = 1,
    pattern: str = ".+",
    range_s: int = 60,
    scope: str | None = None,
    scope_s: int = 300,
) -> DataFrame:
    """CPU percent per container per tick: per-series rates summed, times 100."""
    chosen = ts.near(ts.select_series(samples, CPU_COUNTER, pattern), start, end, range_s)
    rates = ts.counter_rate(
        ts.distinct_samples(chosen, drop_nan=True, scope=scope), start, end, step_s, range_s, scope, scope_s
    )
    return ts.sum_by_service(rates, "rate", 100.0, [scope] if scope else None)


def network_rate_of(
    samples: DataFrame, start: TimeLike, end: TimeLike, step_s: int = 1, pattern: str = ".+", range_s: int = 60
) -> DataFrame:
    """Bytes per second received and sent per container per tick."""
    chosen = ts.near(ts.select_series(samples, [NET_RECEIVE_COUNTER, NET_TRANSMIT_COUNTER], pattern), start, end, range_s)
    rates = ts.counter_rate(ts.distinct_samples(chosen, drop_nan=True), start, end, step_s, range_s)
    direction = F.when(F.col("name") == F.lit(NET_RECEIVE_COUNTER), F.lit(DIRECTION_RECEIVED)).otherwise(
        F.lit(DIRECTION_SENT)
    )
    summed = ts.sum_by_service(rates.withColumn("direccion", direction), "rate", 1.0, ["direccion"])
    return summed.select("instante", "contenedor", "direccion", F.col("valor").alias("bytes_por_segundo"))


def build_history(
    samples: DataFrame,
    start: TimeLike,
    end: TimeLike,
    step_s: int = 1,
    pattern: str = ".+",
    scope: str | None = None,
    scope_s: int = 300,
) -> DataFrame:
    """Memory and CPU results stacked into the five history columns (plus ``scope`` if given)."""
    keep = [scope] if scope else []
    memory = memory_usage_of(samples, start, end, step_s, pattern, scope=scope, scope_s=scope_s).select(
        *keep, "instante", "contenedor", F.lit(MEMORY_METRIC).alias("metrica"), "valor", F.lit(MEMORY_UNIT).alias("unidad")
    )
    cpu = cpu_usage_of(samples, start, end, step_s, pattern, scope=scope, scope_s=scope_s).select(
        *keep, "instante", "contenedor", F.lit(CPU_METRIC).alias("metrica"), "valor", F.lit(CPU_UNIT).alias("unidad")
    )
    return memory.unionByName(cpu)


# ---- table-level jobs -------------------------------------------------------------


def series_select(
    spark: SparkSession, tables_dir: str, name: str = MEMORY_GAUGE, pattern: str = "api-gateway|.*-00"
) -> DataFrame:
    """Raw samples of one series name whose service label matches the pattern as a whole."""
    return ts.select_series(_samples(spark, tables_dir), name, pattern)


def gauge_align(
    spark: SparkSession,
    tables_dir: str,
    name: str = MEMORY_GAUGE,
    start: TimeLike = START,
    end: TimeLike = END,
    step_s: int = 1,
    lookback_s: int = 300,
) -> DataFrame:
    """Every gauge series on a 1-second grid, each tick taking the latest sample of the last 5 minutes."""
    chosen = ts.near(_samples(spark, tables_dir).where(F.col("name") == F.lit(name)), start, end, lookback_s)
    aligned = ts.align_gauge(ts.distinct_samples(chosen), start, end, step_s, lookback_s)
    return ts.with_series_names(aligned, chosen).select("series", "instante", "valor")


def counter_rate(
    spark: SparkSession,
    tables_dir: str,
    name: str = CPU_COUNTER,
    start: TimeLike = START,
    end: TimeLike = END,
    step_s: int = 1,
    range_s: int = 60,
) -> DataFrame:
    """Per-second increase of every counter series at each tick over a 60-second range."""
    chosen = ts.near(_samples(spark, tables_dir).where(F.col("name") == F.lit(name)), start, end, range_s)
    rates = ts.counter_rate(ts.distinct_samples(chosen, drop_nan=True), start, end, step_s, range_s)
    return ts.with_series_names(rates, chosen).select("series", "instante", "rate")


def counter_resets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resets per counter series (names ending in ``_total``)."""
    counters = _samples(spark, tables_dir).where(F.col("name").endswith("_total"))
    resets = ts.counter_resets(ts.distinct_samples(counters, drop_nan=True))
    return ts.with_series_names(resets, counters).select("series", "samples", "resets", "first_ts", "last_ts")


def container_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each container's CPU counter was reset, and the CPU seconds lost with it."""
    counters = _samples(spark, tables_dir).where(F.col("name") == F.lit(CPU_COUNTER))
    lost = ts.lost_counts(ts.distinct_samples(counters, drop_nan=True))
    return ts.with_series_names(lost, counters).select("contenedor", "series", "instante", "valor_perdido")


def memory_usage(
    spark: SparkSession, tables_dir: str, start: TimeLike = START, end: TimeLike = END, step_s: int = 1, pattern: str = ".+"
) -> DataFrame:
    """Memory per container in MiB on a 1-second grid."""
    return memory_usage_of(_samples(spark, tables_dir), start, end, step_s, pattern)


def cpu_usage(
    spark: SparkSession, tables_dir: str, start: TimeLike = START, end: TimeLike = END, step_s: int = 1, pattern: str = ".+"
) -> DataFrame:
    """CPU percent per container on a 1-second grid."""
    return cpu_usage_of(_samples(spark, tables_dir), start, end, step_s, pattern)


def network_rate(
    spark: SparkSession, tables_dir: str, start: TimeLike = START, end: TimeLike = END, step_s: int = 1, pattern: str = ".+"
) -> DataFrame:
    """Network bytes per second received and sent per container on a 1-second grid."""
    return network_rate_of(_samples(spark, tables_dir), start, end, step_s, pattern)


def history_build(
    spark: SparkSession, tables_dir: str, start: TimeLike = START, end: TimeLike = END, step_s: int = 1, pattern: str = ".+"
) -> DataFrame:
    """Memory and CPU history rows for a time range."""
    return build_history(_samples(spark, tables_dir), start, end, step_s, pattern)


def window_last_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last completed 5-minute window as of the newest sample arrival."""
    return windows.last_completed(_samples(spark, tables_dir))


def window_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows holding samples whose history file is not stored yet."""
    return windows.pending(_samples(spark, tables_dir), load(spark, tables_dir, "metric_history"))


def export_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder of history files, closed windows with samples but no stored file, and for how long they are closed."""
    return windows.backlog(_samples(spark, tables_dir), load(spark, tables_dir, "metric_history"))


def window_clip(
    spark: SparkSession,
    tables_dir: str,
    start: TimeLike | None = "2026-03-02 08:01:00",
    end: TimeLike | None = "2026-03-02 08:04:00",
) -> DataFrame:
    """Raw samples of a half-open time range; both bounds required."""
    return ts.clip(_samples(spark, tables_dir), start, end)


def range_response_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved replies as one row per series point; failed replies give none."""
    points = rp.flatten(load(spark, tables_dir, "range_replies"))
    return points.select("reply_id", "instante", "contenedor", "metrica", "valor", "unidad")


def range_reply_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies whose status is not success, malformed ones included."""
    return rp.failed_replies(load(spark, tables_dir, "range_replies"))


def network_peak(
    spark: SparkSession, tables_dir: str, start: TimeLike = START, end: TimeLike = END, step_s: int = 1, pattern: str = ".+"
) -> DataFrame:
    """Highest received and sent bytes per second per container over a range, and when it happened."""
    rates = network_rate_of(_samples(spark, tables_dir), start, end, step_s, pattern)
    return (
        rates.groupBy("contenedor", "direccion")
        .agg(
            F.max("bytes_por_segundo").alias("pico_bytes_por_segundo"),
            F.max_by("instante", F.struct("bytes_por_segundo", -F.unix_micros("instante"))).alias("instante_pico"),
        )
        .orderBy(F.asc_nulls_last("contenedor"), "direccion")
    )


def service_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU seconds, MiB hours and network bytes that each container used per hour."""
    return usage.hourly_usage(_samples(spark, tables_dir))


def container_lifetimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each container's lives between restarts, with the CPU time used and the memory held."""
    return usage.lifetimes(_samples(spark, tables_dir))
