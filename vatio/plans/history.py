"""Reports over the metric history table (lines of the exported window files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators import forecast as fc
from vatio.operators import history as hist
from vatio.operators import reports
from vatio.operators import usage
from vatio.operators import windows
from vatio.sources.tables import load


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "metric_history")


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hist.typed_history(_lines(spark, tables_dir))


def memory_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Memory in MiB per container over time, every stored line kept."""
    return reports.memory_timeline(_typed(spark, tables_dir))


def memory_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean memory per container over the whole history, highest first."""
    return reports.mean_memory(_typed(spark, tables_dir))


def cpu_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest CPU percent per container over the whole history."""
    return reports.peak_cpu(_typed(spark, tables_dir))


def before_after(spark: SparkSession, tables_dir: str, pivot: str = "2026-03-02 07:57:30") -> DataFrame:
    """Mean and peak of each container metric before and after a load moment."""
    return reports.before_after(_typed(spark, tables_dir), pivot)


def history_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid CPU rows for training, with their reading order."""
    return hist.clean_cpu(_lines(spark, tables_dir))


def history_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One clean CPU sample per container and instant, the last read winning."""
    return hist.dedup_cpu(_lines(spark, tables_dir))


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All history files merged into one keyed table, later lines replacing earlier ones."""
    return hist.upsert_latest(_lines(spark, tables_dir))


def history_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history file: unparsable times, empty/NaN/infinite values and unknown containers."""
    return hist.quality_by_file(_lines(spark, tables_dir))


def history_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys stored more than once by overlapping exports, with the spread of their values."""
    return hist.overlaps(_lines(spark, tables_dir))


def window_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history file: stated bounds, rows, actual time span and containers."""
    return windows.manifest(_lines(spark, tables_dir))


def window_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per regular window file: whether it holds every container, metric and second."""
    return windows.completeness(_lines(spark, tables_dir))


def table_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the energy, history (regular files) and forecast tables, in one row.

    One scan per table with no columns read, tagged and summed in a single
    aggregation.
    """
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    energy = load(spark, tables_dir, "energy_readings").select(
        one.alias("e"), zero.alias("h"), zero.alias("f")
    )
    history = hist.regular_lines(_lines(spark, tables_dir)).select(
        zero.alias("e"), one.alias("h"), zero.alias("f")
    )
    forecasts = load(spark, tables_dir, "cpu_forecasts").select(zero.alias("e"), zero.alias("h"), one.alias("f"))
    return (
        energy.unionByName(history)
        .unionByName(forecasts)
        .agg(
            F.coalesce(F.sum("e"), zero).alias("total_registres"),
            F.coalesce(F.sum("h"), zero).alias("total_metricas"),
            F.coalesce(F.sum("f"), zero).alias("total_predicciones"),
        )
    )


def history_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten rows of the typed history and ten of the forecasts, tagged by source."""
    history = _typed(spark, tables_dir).limit(n)
    forecasts = load(spark, tables_dir, "cpu_forecasts").limit(n)
    h = history.select(
        F.lit("metricas_contenedores").alias("source"),
        "instante",
        "contenedor",
        "metrica",
        "valor",
        "unidad",
        F.lit(None).cast("timestamp").alias("generado_en"),
        F.lit(None).cast("timestamp").alias("instante_prediccion"),
        F.lit(None).cast("double").alias("valor_predicho"),
        F.lit(None).cast("string").alias("modelo"),
        F.lit(None).cast("double").alias("pendiente_pct_min"),
    )
    f = forecasts.select(
        F.lit("predicciones_cpu").alias("source"),
        F.lit(None).cast("timestamp").alias("instante"),
        F.col("contenedor"),
        F.col("metrica"),
        F.lit(None).cast("double").alias("valor"),
        F.col("unidad"),
        "generado_en",
        "instante_prediccion",
        "valor_predicho",
        "modelo",
        "pendiente_pct_min",
    )
    return h.unionByName(f)


def container_resource_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per history container: mean memory, peak CPU and the latest forecast trend."""
    latest = fc.latest_run(load(spark, tables_dir, "cpu_forecasts"))
    return reports.container_summary(_typed(spark, tables_dir), fc.trend(latest))


def history_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History lines set aside by the keyed merge because their time does not parse."""
    return hist.rejected_lines(_lines(spark, tables_dir))


def history_gaps(spark: SparkSession, tables_dir: str, min_gap_s: int = 60) -> DataFrame:
    """Stretches of the stored history longer than a minute with no row, per container and metric."""
    return hist.gaps(_lines(spark, tables_dir), min_gap_s)


def load_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely one container's CPU follows another's of the same folder, at once or up to five minutes later."""
    return usage.load_correlation(hist.by_minute(_lines(spark, tables_dir)))
