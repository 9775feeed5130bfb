"""CPU forecast jobs: fit, project, report on stored runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions.names import DEFAULT_MODEL
from vatio.operators import forecast as fc
from vatio.operators import history as hist
from vatio.operators import moments
from vatio.sources.tables import load

AS_OF = "2026-03-02 10:00:00"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "metric_history")


def _forecasts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "cpu_forecasts")


def forecast_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per container: samples, time bounds and least-squares CPU line."""
    return fc.fit_trend(hist.dedup_cpu(_lines(spark, tables_dir)))


def forecast_cpu(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = AS_OF,
    steps: int = 15,
    step_s: int = 60,
    min_samples: int = 5,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Fifteen one-minute CPU predictions per container with enough samples."""
    fit = forecast_fit(spark, tables_dir)
    return fc.project(fit, as_of, steps, step_s, min_samples, model_name)


def forecast_skipped(spark: SparkSession, tables_dir: str, min_samples: int = 5) -> DataFrame:
    """Containers with too few clean, deduplicated CPU samples to forecast."""
    return fc.skipped(forecast_fit(spark, tables_dir), min_samples)


def forecast_run_report(
    spark: SparkSession, tables_dir: str, as_of: str = AS_OF, steps: int = 15, step_s: int = 60, min_samples: int = 5
) -> DataFrame:
    """Rows a run writes, CPU samples it used (before dedup) and containers it skipped."""
    lines = _lines(spark, tables_dir)
    clean = hist.clean_cpu(lines)
    fit = fc.fit_trend(hist.keep_last(clean, ["contenedor", "instante"], ["valor"]))
    eligible = F.col("muestras") >= F.lit(min_samples)
    used = clean.agg(F.count(F.lit(1)).cast("long")).scalar()
    return fit.agg(
        (F.count(F.when(eligible, 1)) * F.lit(steps)).cast("long").alias("filas_prediccion"),
        used.alias("muestras_cpu"),
        F.count(F.when(~eligible, 1)).cast("long").alias("contenedores_omitidos"),
    )


def forecast_latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the newest stored run."""
    return fc.latest_run(_forecasts(spark, tables_dir))


def forecast_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Min, mean and max predicted CPU per container in the newest run."""
    return fc.summary(fc.latest_run(_forecasts(spark, tables_dir)))


def forecast_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope and trend label per container in the newest run."""
    return fc.trend(fc.latest_run(_forecasts(spark, tables_dir)))


def forecast_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted CPU per instant and container in the newest run."""
    return fc.timeline(fc.latest_run(_forecasts(spark, tables_dir)))


def forecast_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored run: model, containers, rows, copies and horizon."""
    return fc.run_history(_forecasts(spark, tables_dir))


def forecast_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of stored predictions against the CPU later observed, per run and container."""
    actuals = hist.dedup_cpu(_lines(spark, tables_dir))
    return fc.accuracy(_forecasts(spark, tables_dir), actuals)


def forecast_run_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each container's slope and mean prediction changed between the two newest runs."""
    return fc.compare_last_runs(_forecasts(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the forecast replayed every 15 minutes of the history, beside that of the last value carried forward."""
    samples = hist.dedup_cpu(_lines(spark, tables_dir))
    return moments.backtest(samples.withColumn("contenedor", F.nullif("contenedor", F.lit(""))))
