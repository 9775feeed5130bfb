"""Loading the stored tables of a data folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vatio.session import use_utc

TABLES = (
    "metric_samples",
    "range_replies",
    "metric_history",
    "cpu_forecasts",
    "energy_readings",
    "energy_lines",
)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` with the session pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
