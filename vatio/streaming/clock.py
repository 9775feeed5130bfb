"""A time that a stream carries from batch to batch, safe against batches replayed after a failure."""

from __future__ import annotations

from pyspark.sql import SparkSession

from vatio.sources.files import exists

CLOCK = "time_us long, batch_id long"


def read_clock(spark: SparkSession, folder: str, batch_id: int) -> tuple[int | None, int]:
    """The time of the last batch before this one, and which of the two places (0 or 1) holds it."""
    found = []
    for place in (0, 1):
        path = f"{folder}/clock-{place}"
        row = spark.read.schema(CLOCK).parquet(path).first() if exists(spark, path) else None
        if row and row["batch_id"] < batch_id:
            found.append((row["batch_id"], row["time_us"], place))
    return max(found)[1:] if found else (None, 1)


def write_clock(spark: SparkSession, folder: str, place: int, time_us: int, batch_id: int) -> None:
    """Set the time at one place; the other keeps that of the batch before."""
    clock = spark.createDataFrame([(time_us, batch_id)], CLOCK).coalesce(1)
    clock.write.mode("overwrite").parquet(f"{folder}/clock-{place}")
