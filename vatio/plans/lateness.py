"""What late samples would have changed in windows that are already written."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions.timefmt import MICROS, floor_time
from vatio.operators.moments import slot_start
from vatio.operators.windows import LOOK_BACK_S, WINDOW_S
from vatio.plans.metrics import build_history
from vatio.sources.tables import load

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
RESULT = (
    "window_start timestamp, window_end timestamp, metrica string, filas bigint, filas_nuevas bigint, "
    "filas_cambiadas bigint, diferencia_max double"
)


def known_at_close(samples: DataFrame, window_s: int, lateness_s: int) -> DataFrame:
    """Each sample once for every window that it counted for when that window closed, named by ``ventana`` (its start)."""
    window = window_s * MICROS
    own = slot_start(F.unix_micros("ts"), window_s)
    reach = F.sequence(own, own + F.lit(-(-LOOK_BACK_S // window_s) * window), F.lit(window))
    served = samples.withColumn("ventana", F.explode(reach))
    return served.where(F.unix_micros("received_at") < F.col("ventana") + F.lit(window + lateness_s * MICROS))


def late_impact(samples: DataFrame, window_s: int = WINDOW_S, lateness_s: int = 120, pattern: str = ".+", step_s: int = 1) -> DataFrame:
    """Per closed window and metric: rows written, and what all samples received by now would add or change.

    A window is written from what had arrived ``lateness_s`` after its end.  Both versions are evaluated over all
    windows at once and meet in one aggregation by instant, container and metric; nothing is evaluated per window.
    """
    spark = samples.sparkSession
    bounds = samples.agg(F.min(F.unix_micros("ts")).alias("first"), F.max(F.unix_micros("received_at")).alias("newest")).first()
    window = window_s * MICROS
    if bounds["newest"] is None:
        return spark.createDataFrame([], RESULT)
    low = bounds["first"] - bounds["first"] % window
    high = bounds["newest"] - lateness_s * MICROS
    high -= high % window
    if high <= low:
        return spark.createDataFrame([], RESULT)
    start, end = (EPOCH + dt.timedelta(microseconds=us) for us in (low, high))

    scoped = known_at_close(samples, window_s, lateness_s).where(F.col("ventana") < high)
    written = build_history(scoped, start, end, step_s, pattern, scope="ventana", scope_s=window_s)
    full = build_history(samples, start, end, step_s, pattern)
    key = ["instante", "contenedor", "metrica"]
    both = written.select(*key, F.lit(True).alias("escrita"), "valor").union(full.select(*key, F.lit(False), "valor"))
    before, now = F.struct(F.col("valor").alias("v")), F.struct(F.col("valor").alias("v"))
    rows = both.groupBy(*key).agg(F.max(F.when(F.col("escrita"), before)).alias("antes"), F.max(F.when(~F.col("escrita"), now)).alias("ahora"))

    a, b = F.col("antes.v"), F.col("ahora.v")
    number = ~F.isnan(a) & ~F.isnan(b)
    differs = F.when(number, F.abs(a - b) > 1e-6 * F.greatest(F.abs(a), F.abs(b))).otherwise(F.isnan(a) != F.isnan(b))
    changed = F.col("antes").isNotNull() & F.col("ahora").isNotNull() & differs
    opens = floor_time("instante", window_s)
    report = rows.groupBy(opens.alias("window_start"), "metrica").agg(
        F.count("antes").alias("filas"),
        F.count_if(F.col("antes").isNull()).alias("filas_nuevas"),
        F.count_if(changed).alias("filas_cambiadas"),
        F.max(F.when(changed & number, F.abs(a - b))).alias("diferencia_max"),
        F.count("ahora").alias("ahora"),
    )
    closes = F.timestamp_micros(F.unix_micros("window_start") + F.lit(window))
    return report.where("ahora > 0").select("window_start", closes.alias("window_end"), "metrica", "filas", "filas_nuevas", "filas_cambiadas", "diferencia_max")


def late_sample_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which written windows are out of date because of late samples, and by how much."""
    return late_impact(load(spark, tables_dir, "metric_samples"))
