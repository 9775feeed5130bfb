"""Fixed reports over the typed history and the energy table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.functions.names import CPU_METRIC, MEMORY_METRIC
from vatio.functions.timefmt import ts_lit
from vatio.functions.values import period_label


def memory_timeline(history: DataFrame) -> DataFrame:
    """Memory in MiB per container over time, 3 places, ordered by time (NULL last) then container."""
    return (
        history.where(F.col("metrica") == F.lit(MEMORY_METRIC))
        .select("instante", "contenedor", F.round("valor", 3).alias("memoria_mib"))
        .orderBy(F.asc_nulls_last("instante"), F.asc_nulls_last("contenedor"))
    )


def mean_memory(history: DataFrame) -> DataFrame:
    """Mean memory per container, 3 places, highest first."""
    return (
        history.where(F.col("metrica") == F.lit(MEMORY_METRIC))
        .groupBy("contenedor")
        .agg(F.round(F.avg("valor"), 3).alias("memoria_media_mib"))
        .orderBy(F.desc_nulls_last("memoria_media_mib"), F.asc_nulls_last("contenedor"))
    )


def peak_cpu(history: DataFrame) -> DataFrame:
    """Highest CPU percent per container (NaN ranks highest), 3 places, highest first."""
    return (
        history.where(F.col("metrica") == F.lit(CPU_METRIC))
        .groupBy("contenedor")
        .agg(F.round(F.max("valor"), 3).alias("cpu_max_percent"))
        .orderBy(F.desc_nulls_last("cpu_max_percent"), F.asc_nulls_last("contenedor"))
    )


def before_after(history: DataFrame, pivot: str | dt.datetime = "2026-05-24 00:00:00") -> DataFrame:
    """Mean and peak of each container metric before and after ``pivot``."""
    return (
        history.withColumn("periodo", period_label("instante", ts_lit(pivot)))
        .groupBy("periodo", "contenedor", "metrica")
        .agg(
            F.round(F.avg("valor"), 3).alias("valor_medio"),
            F.round(F.max("valor"), 3).alias("valor_maximo"),
        )
        .select("periodo", "contenedor", "metrica", "valor_medio", "valor_maximo")
        .orderBy(F.asc_nulls_last("metrica"), F.asc_nulls_last("contenedor"), "periodo")
    )


def container_summary(history: DataFrame, trends: DataFrame) -> DataFrame:
    """One line per history container: mean memory, peak CPU, and the latest forecast trend.

    Memory and CPU come from one pass over the history; ``trends`` (one row
    per container) joins on the left, so containers known only to forecasts
    are not listed.
    """
    memory = F.when(F.col("metrica") == F.lit(MEMORY_METRIC), F.col("valor"))
    cpu = F.when(F.col("metrica") == F.lit(CPU_METRIC), F.col("valor"))
    resources = history.groupBy("contenedor").agg(
        F.round(F.avg(memory), 3).alias("memoria_media_mib"),
        F.round(F.max(cpu), 3).alias("cpu_max_percent"),
    )
    return resources.join(
        trends.select("contenedor", "tendencia_futura"), on="contenedor", how="left"
    ).select("contenedor", "memoria_media_mib", "cpu_max_percent", "tendencia_futura")
