"""Linear CPU forecasts: one least-squares line per container, projected forward.

The fit is a single grouped aggregation (``regr_slope`` and means), partially
aggregated on the map side, so a container holding most samples costs one
small partial row per task rather than a whole group in one task.  ``x`` is
minutes since the container's first sample; the slope does not depend on
the origin, and the intercept is shifted to the first sample afterwards, so
no window over the container is needed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.names import CPU_METRIC, CPU_UNIT, DEFAULT_MODEL
from vatio.functions.timefmt import MICROS, epoch_micros
from vatio.functions.values import trend_label

FORECAST_COLUMNS = [
    "generado_en",
    "instante_prediccion",
    "contenedor",
    "metrica",
    "valor_predicho",
    "unidad",
    "modelo",
    "pendiente_pct_min",
]

MINUTE_US = 60.0 * MICROS


def fit_trend(samples: DataFrame, key: str = "contenedor", time: str = "instante", value: str = "valor") -> DataFrame:
    """Per key: ``muestras, primer_instante, ultimo_instante, pendiente, intercepto``.

    ``valor = intercepto + pendiente * x`` with ``x`` minutes since the key's
    first sample, unweighted least squares; NULL slope and intercept below two
    samples.  Values are unrounded.

    ``x`` is first measured from the earliest time of all rows (a scalar
    subquery), which keeps it small enough for full double precision without
    a per-key window; the intercept is then moved to each key's first sample.
    """
    origin = samples.agg(F.min(F.unix_micros(F.col(time)))).scalar()
    rows = samples.withColumn("_origin", origin)
    x = (F.unix_micros(F.col(time)) - F.col("_origin")) / F.lit(MINUTE_US)
    fit = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("muestras"),
        F.min(time).alias("primer_instante"),
        F.max(time).alias("ultimo_instante"),
        F.regr_slope(F.col(value), x).alias("pendiente"),
        F.avg(x).alias("_mx"),
        F.avg(F.col(value)).alias("_my"),
        F.first("_origin").alias("_origin"),
    )
    x0 = (F.unix_micros(F.col("primer_instante")) - F.col("_origin")) / F.lit(MINUTE_US)
    intercept = F.col("_my") - F.col("pendiente") * (F.col("_mx") - x0)
    return fit.select(
        key,
        "muestras",
        "primer_instante",
        "ultimo_instante",
        "pendiente",
        F.when(F.col("pendiente").isNotNull(), intercept).alias("intercepto"),
    )


def project(
    fit: DataFrame,
    as_of: str | dt.datetime,
    steps: int = 15,
    step_s: int = 60,
    min_samples: int = 5,
    model_name: str = DEFAULT_MODEL,
    key: str = "contenedor",
) -> DataFrame:
    """The eight-column forecast rows for keys with at least ``min_samples`` samples.

    ``t0`` is the later of the last sample and ``as_of`` (whole seconds); the
    value at ``t0 + h * step_s`` is floored at zero and rounded to 6 places;
    the slope is stored rounded to 8 places, negative even when floored.
    """
    as_of_us = epoch_micros(as_of)
    as_of_us -= as_of_us % MICROS
    eligible = fit.where(F.col("muestras") >= F.lit(min_samples))
    t0 = F.greatest(F.unix_micros(F.col("ultimo_instante")), F.lit(as_of_us))
    steps_col = F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("h")
    ahead = eligible.select("*", t0.alias("_t0"), steps_col)
    at_us = F.col("_t0") + F.col("h").cast("long") * F.lit(step_s * MICROS)
    x = (at_us - F.unix_micros(F.col("primer_instante"))) / F.lit(MINUTE_US)
    predicted = F.greatest(F.lit(0.0), F.col("intercepto") + F.col("pendiente") * x)
    return ahead.select(
        F.timestamp_micros(F.lit(as_of_us)).alias("generado_en"),
        F.timestamp_micros(at_us).alias("instante_prediccion"),
        F.col(key).alias("contenedor"),
        F.lit(CPU_METRIC).alias("metrica"),
        F.round(predicted, 6).alias("valor_predicho"),
        F.lit(CPU_UNIT).alias("unidad"),
        F.lit(model_name).alias("modelo"),
        F.round(F.col("pendiente"), 8).alias("pendiente_pct_min"),
    )


def skipped(fit: DataFrame, min_samples: int = 5, key: str = "contenedor") -> DataFrame:
    """Keys with fewer than ``min_samples`` samples, with their count."""
    return fit.where(F.col("muestras") < F.lit(min_samples)).select(key, "muestras")


def latest_run(forecasts: DataFrame) -> DataFrame:
    """All rows of the run with the single newest ``generado_en`` over the whole table.

    The newest time is a one-row aggregate, so broadcasting it is bounded.
    """
    newest = forecasts.agg(F.max("generado_en").alias("generado_en"))
    return forecasts.join(F.broadcast(newest), on="generado_en", how="inner").select(*forecasts.columns)


def summary(latest: DataFrame) -> DataFrame:
    """Min, mean and max predicted CPU per container, 3 places, highest max first."""
    return (
        latest.groupBy("contenedor")
        .agg(
            F.round(F.min("valor_predicho"), 3).alias("cpu_min_predicha"),
            F.round(F.avg("valor_predicho"), 3).alias("cpu_media_predicha"),
            F.round(F.max("valor_predicho"), 3).alias("cpu_max_predicha"),
        )
        .orderBy(F.desc_nulls_last("cpu_max_predicha"), F.asc_nulls_last("contenedor"))
    )


def trend(latest: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Largest stored slope per container (5 places) and its label, tested unrounded."""
    return (
        latest.groupBy("contenedor")
        .agg(F.max("pendiente_pct_min").alias("_m"))
        .select(
            "contenedor",
            F.round("_m", 5).alias("variacion_cpu_por_minuto"),
            trend_label("_m", threshold).alias("tendencia_futura"),
        )
        .orderBy(F.desc_nulls_last("variacion_cpu_por_minuto"), F.asc_nulls_last("contenedor"))
    )


def timeline(latest: DataFrame) -> DataFrame:
    """Predicted CPU per instant and container, 3 places."""
    return latest.select(
        "instante_prediccion",
        "contenedor",
        F.round("valor_predicho", 3).alias("cpu_predicha_percent"),
    ).orderBy(F.asc_nulls_last("instante_prediccion"), F.asc_nulls_last("contenedor"))


def run_history(forecasts: DataFrame) -> DataFrame:
    """Per (run, model): containers, rows, repeated rows and the predicted time span.

    Copies are first collapsed to distinct rows with a count, so ``filas``
    and ``filas_repetidas`` come from one more aggregation of that.
    """
    distinct_rows = forecasts.groupBy(*FORECAST_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("generado_en", "modelo")
        .agg(
            F.countDistinct("contenedor").alias("contenedores"),
            F.sum("_copies").alias("filas"),
            (F.sum("_copies") - F.count(F.lit(1))).alias("filas_repetidas"),
            F.min("instante_prediccion").alias("primer_instante"),
            F.max("instante_prediccion").alias("ultimo_instante"),
        )
        .orderBy("generado_en", F.asc_nulls_last("modelo"))
    )


def accuracy(forecasts: DataFrame, actuals: DataFrame) -> DataFrame:
    """Mean absolute error and bias of distinct stored predictions against observed CPU.

    ``actuals`` is one row per (contenedor, instante); a prediction matches the
    actual of its container at its predicted instant.
    """
    predictions = (
        forecasts.where(F.col("valor_predicho").isNotNull())
        .select(*FORECAST_COLUMNS)
        .distinct()
        .select("generado_en", "contenedor", "instante_prediccion", "valor_predicho")
    )
    matched = predictions.join(
        actuals.select("contenedor", F.col("instante").alias("instante_prediccion"), "valor"),
        on=["contenedor", "instante_prediccion"],
        how="inner",
    )
    diff = F.col("valor_predicho") - F.col("valor")
    return matched.groupBy("generado_en", "contenedor").agg(
        F.count(F.lit(1)).alias("puntos"),
        F.avg(F.abs(diff)).alias("error_medio_abs"),
        F.avg(diff).alias("sesgo"),
    )


def compare_last_runs(forecasts: DataFrame) -> DataFrame:
    """Per container in both of the two newest runs: slope and mean prediction before and now.

    The two run times are a top-2 of the distinct run times (two rows,
    broadcast); per-run figures come from the distinct stored rows, so a
    copied run file does not weigh twice.
    """
    runs = forecasts.select("generado_en").distinct().orderBy(F.desc("generado_en")).limit(2)
    ranked = runs.select("generado_en", F.row_number().over(Window.orderBy(F.desc("generado_en"))).alias("_pos"))
    per_run = (
        forecasts.select(*FORECAST_COLUMNS)
        .distinct()
        .join(F.broadcast(ranked), on="generado_en", how="inner")
        .groupBy("_pos", "contenedor")
        .agg(F.max("pendiente_pct_min").alias("_slope"), F.avg("valor_predicho").alias("_mean"))
    )
    now = per_run.where(F.col("_pos") == 1).select(
        "contenedor", F.col("_slope").alias("pendiente_actual"), F.col("_mean").alias("media_actual")
    )
    before = per_run.where(F.col("_pos") == 2).select(
        "contenedor", F.col("_slope").alias("pendiente_anterior"), F.col("_mean").alias("media_anterior")
    )
    return (
        before.join(now, on="contenedor", how="inner")
        .select(
            "contenedor",
            "pendiente_anterior",
            "pendiente_actual",
            (F.col("pendiente_actual") - F.col("pendiente_anterior")).alias("cambio_pendiente"),
            F.round("media_anterior", 3).alias("media_anterior"),
            F.round("media_actual", 3).alias("media_actual"),
        )
        .orderBy("contenedor")
    )
