"""The metric history: text lines of exported window files, typed and cleaned.

History lines are ``(file_path, line_no, instante, contenedor, metrica,
valor, unidad)`` with every field still text.  Only regular files, whose path
ends exactly in ``.csv``, are data; partial uploads (``.csv.tmp``) are not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.functions.names import CPU_METRIC
from vatio.functions.timefmt import folder_name, parse_text_time
from vatio.functions.values import is_finite, is_infinite, parse_double

HISTORY_COLUMNS = ["instante", "contenedor", "metrica", "valor", "unidad"]


def regular_lines(lines: DataFrame) -> DataFrame:
    """Lines of regular history files (path ending exactly in ``.csv``)."""
    return lines.where(F.col("file_path").endswith(".csv"))


def typed_history(lines: DataFrame, keep_source: bool = False) -> DataFrame:
    """Schema-on-read typing: time and value parsed, NULL when unparsable; text kept as written."""
    source = ["file_path", "line_no"] if keep_source else []
    return regular_lines(lines).select(
        *source,
        parse_text_time("instante").alias("instante"),
        F.col("contenedor"),
        F.col("metrica"),
        parse_double("valor").alias("valor"),
        F.col("unidad"),
    )


def clean_cpu(lines: DataFrame, metric: str = CPU_METRIC) -> DataFrame:
    """Training rows: one metric, valid time, finite value; reading order kept.

    Filtering comes before any deduplication, so a later bad line never hides
    an earlier good one.
    """
    typed = typed_history(lines, keep_source=True)
    return typed.where(
        (F.col("metrica") == F.lit(metric)) & F.col("instante").isNotNull() & is_finite("valor")
    ).select("file_path", "line_no", "instante", "contenedor", "valor")


def keep_last(
    rows: DataFrame,
    keys: list[str],
    values: list[str],
    order: list[str] = ("file_path", "line_no"),
) -> DataFrame:
    """One row per key, the one read last (greatest ``order``).

    An aggregation, not a window: copies and overlaps of one key collapse in
    the map-side partial aggregate before the shuffle.
    """
    by = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), by).alias("_last")
    return rows.groupBy(*keys).agg(picked).select(*keys, *[F.col("_last." + c).alias(c) for c in values])


def dedup_cpu(lines: DataFrame, metric: str = CPU_METRIC) -> DataFrame:
    """One clean sample per container and instant, the last read winning."""
    return keep_last(clean_cpu(lines, metric), ["contenedor", "instante"], ["valor"])


def quality_by_file(lines: DataFrame, unknown: str = "desconocido") -> DataFrame:
    """Per regular file: lines, and lines with a bad time, an empty/NaN/infinite value or no container."""
    rows = regular_lines(lines)
    value = parse_double("valor")
    bad_time = parse_text_time("instante").isNull()
    return rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count(F.when(bad_time, 1)).alias("instante_invalido"),
        F.count(F.when(value.isNull(), 1)).alias("valor_vacio"),
        F.count(F.when(F.isnan(value), 1)).alias("valor_nan"),
        F.count(F.when(is_infinite(value), 1)).alias("valor_infinito"),
        F.count(F.when(F.col("contenedor") == F.lit(unknown), 1)).alias("desconocidos"),
    )


def overlaps(lines: DataFrame) -> DataFrame:
    """Keys ``(instante, contenedor, metrica)`` stored on more than one line, with their value spread."""
    typed = typed_history(lines, keep_source=True).where(F.col("instante").isNotNull())
    usable = F.when(~F.isnan(F.col("valor")), F.col("valor"))
    return (
        typed.groupBy("instante", "contenedor", "metrica")
        .agg(
            F.count(F.lit(1)).alias("copias"),
            F.countDistinct("file_path").alias("archivos"),
            F.min(usable).alias("valor_min"),
            F.max(usable).alias("valor_max"),
        )
        .where(F.col("copias") > F.lit(1))
    )


def upsert_latest(lines: DataFrame) -> DataFrame:
    """Merge all files into one keyed table, the greatest (file_path, line_no) winning per key.

    Lines without a valid time are set aside (see :func:`rejected_lines`).
    """
    typed = typed_history(lines, keep_source=True).where(F.col("instante").isNotNull())
    return keep_last(typed, ["instante", "contenedor", "metrica"], ["valor", "unidad"]).select(
        *HISTORY_COLUMNS
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Regular lines whose time does not parse; they cannot be keyed."""
    return regular_lines(lines).where(parse_text_time("instante").isNull())


def gaps(lines: DataFrame, min_gap_s: int = 60) -> DataFrame:
    """Stretches longer than ``min_gap_s`` with no stored row, per container and metric.

    Times are first reduced to distinct instants per (contenedor, metrica) —
    at most one per second of the stored span, however many files repeat
    them — and only then ordered with ``lag``.
    """
    from pyspark.sql import Window

    instants = (
        typed_history(lines)
        .where(F.col("instante").isNotNull())
        .select("contenedor", "metrica", "instante")
        .distinct()
    )
    w = Window.partitionBy("contenedor", "metrica").orderBy("instante")
    previous = F.lag("instante").over(w)
    seconds = F.unix_seconds(F.col("instante")) - F.unix_seconds(F.col("desde"))
    return (
        instants.withColumn("desde", previous)
        .where(F.col("desde").isNotNull())
        .select(
            "contenedor",
            "metrica",
            "desde",
            F.col("instante").alias("hasta"),
            seconds.alias("segundos"),
        )
        .where(F.col("segundos") > F.lit(min_gap_s))
    )


def by_minute(lines: DataFrame) -> DataFrame:
    """One row per folder, minute, container and metric over its finite values; of repeated samples the last read counts."""
    rows = typed_history(lines, keep_source=True).where(F.col("instante").isNotNull() & is_finite("valor"))
    rows = rows.withColumns({
        "carpeta": folder_name("file_path"),
        "contenedor": F.nullif("contenedor", F.lit("")),
        "metrica": F.nullif("metrica", F.lit("")),
    })
    samples = keep_last(rows, ["carpeta", "instante", "contenedor", "metrica"], ["valor"])
    return samples.groupBy("carpeta", F.date_trunc("minute", "instante").alias("minuto"), "contenedor", "metrica").agg(
        F.count("*").alias("muestras"),
        F.min("valor").alias("valor_min"),
        F.avg("valor").alias("valor_medio"),
        F.max("valor").alias("valor_max"),
    )
