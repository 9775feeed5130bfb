"""The energy table: readings per plant sheet, their reports, loading and growth.

Readings are ``id, fecha, consumo, generacion, hora_dia, idexcel`` with
``consumo`` and ``generacion`` as DECIMAL(10,3).  Raw archive lines are
``archive, member, line_no, line``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.timefmt import MICROS, epoch_micros, parse_text_time, ts_lit
from vatio.session import reliable_checkpoint

DATA_COLUMNS = ["fecha", "consumo", "generacion", "hora_dia", "idexcel"]
TABLE_COLUMNS = ["id"] + DATA_COLUMNS
SNAPSHOT_COLUMNS = ["consumo", "fecha", "generacion", "hora_dia", "id", "idexcel"]
AMOUNT = "decimal(10,3)"
ENERGY_MEMBER = "generacion_energia.csv"

# Split on commas outside double quotes.
_FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
# A number with a decimal point and at most three places.
_AMOUNT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]{0,3})?|\.[0-9]{1,3})\s*$"

# Line verdicts of the archive loader, in the order they are tested.
REASON_BLANK = "vacia"
REASON_FIELDS = "campos"
REASON_DATE = "fecha"
REASON_NUMBER = "numero"
REASON_INTEGER = "entero"
REASON_OK = "ok"


def total_generation(energy: DataFrame) -> DataFrame:
    """Exact decimal sum of ``generacion``; NULL when there is none."""
    return energy.agg(F.sum("generacion").alias("total_generacion"))


def hourly_profile(energy: DataFrame) -> DataFrame:
    """Mean consumption and generation per stored ``hora_dia`` (NULL its own group), ascending."""
    return (
        energy.groupBy("hora_dia")
        .agg(F.avg("consumo").alias("consumo_medio"), F.avg("generacion").alias("generacion_media"))
        .orderBy(F.asc_nulls_last("hora_dia"))
    )


def between_dates(energy: DataFrame, lo: str | dt.datetime, hi: str | dt.datetime) -> DataFrame:
    """Readings with ``lo <= fecha <= hi`` (both ends closed), snapshot column order, by time then id."""
    return (
        energy.where(F.col("fecha").between(ts_lit(lo), ts_lit(hi)))
        .select(*SNAPSHOT_COLUMNS)
        .orderBy("fecha", "id")
    )


def complete_rows(energy: DataFrame) -> DataFrame:
    """The five data columns of readings with both consumption and generation."""
    return energy.where(F.col("consumo").isNotNull() & F.col("generacion").isNotNull()).select(*DATA_COLUMNS)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` rows, unordered: a plain limit."""
    return df.limit(n)


def _draw(seed: int, salt: str, *cols: Column) -> Column:
    """A uniform draw in [0, 1) from a hash of (seed, salt, cols): the same at any partitioning."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))


def seed_sample(energy: DataFrame, k: int = 200, seed: int = 42) -> DataFrame:
    """Exactly ``min(k, m)`` complete readings, uniformly without replacement.

    Each row gets a hashed random key and the ``k`` smallest keys win: a
    top-k (``TakeOrderedAndProject``), so only ``k`` rows per task move.
    Output keeps ``id`` so callers can project the data columns.
    """
    eligible = energy.where(F.col("consumo").isNotNull() & F.col("generacion").isNotNull())
    key = F.xxhash64(F.lit(int(seed)), F.lit("seed"), F.col("id"))
    return eligible.withColumn("_key", key).orderBy("_key", "id").limit(k).drop("_key")


def augment(
    seeds: DataFrame,
    n: int,
    seed: int = 42,
    as_of: str | dt.datetime = "2026-03-02 08:00:00",
    spark_range: DataFrame | None = None,
) -> DataFrame:
    """``n`` stand-in readings resampled from ``seeds`` (at most a few hundred rows).

    Row ``r`` picks seed ``floor(u * s)``, shifts ``fecha`` (``as_of`` when
    NULL) by 1..365 whole days and scales both amounts by independent factors
    in [0.85, 1.15], rounded to 3 places; ``hora_dia`` is recomputed.  The
    seeds are indexed and broadcast: their count is bounded by the sample
    size ``k``, checked here.  Output columns: ``_row`` (0-based) and the data.
    """
    spark = seeds.sparkSession
    # at most k rows: the unpartitioned window and the broadcast below are bounded by the sample size
    indexed = reliable_checkpoint(
        seeds.withColumn("_pos", F.row_number().over(Window.orderBy("id"))).select(*DATA_COLUMNS, "_pos")
    )
    count = indexed.count()
    if count > 100_000:
        raise ValueError(f"{count} seed rows is too many to broadcast")
    rows = spark_range if spark_range is not None else spark.range(n)
    if count == 0:
        return rows.limit(0).select(F.col("id").alias("_row"), *[F.lit(None).cast(seeds.schema[c].dataType).alias(c) for c in DATA_COLUMNS])
    r = F.col("id")
    picks = rows.select(
        r.alias("_row"),
        (F.floor(_draw(seed, "pick", r) * F.lit(count)) + F.lit(1)).cast("int").alias("_pos"),
        (F.floor(_draw(seed, "days", r) * F.lit(365)) + F.lit(1)).cast("int").alias("_days"),
        (F.lit(0.85) + F.lit(0.30) * _draw(seed, "consumo", r)).alias("_f1"),
        (F.lit(0.85) + F.lit(0.30) * _draw(seed, "generacion", r)).alias("_f2"),
    )
    joined = picks.join(F.broadcast(indexed), on="_pos", how="inner")
    base = F.coalesce(F.col("fecha"), F.timestamp_micros(F.lit(epoch_micros(as_of) // MICROS * MICROS)))
    fecha = F.timestamp_micros(F.unix_micros(base) + F.col("_days").cast("long") * F.lit(86400 * MICROS))
    return joined.select(
        "_row",
        fecha.alias("fecha"),
        F.round(F.col("consumo").cast("double") * F.col("_f1"), 3).cast(AMOUNT).alias("consumo"),
        F.round(F.col("generacion").cast("double") * F.col("_f2"), 3).cast(AMOUNT).alias("generacion"),
        F.hour(fecha).alias("hora_dia"),
        F.col("idexcel"),
    )


def dense_rank_ids(df: DataFrame, order: list[str], start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Consecutive ids ``start, start+1, ...`` in ascending ``order`` (a unique key), no global window.

    Rows are range-partitioned on the key, sorted within partitions and
    checkpointed once, so every consumer sees the same rows in the same
    places (and a lost executor cannot reshuffle them).  A row's id is its
    partition's offset plus its position; the offsets come from per-partition
    counts, one row per partition, so their broadcast is bounded by the
    partition count.  Same ids at any input split.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    pos = F.col("_mono") - (F.col("_pid").cast("long") * F.lit(1 << 33))
    return (
        ranged.join(F.broadcast(offsets), on="_pid", how="inner")
        .withColumn("id", start_col.cast("long") + F.col("_off") + pos)
        .drop("_pid", "_mono", "_off")
    )


def energy_members(lines: DataFrame) -> DataFrame:
    """Lines of members named ``generacion_energia.csv`` in any folder."""
    return lines.where(F.col("member").rlike(r"(^|/)generacion_energia\.csv\z"))


def first_members(lines: DataFrame) -> DataFrame:
    """Per archive, the lines of its smallest-path ``generacion_energia.csv`` only."""
    members = energy_members(lines)
    # distinct pairs first (a hash aggregate), so the string minimum sees one row per member
    chosen = members.select("archive", "member").distinct().groupBy("archive").agg(F.min("member").alias("member"))
    return members.join(chosen, on=["archive", "member"], how="left_semi")


def split_fields(lines: DataFrame) -> DataFrame:
    """Data lines (header dropped) split into unquoted text fields.

    Adds ``text`` (one trailing carriage return dropped), ``blank``,
    ``n_fields`` and ``f0``..``f4``.
    """
    text = F.regexp_replace(F.col("line"), "\r\\z", "")
    # the quote-aware split is only needed when the line holds a quote
    parts = F.when(F.col("text").contains('"'), F.split(F.col("text"), _FIELD_SPLIT, -1)).otherwise(
        F.split(F.col("text"), ",", -1)
    )
    unquote = lambda i: F.regexp_replace(F.try_element_at(F.col("_parts"), F.lit(i + 1)), r'^"(.*)"\z', "$1")
    rows = lines.where(F.col("line_no") > F.lit(1)).withColumn("text", text).withColumn("_parts", parts)
    return rows.select(
        *lines.columns,
        "text",
        (F.trim(F.col("text")) == F.lit("")).alias("blank"),
        F.size("_parts").alias("n_fields"),
        *[unquote(i).alias(f"f{i}") for i in range(5)],
    )


def _opt(field: str) -> Column:
    return F.nullif(F.col(field), F.lit(""))


def typed_fields() -> dict[str, Column]:
    """Lenient typing of split fields: empty or unparsable is NULL."""
    return {
        "fecha": parse_text_time(_opt("f0")),
        "consumo": _opt("f1").try_cast(AMOUNT),
        "generacion": _opt("f2").try_cast(AMOUNT),
        "hora_dia": _opt("f3").try_cast("int"),
        "idexcel": _opt("f4").try_cast("int"),
    }


def csv_rows(lines: DataFrame) -> DataFrame:
    """Every non-blank data line of every energy member, fields by position, bad fields NULL."""
    fields = typed_fields()
    rows = split_fields(energy_members(lines)).where(~F.col("blank"))
    return rows.select("archive", "member", "line_no", *[fields[c].alias(c) for c in DATA_COLUMNS])


def line_verdicts(lines: DataFrame) -> DataFrame:
    """Strict validation of the loaded member of each archive: a reason per line, plus typed fields."""
    fields = typed_fields()
    rows = split_fields(first_members(lines))

    def bad(field: str, typed: Column, strict: Column | None = None) -> Column:
        present = _opt(field).isNotNull()
        wrong = typed.isNull() if strict is None else (typed.isNull() | ~strict)
        return present & wrong

    amount_ok = lambda f: F.col(f).rlike(_AMOUNT_TEXT)
    reason = (
        F.when(F.col("blank"), F.lit(REASON_BLANK))
        .when(F.col("n_fields") != F.lit(5), F.lit(REASON_FIELDS))
        .when(bad("f0", fields["fecha"]), F.lit(REASON_DATE))
        .when(
            bad("f1", fields["consumo"], amount_ok("f1")) | bad("f2", fields["generacion"], amount_ok("f2")),
            F.lit(REASON_NUMBER),
        )
        .when(bad("f3", fields["hora_dia"]) | bad("f4", fields["idexcel"]), F.lit(REASON_INTEGER))
        .otherwise(F.lit(REASON_OK))
    )
    return rows.select(
        "archive", "member", "line_no", "line", reason.alias("motivo"), *[fields[c].alias(c) for c in DATA_COLUMNS]
    )


def validation_report(verdicts: DataFrame) -> DataFrame:
    """Lines per archive and reason."""
    return verdicts.groupBy("archive", "motivo").agg(F.count(F.lit(1)).alias("lineas"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and read it from there.

    Used after expensive per-line parsing, so later filters and the sampling
    of a range partitioning do not re-run the parse.
    """
    return reliable_checkpoint(df)


def new_readings(verdicts: DataFrame, energy: DataFrame) -> DataFrame:
    """Good lines as readings whose ids continue after the table's largest id, by (archive, line_no).

    The largest id is a scalar subquery, so no join is needed to apply it.
    Verdicts are materialized once before ranking.
    """
    good = materialize(verdicts).where(F.col("motivo") == F.lit(REASON_OK))
    top = energy.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    ranked = dense_rank_ids(good, ["archive", "line_no"], start=0)
    return ranked.select((F.col("id") + top + F.lit(1)).alias("id"), *DATA_COLUMNS)


def extend(energy: DataFrame, additions: DataFrame) -> DataFrame:
    """The table plus new rows; existing ids unchanged."""
    return energy.select(*TABLE_COLUMNS).unionByName(additions.select(*TABLE_COLUMNS))


def repeated_readings(energy: DataFrame) -> DataFrame:
    """``id, id_conservado`` of each reading stored again under a new id: same time, values and sheet, none NULL."""
    same = ["fecha", "consumo", "generacion", "idexcel"]
    known = energy.dropna(subset=same)
    first = known.groupBy(*same).agg(F.min("id").alias("id_conservado"), F.count("*").alias("n")).where("n > 1")
    return known.join(first, same).where("id <> id_conservado").select("id", "id_conservado")


def repair(energy: DataFrame, repeated: DataFrame) -> DataFrame:
    """The readings without the repeated ones, each with the hour of its time."""
    hour = F.coalesce(F.hour("fecha"), "hora_dia").cast("int")
    return energy.join(repeated, "id", "left_anti").select("id", "fecha", "consumo", "generacion", hour.alias("hora_dia"), "idexcel")
