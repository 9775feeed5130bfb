"""Merging backfilled files into the stored history, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions.timefmt import MICROS, folder_name, name_bounds
from vatio.operators.history import keep_last, rejected_lines, typed_history
from vatio.operators.windows import WINDOW_S
from vatio.session import work_dir
from vatio.sources.slices import merge_slices, read_slices
from vatio.sources.tables import load

KEYS = ["carpeta", "instante", "contenedor", "metrica"]
#: ``cambio`` tells what the last merge of its hour did to a row: nothing, repeated, changed or added it.
SITE_HISTORY = "carpeta string, instante timestamp, contenedor string, metrica string, valor double, unidad string, cambio string"
UNTOUCHED, REPEATED, CHANGED, ADDED = "", "igual", "cambiada", "nueva"


def is_window_file(window_s: int = WINDOW_S):
    """Whether a path names the file of one aligned window."""
    start, end = (F.unix_micros(t) for t in name_bounds("file_path"))
    return F.coalesce((end - start == window_s * MICROS) & (F.pmod(start, F.lit(window_s * MICROS)) == 0), F.lit(False))


def site_rows(lines: DataFrame) -> DataFrame:
    """Typed rows by site folder, hour and key; of lines with equal key the last read."""
    rows = typed_history(lines, keep_source=True).where(F.col("instante").isNotNull())
    text = {c: F.nullif(c, F.lit("")) for c in ("contenedor", "metrica", "unidad")}
    rows = rows.withColumns(text | {"carpeta": F.coalesce(folder_name("file_path"), F.lit(""))})
    return keep_last(rows, KEYS, ["valor", "unidad"]).withColumn("slice", F.date_format("instante", "yyyyMMdd'T'HH"))


def merge_history(lines: DataFrame, table: str) -> list[str]:
    """Merge lines into the history ``table``, replacing stored rows with the same key; returns the hours rewritten."""
    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        value = F.struct("valor", "unidad")
        both = stored.select("slice", *KEYS, value.alias("antes"), F.lit(None).cast("struct<valor:double,unidad:string>").alias("ahora"))
        both = both.union(new.select("slice", *KEYS, F.lit(None), value))
        rows = both.groupBy("slice", *KEYS).agg(F.max("antes").alias("antes"), F.max("ahora").alias("ahora"))
        change = (
            F.when(F.col("ahora").isNull(), UNTOUCHED)
            .when(F.col("antes").isNull(), ADDED)
            .when(F.col("antes.valor").eqNullSafe(F.col("ahora.valor")) & F.col("antes.unidad").eqNullSafe(F.col("ahora.unidad")), REPEATED)
            .otherwise(CHANGED)
        )
        return rows.select("slice", *KEYS, F.coalesce("ahora", "antes").alias("v"), change.alias("cambio")).select("slice", *KEYS, "v.*", "cambio")

    return merge_slices(site_rows(lines), table, SITE_HISTORY, merge)


def merge_report(spark: SparkSession, table: str, hours: list[str]) -> DataFrame:
    """What the merge that rewrote ``hours`` did, per site folder and hour with a merged row."""
    change = F.col("cambio")
    rows = read_slices(spark, table, SITE_HISTORY, hours).groupBy("carpeta", F.date_trunc("hour", "instante").alias("hora")).agg(
        F.count_if(change != ADDED).alias("filas_antes"),
        F.count_if(change == ADDED).alias("filas_nuevas"),
        F.count_if(change == CHANGED).alias("filas_cambiadas"),
        F.count("*").alias("filas_despues"),
        F.count_if(change != UNTOUCHED).alias("fusionadas"),
    )
    return rows.where("fusionadas > 0").drop("fusionadas")


def history_backfill_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the regular window files, merge all other files into them, and report the hours that changed.

    Lines without a valid time are set aside beside the table.
    """
    folder = work_dir(spark, "site-history")
    lines = load(spark, tables_dir, "metric_history")
    rejected_lines(lines).write.parquet(f"{folder}/rejected")
    merge_history(lines.where(is_window_file()), f"{folder}/table")
    hours = merge_history(lines.where(~is_window_file()), f"{folder}/table")
    return merge_report(spark, f"{folder}/table", hours)
