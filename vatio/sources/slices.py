"""Parquet tables kept in slices (a day, an hour), so that a merge rewrites only those it touches.

Below the table, ``data/<version>/slice=<name>`` holds the slices that one merge
wrote, and each file in ``lists`` names the current version of every slice.  A
merge first writes its slices, then a new list; readers follow the newest list.
A merge that fails on the way leaves no list and so changes nothing, and of two
merges at once only one can write the next list.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.sources.files import list_names, write_named_files

LIST = "slice string, version string"


class MergeConflict(RuntimeError):
    """Another merge of the table finished first; nothing was changed, so merge again."""


def versions(spark: SparkSession, table: str) -> tuple[int, dict[str, str]]:
    """Number of the newest list, and the current version of each slice."""
    names = list_names(spark, f"{table}/lists", ".csv")
    if not names:
        return 0, {}
    rows = spark.read.schema(LIST).csv(f"{table}/lists/{names[-1]}").collect()
    return int(names[-1].removesuffix(".csv")), {r["slice"]: r["version"] for r in rows}


def read_slices(spark: SparkSession, table: str, schema: str, only: list[str] | None = None) -> DataFrame:
    """Rows of the current version of all slices, or of some."""
    current = versions(spark, table)[1]
    paths = [f"{table}/data/{v}/slice={s}" for s, v in sorted(current.items()) if only is None or s in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_slices(rows: DataFrame, table: str, schema: str, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> list[str]:
    """Replace every slice named in ``rows`` by ``merge(stored rows, new rows)``, both with their ``slice``.

    Slices without new rows keep their files.  Returns the names of those written.
    """
    spark = rows.sparkSession
    number, current = versions(spark, table)
    touched = sorted(r[0] for r in rows.select("slice").distinct().collect())
    if not touched:
        return []
    paths = [f"{table}/data/{current[s]}/slice={s}" for s in touched if s in current]
    name = F.regexp_extract("_metadata.file_path", "/slice=([^/]+)/", 1).alias("slice")
    stored = spark.read.schema(schema).parquet(*paths).select("*", name) if paths else spark.createDataFrame([], schema + ", slice string")
    version = uuid.uuid4().hex
    merge(stored, rows).write.partitionBy("slice").parquet(f"{table}/data/{version}")
    entries = spark.createDataFrame(sorted((current | dict.fromkeys(touched, version)).items()), LIST)
    name = f"{number + 1:08d}.csv"
    if not write_named_files(entries.withColumn("name", F.lit(name)), "name", f"{table}/lists", ["slice", "version"], ["slice"]):
        raise MergeConflict(f"another merge has written {table}/lists/{name}")
    return touched
