"""Text files: one named file per key, written once or replaced; line-numbered reads.

Spark writes a folder of part files per output.  To give each window or run
exactly one file with its own name, rows are hash-partitioned by name (one
task writes each name, sorted within the task), written to a staging folder
with ``partitionBy``, and each single part file is then renamed to its final
name.  "Write once" rests on that last step, which fails if another writer has
taken the name, so any number of jobs may write a folder.  Only the staging
folder this run created is removed, and only after every file has its name.
"""

from __future__ import annotations

import os
import urllib.parse
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.functions.names import TEXT_TIME_FORMAT

TEXT_OPTIONS = {
    "header": "false",
    "sep": ",",
    "timestampFormat": TEXT_TIME_FORMAT,
    "nullValue": "",
    "positiveInf": "+Inf",
    "negativeInf": "-Inf",
    "nanValue": "NaN",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _fs(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Names of the plain files directly in ``folder`` (metadata only)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isFile() and s.getPath().getName().endswith(suffix)
    )


def _rename(spark: SparkSession, src: str, dst: str, replace: bool) -> bool:
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs, dst_path = _fs(spark, dst)
    src_path = jvm.org.apache.hadoop.fs.Path(src)
    if replace:
        ctx = jvm.org.apache.hadoop.fs.FileContext.getFileContext(dst_path.toUri(), conf)
        overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        arr = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
        arr[0] = overwrite
        fs.mkdirs(dst_path.getParent())
        ctx.rename(src_path, dst_path, arr)
        return True
    if fs.exists(dst_path):
        return False
    fs.mkdirs(dst_path.getParent())
    if fs.getScheme() == "file":
        # a link fails if the name is taken, while a local rename would replace the file
        try:
            os.link(fs.makeQualified(src_path).toUri().getPath(), fs.makeQualified(dst_path).toUri().getPath())
            return True
        except FileExistsError:
            return False
    if fs.rename(src_path, dst_path):
        return True
    if fs.exists(dst_path):
        return False
    raise OSError(f"could not rename {src} to {dst}; its rows are still there")


def write_named_files(
    df: DataFrame,
    name_col: str,
    folder: str,
    columns: list[str],
    order: list[str],
    replace: bool = False,
    options: dict[str, str] | None = None,
    fmt: str = "csv",
) -> list[str]:
    """Write each distinct ``name_col`` value as the single text file ``folder/<name>``.

    Rows of a file are sorted by ``order``; only ``columns`` are written, with
    no header.  With ``replace=False`` an existing name is never rewritten.
    Returns the names written by this call.
    """
    spark = df.sparkSession
    staging = f"{folder.rstrip('/')}/_staging-{uuid.uuid4().hex}"
    opts = dict(TEXT_OPTIONS) if fmt == "csv" else {}
    opts.update(options or {})
    (
        df.select(name_col, *columns, *(c for c in order if c not in columns))
        .repartition(F.col(name_col))
        .sortWithinPartitions(name_col, *order)
        .select(name_col, *columns)
        .write.partitionBy(name_col)
        .options(**opts)
        .format(fmt)
        .save(staging)
    )
    written: list[str] = []
    fs, staging_path = _fs(spark, staging)
    if fs.exists(staging_path):
        for status in fs.listStatus(staging_path):
            dirname = status.getPath().getName()
            if not status.isDirectory() or "=" not in dirname:
                continue
            name = urllib.parse.unquote(dirname.split("=", 1)[1])
            parts = [
                s.getPath() for s in fs.listStatus(status.getPath()) if s.getPath().getName().startswith("part-")
            ]
            if len(parts) != 1:
                raise RuntimeError(f"expected one part file for {name}, found {len(parts)}")
            if _rename(spark, parts[0].toString(), f"{folder.rstrip('/')}/{name}", replace):
                written.append(name)
        fs.delete(staging_path, True)
    return sorted(written)


def read_named_files(
    spark: SparkSession,
    folder: str,
    schema: str,
    glob: str = "*.csv",
    name_col: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read headerless text files of ``folder`` with a fixed schema, fields by position."""
    opts = dict(TEXT_OPTIONS)
    opts.update(options or {})
    df = spark.read.schema(schema).options(**opts).option("pathGlobFilter", glob).csv(folder)
    if name_col:
        df = df.withColumn(name_col, F.col("_metadata.file_name"))
    return df


def read_lines(
    spark: SparkSession, folder: str | list[str], glob: str = "*.csv", relative_to: str | None = None
) -> DataFrame:
    """Lines of the text files in ``folder`` with ``file_path`` and a 1-based ``line_no``.

    Text splits carry no line numbers, so they are rebuilt: within a split
    rows keep file order, each split's lines are counted, and a line's number
    is the lines of the earlier splits of its file plus its place in its
    split.  Only per-split counts (one row per split) are combined, never a
    whole file.  ``relative_to`` strips a folder prefix from reported paths.
    """
    raw = (
        spark.read.option("pathGlobFilter", glob)
        .text(folder if isinstance(folder, str) else list(folder))
        .select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("_blk"),
            F.monotonically_increasing_id().alias("_mono"),
            F.col("value").alias("line"),
        )
    )
    splits = raw.groupBy("file_path", "_blk").agg(
        F.min("_mono").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("file_path").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "file_path", "_blk", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    lines = raw.join(offsets, on=["file_path", "_blk"], how="inner").select(
        "file_path",
        (F.col("_off") + F.col("_mono") - F.col("_first") + F.lit(1)).cast("int").alias("line_no"),
        "line",
    )
    if relative_to is not None:
        root = relative_to.rstrip("/")
        lines = lines.withColumn(
            "file_path", F.regexp_replace("file_path", "^(file:)?(//)?" + _re_escape(_strip_scheme(root)), "")
        )
    return lines


def _strip_scheme(path: str) -> str:
    return path[5:] if path.startswith("file:") else path


def _re_escape(text: str) -> str:
    import re

    return re.escape(text)
