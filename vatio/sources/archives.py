"""Zip archives of CSV members, read as text lines.

``binaryFile`` hands each archive to one task (a zip cannot be split); the
task lists its members and emits ``archive, member, line_no, line`` rows
through Arrow batches, so no archive passes through the Spark driver.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators.energy import csv_rows

#: Members with readings, in any folder of an archive.
ENERGY_MEMBER = r"(^|/)generacion_energia\.csv\Z"
LINES_SCHEMA = "archive string, member string, line_no int, line string"


#: Lines handed on at a time.
LINES = 50_000


def _member_lines(wanted: str | None = None):
    """The per-task reader, built as a closure so it ships by value to the Python workers.

    With ``wanted``, each archive gives only the smallest member path that the pattern finds a match in.  A member is
    unpacked as it is read, so memory follows the archive's packed size, not that of its members.
    """
    size = LINES

    def read(batches):
        import io
        import itertools
        import re
        import zipfile

        import pandas as pd

        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    members = [i for i in archive.infolist() if not i.is_dir()]
                    if wanted is not None:
                        members = sorted((i for i in members if re.search(wanted, i.filename)), key=lambda i: i.filename.encode())[:1]
                    for member in members:
                        with archive.open(member) as text:
                            first = 1
                            while part := list(itertools.islice(text, size)):
                                lines = [line.removesuffix(b"\n").decode("utf-8", errors="replace") for line in part]
                                numbers = pd.Series(range(first, first + len(part)), dtype="int32")
                                yield pd.DataFrame({"archive": path, "member": member.filename, "line_no": numbers, "line": lines})
                                first += len(part)

    return read


def archive_lines(
    spark: SparkSession, folder: str | list[str], glob: str = "*.zip", relative_to: str | None = None, wanted: str | None = None
) -> DataFrame:
    """Every line of every member of the zip archives in ``folder``, or of the first member whose path matches ``wanted``.

    ``relative_to`` strips a folder prefix from the reported archive paths.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    lines = files.mapInPandas(_member_lines(wanted), LINES_SCHEMA)
    if relative_to is not None:
        root = re.escape(relative_to.rstrip("/").removeprefix("file:"))
        lines = lines.withColumn("archive", F.regexp_replace("archive", "^(file:)?(//)?" + root, ""))
    return lines


def load_zipped_csv(spark: SparkSession, folder: str | list[str], relative_to: str | None = None) -> DataFrame:
    """Typed rows of each archive's first ``generacion_energia.csv`` member (smallest member path).

    Header skipped, blank lines skipped, fields bound by position with bad
    fields as NULL; ``archive, member, line_no`` identify the source line.
    """
    return csv_rows(archive_lines(spark, folder, relative_to=relative_to, wanted=ENERGY_MEMBER))
