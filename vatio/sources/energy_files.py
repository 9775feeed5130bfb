"""Energy CSV exports read directly with Spark's CSV reader.

One header row, comma separated, ``"`` quotes; the five fields bind by
position to a fixed schema (never inferred), and a field that does not parse
reads as NULL.  For lines taken out of zip archives see
:func:`vatio.operators.energy.csv_rows`, which applies the same rules to text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions.names import TEXT_TIME_FORMAT

ENERGY_CSV_SCHEMA = "fecha timestamp, consumo decimal(10,3), generacion decimal(10,3), hora_dia int, idexcel int"


def load_csv(spark: SparkSession, path: str | list[str], schema: str = ENERGY_CSV_SCHEMA) -> DataFrame:
    """Rows of headed energy CSV files, with the source ``file_path`` of each row."""
    return (
        spark.read.schema(schema)
        .options(
            header="true",
            quote='"',
            sep=",",
            timestampFormat=TEXT_TIME_FORMAT,
            mode="PERMISSIVE",
            enforceSchema="true",
        )
        .csv(path)
        .withColumn("file_path", F.col("_metadata.file_path"))
    )
