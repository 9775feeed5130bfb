"""What is usual for a plant sheet at an hour of day: gaps filled from it, readings far from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Stored decimals have three places, so values are compared exactly as whole thousandths.
THOUSAND = 1000
#: A slice of a group holds the values that share this many units, to find a median without sorting the group.
SLICE = 1000


def fill_hours(energy: DataFrame) -> DataFrame:
    """Every hour of each plant sheet from its first reading to its last, missing values estimated.

    An estimate lies on the line between the same hour of the nearest measured day before and after; with one of them
    only, it is that value.  Readings without a time or sheet take no part.  Output: ``idexcel, hora, consumo,
    generacion, consumo_estimado, generacion_estimada``.
    """
    known = energy.dropna(subset=["fecha", "idexcel"]).withColumn("hora", F.date_trunc("hour", "fecha"))
    measured = known.groupBy("idexcel", "hora").agg(*[F.avg(F.col(m).cast("double")).alias(m) for m in ("consumo", "generacion")])
    span = measured.groupBy("idexcel").agg(F.min("hora").alias("lo"), F.max("hora").alias("hi"))
    hours = span.select("idexcel", F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("hora"))
    series = hours.join(measured, ["idexcel", "hora"], "left").withColumn("day", F.unix_date(F.to_date("hora")))
    same_hour = Window.partitionBy("idexcel", F.hour("hora")).orderBy("hora")
    before = same_hour.rowsBetween(Window.unboundedPreceding, -1)
    # the next measured day is the last one of the reversed order, whose frame only grows
    after = Window.partitionBy("idexcel", F.hour("hora")).orderBy(F.desc("hora")).rowsBetween(Window.unboundedPreceding, -1)

    def filled(measure: str) -> Column:
        there = F.when(F.col(measure).isNotNull(), F.struct(F.col(measure).alias("v"), "day"))
        a, b = F.last(there, ignorenulls=True).over(before), F.last(there, ignorenulls=True).over(after)
        p, q = F.col("day") - a["day"], b["day"] - F.col("day")
        return F.coalesce(F.col(measure), (a["v"] * q + b["v"] * p) / (p + q), a["v"], b["v"])

    return series.select(
        "idexcel",
        "hora",
        filled("consumo").alias("consumo"),
        filled("generacion").alias("generacion"),
        F.col("consumo").isNull().alias("consumo_estimado"),
        F.col("generacion").isNull().alias("generacion_estimada"),
    )


def double_medians(rows: DataFrame, keys: list[str], value: str, least: int = 1) -> DataFrame:
    """``keys, double``: twice the exact median of the whole numbers ``value``, for groups of ``least`` rows or more.

    Equal values are counted before the shuffle.  The counts of coarse slices tell which slices hold the middle, and
    only those are ordered, so a group with most of all rows is never sorted in one task.
    """
    counts = rows.groupBy(*keys, value).agg(F.count("*").alias("n")).withColumn("slice", F.floor(F.col(value) / (SLICE * THOUSAND)))
    groups, running = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = (
        counts.groupBy(*keys, "slice").agg(F.sum("n").alias("n"))
        .select(*keys, "slice", F.sum("n").over(groups).alias("total"), (F.sum("n").over(running) - F.col("n")).alias("before"), F.col("n").alias("inside"))
        .where(F.col("total") >= least)
    )
    low, high = F.floor((F.col("total") + 1) / 2), F.floor((F.col("total") + 2) / 2)
    slices = slices.where((F.col("before") < high) & (F.col("before") + F.col("inside") >= low))
    ordered = Window.partitionBy(*keys, "slice").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    middle = counts.join(slices, [*keys, "slice"]).withColumn("upto", F.col("before") + F.sum("n").over(ordered))

    def at(place: Column) -> Column:
        return F.max(F.when((F.col("upto") >= place) & (F.col("upto") - F.col("n") < place), F.col(value)))

    return middle.groupBy(*keys).agg((at(low) + at(high)).alias("double"))


def outliers(energy: DataFrame, times: int = 5, least: int = 20) -> DataFrame:
    """Readings more than ``times`` the median distance away from the median of their sheet, hour of day and measure.

    Groups of fewer than ``least`` values have none.  Readings without a time or sheet, and null values, take no part.
    Output: ``id, idexcel, hora_dia, medida, valor, mediana, desviacion``.
    """
    keys = ["idexcel", "hora_dia", "medida"]
    known = energy.dropna(subset=["fecha", "idexcel"])
    rows = known.unpivot(["id", "idexcel", "hora_dia"], ["consumo", "generacion"], "medida", "valor").dropna(subset=["valor"])
    rows = rows.withColumn("v", (F.col("valor") * THOUSAND).cast("bigint"))
    middle = double_medians(rows, keys, "v", least).withColumnRenamed("double", "m2")
    rows = rows.join(middle, keys).withColumn("far", F.abs(2 * F.col("v") - F.col("m2")))  # twice the distance
    spread = double_medians(rows, keys, "far").withColumnRenamed("double", "d4")
    return rows.join(spread, keys).where(2 * F.col("far") > times * F.col("d4")).select(
        "id", "idexcel", "hora_dia", "medida", "valor",
        (F.col("m2") / (2 * THOUSAND)).alias("mediana"), (F.col("d4") / (4 * THOUSAND)).alias("desviacion"),
    )
