"""Saved range-query replies: JSON bodies flattened to one row per series point."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.functions.timefmt import window_name
from vatio.functions.values import parse_double, service

REPLY_SCHEMA = (
    "status string, data struct<result: array<struct<metric: map<string,string>, "
    "values: array<array<string>>>>>"
)
SUCCESS = "success"


def _parsed(replies: DataFrame) -> DataFrame:
    return replies.withColumn("_reply", F.from_json(F.col("body"), REPLY_SCHEMA))


def failed_replies(replies: DataFrame) -> DataFrame:
    """Replies whose status is not ``success``, malformed bodies included."""
    status = F.col("_reply.status")
    return (
        _parsed(replies)
        .where(status.isNull() | (status != F.lit(SUCCESS)))
        .select("reply_id", "requested_at", status.alias("status"))
    )


def flatten(replies: DataFrame) -> DataFrame:
    """One row per point of every successful reply.

    ``instante`` is the epoch truncated to whole seconds; ``contenedor`` the
    service label or ``desconocido``; ``valor`` the text value as a double.
    Extra reply columns ``range_start, range_end, requested_at`` are kept for
    callers that choose among retried replies.
    """
    ok = _parsed(replies).where(F.col("_reply.status") == F.lit(SUCCESS))
    series = ok.select(
        "reply_id",
        "requested_at",
        "range_start",
        "range_end",
        "metrica",
        "unidad",
        F.explode("_reply.data.result").alias("s"),
    )
    points = series.select(
        "reply_id",
        "requested_at",
        "range_start",
        "range_end",
        "metrica",
        "unidad",
        F.col("s.metric").alias("metric"),
        F.explode("s.values").alias("p"),
    )
    epoch = F.try_element_at(F.col("p"), F.lit(1)).try_cast("double")
    return points.select(
        "reply_id",
        F.timestamp_seconds(epoch.cast("long")).alias("instante"),
        service(F.col("metric")).alias("contenedor"),
        "metrica",
        parse_double(F.try_element_at(F.col("p"), F.lit(2))).alias("valor"),
        "unidad",
        "range_start",
        "range_end",
        "requested_at",
    )


def first_replies(replies: DataFrame) -> DataFrame:
    """The earliest successful reply per (window, metric), even one without points; ties go to the smaller id."""
    ok = replies.where(F.from_json("body", "status string")["status"] == F.lit(SUCCESS))
    chosen = ok.groupBy("range_start", "range_end", "metrica").agg(
        F.min_by("reply_id", F.struct("requested_at", "reply_id")).alias("reply_id")
    )
    return replies.join(chosen.select("reply_id"), on="reply_id", how="left_semi")


def window_points(points: DataFrame) -> DataFrame:
    """Points before the end of their window, with ``window_name``."""
    return points.where(F.col("instante") < F.col("range_end")).withColumn(
        "window_name", window_name("range_start", "range_end")
    )
