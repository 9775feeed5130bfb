"""Time parsing, formatting and window arithmetic as Spark expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatio.functions.names import HISTORY_FILE_PREFIX, STAMP_FORMAT, TEXT_TIME_FORMAT

MICROS = 1_000_000


def parse_text_time(col: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a timestamp; NULL when it does not parse."""
    return F.try_to_timestamp(F.col(col) if isinstance(col, str) else col, F.lit(TEXT_TIME_FORMAT))


def stamp(col: Column | str) -> Column:
    """Compact UTC stamp used in file names, e.g. ``20260302T080000Z``."""
    return F.date_format(col, STAMP_FORMAT)


def window_name(start: Column | str, end: Column | str, prefix: str = HISTORY_FILE_PREFIX) -> Column:
    """``metricas_<start>_<end>`` for a window."""
    return F.concat(F.lit(prefix), stamp(start), F.lit("_"), stamp(end))


def floor_time(col: Column | str, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS
    us = F.unix_micros(F.col(col) if isinstance(col, str) else col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step)))


def base_name(path: Column | str) -> Column:
    """Last component of a path."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"([^/]*)$", 1)


def folder_name(path: Column | str) -> Column:
    """A path before its last ``/``; empty when it has none."""
    return F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"(?s)^(.*)/[^/]*$", 1)


def name_bounds(path: Column | str, prefix: str = HISTORY_FILE_PREFIX, suffix: str = ".csv"):
    """(start, end) timestamps stated by a ``<prefix><start>_<end><suffix>`` file name.

    Both are NULL when the last path component has another form.
    """
    pattern = (
        "^" + prefix.replace(".", r"\.") + r"(\d{8}T\d{6}Z)_(\d{8}T\d{6}Z)" + suffix.replace(".", r"\.") + "$"
    )
    name = base_name(path)
    fmt = F.lit(STAMP_FORMAT)
    start = F.try_to_timestamp(F.nullif(F.regexp_extract(name, pattern, 1), F.lit("")), fmt)
    end = F.try_to_timestamp(F.nullif(F.regexp_extract(name, pattern, 2), F.lit("")), fmt)
    return start, end


def to_utc(value: str | dt.datetime) -> dt.datetime:
    """Parse an ISO time (``Z``, an offset, or no zone meaning UTC) to an aware UTC datetime."""
    if isinstance(value, dt.datetime):
        parsed = value
    else:
        text = value.strip()
        if text.endswith("Z") or text.endswith("z"):
            text = text[:-1] + "+00:00"
        parsed = dt.datetime.fromisoformat(text)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=dt.timezone.utc)
    return parsed.astimezone(dt.timezone.utc)


def ts_lit(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal from ISO text or a datetime."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def epoch_micros(value: str | dt.datetime) -> int:
    t = to_utc(value)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * MICROS + delta.microseconds


def stamp_text(value: str | dt.datetime) -> str:
    """Python-side compact stamp, for naming files from a known time."""
    return to_utc(value).strftime("%Y%m%dT%H%M%SZ")
