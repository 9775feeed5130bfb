"""Value parsing and labelling expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vatio.functions.names import (
    PERIOD_AFTER,
    PERIOD_BEFORE,
    SERVICE_LABEL,
    TREND_DOWN,
    TREND_FLAT,
    TREND_UP,
    UNKNOWN_CONTAINER,
)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_double(col: Column | str) -> Column:
    """Text to double: NaN and (+/-)Inf are accepted, anything else unparsable is NULL."""
    return _c(col).try_cast("double")


def is_finite(col: Column | str) -> Column:
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_infinite(col: Column | str) -> Column:
    c = _c(col)
    return c.isNotNull() & (F.abs(c) == F.lit(float("inf")))


def period_label(ts: Column | str, pivot: Column) -> Column:
    """``antes`` strictly before the pivot; ``despues`` at or after it, and for NULL times."""
    return F.when(_c(ts) < pivot, F.lit(PERIOD_BEFORE)).otherwise(F.lit(PERIOD_AFTER))


def trend_label(slope: Column | str, threshold: float = 0.01) -> Column:
    """Ascending above +threshold, descending below -threshold, else stable (NULL included)."""
    s = _c(slope)
    return (
        F.when(s > F.lit(threshold), F.lit(TREND_UP))
        .when(s < F.lit(-threshold), F.lit(TREND_DOWN))
        .otherwise(F.lit(TREND_FLAT))
    )


def service(labels: Column | str, default: str | None = UNKNOWN_CONTAINER) -> Column:
    """Service label value of a series, or ``default`` when absent."""
    value = F.try_element_at(_c(labels), F.lit(SERVICE_LABEL))
    return value if default is None else F.coalesce(value, F.lit(default))


def whole_match(col: Column | str, pattern: str) -> Column:
    """True when the regular expression matches the whole string (case-sensitive)."""
    return _c(col).rlike("^(?:" + pattern + r")\z")


def series_key(name: Column | str, labels: Column | str) -> Column:
    """``name{k=v,...}`` with labels sorted by key: one string per series."""
    pairs = F.transform(
        F.array_sort(F.map_entries(_c(labels))),
        lambda e: F.concat(e["key"], F.lit("="), F.coalesce(e["value"], F.lit(""))),
    )
    return F.concat(_c(name), F.lit("{"), F.array_join(pairs, ","), F.lit("}"))
