"""Labelled time series: selection, alignment to a grid, counter rates.

A series is a metric name plus its whole label map.  Samples arrive as rows
``(name, labels, ts, value, received_at)``.  The grid of an evaluation is
``g = start + i * step`` for ``g < end``; a tick without a result has no row.

Alignment and rates are as-of lookups, which Spark has no join for.  Instead
of comparing all pairs within a series, every sample is expanded only over the
ticks it is responsible for, found from its neighbours with ``lag``/``lead``:

* gauge: a sample at ``t`` owns the ticks in ``[t, min(next_t, t + lookback))``;
* counter: a sample is the *last* sample of the ticks in
  ``[t, min(next_t, t + R))`` and the *first* sample of the ticks in
  ``[max(t, prev_t + R), t + R)``.

So each tick of each series is produced about once per role, whatever the
range, and the reset-corrected increase over a range is the difference of a
running, reset-corrected total between its first and last sample.  Windows are
partitioned by series (bounded by the time span, since a series is one scrape
target), after a time filter that Spark pushes into the scan.

Inside the shuffles a series is identified by two independent 64-bit hashes
of its ``name{labels}`` text (``SERIES_ID``) rather than the text itself,
which is long; :func:`series_names` maps the ids back to the text for the
jobs that report it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.names import MIB, SERVICE_LABEL, UNKNOWN_CONTAINER
from vatio.functions.timefmt import MICROS, epoch_micros
from vatio.functions.values import series_key, whole_match

TimeLike = str | dt.datetime
SERIES_ID = ["sid1", "sid2"]


def select_series(
    samples: DataFrame,
    names: str | list[str],
    pattern: str = ".+",
    label: str = SERVICE_LABEL,
) -> DataFrame:
    """Samples of the given metric name(s) whose ``label`` matches ``pattern`` as a whole.

    A missing label counts as the empty string; the match is case-sensitive.
    """
    names = [names] if isinstance(names, str) else list(names)
    value = F.coalesce(F.try_element_at(F.col("labels"), F.lit(label)), F.lit(""))
    return samples.where(F.col("name").isin(names) & whole_match(value, pattern))


def clip(samples: DataFrame, start: TimeLike | None, end: TimeLike | None, ts: str = "ts") -> DataFrame:
    """Samples with ``start <= ts < end``; both bounds are required and ``end > start``.

    The bounds are timestamp literals, so the filter reaches the Parquet scan.
    """
    if start is None or end is None:
        raise ValueError("both start and end are required")
    lo, hi = epoch_micros(start), epoch_micros(end)
    if hi <= lo:
        raise ValueError("end must be after start")
    return samples.where((F.col(ts) >= _ts(lo)) & (F.col(ts) < _ts(hi)))


def near(samples: DataFrame, start: TimeLike, end: TimeLike, before_s: int, ts: str = "ts") -> DataFrame:
    """Samples that can matter for ticks in ``[start, end)`` with a look-back of ``before_s``.

    Apply before :func:`distinct_samples` so the time range prunes the scan.
    """
    lo, hi = epoch_micros(start) - before_s * MICROS, epoch_micros(end)
    return samples.where((F.col(ts) > _ts(lo)) & (F.col(ts) < _ts(hi)))


def _ts(us: int) -> Column:
    import datetime as _dt

    return F.lit(_dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=us))


def distinct_samples(
    samples: DataFrame, drop_nan: bool = False, label: str = SERVICE_LABEL, scope: str | None = None
) -> DataFrame:
    """One sample per series and time.

    Output: ``sid1, sid2, name, service, ts_us, value``.  ``service`` is the
    label value, NULL when absent.  When copies differ, the latest
    ``received_at`` wins, then the larger value.  Samples are shuffled once,
    by series: the removal of copies and every later step over a series use
    that partitioning.

    ``scope`` names an optional column (a window start in microseconds) that
    splits the evaluation: a series is then evaluated separately per scope,
    and only over the ticks of that scope (see :func:`align_gauge`).
    """
    keep = [scope] if scope else []
    rows = samples
    if drop_nan:
        rows = rows.where(~F.isnan(F.col("value")))
    key = series_key(F.col("name"), F.col("labels"))
    rows = rows.select(
        F.xxhash64(key).alias("sid1"),
        F.xxhash64(F.lit("series"), key).alias("sid2"),
        F.col("name"),
        F.try_element_at(F.col("labels"), F.lit(label)).alias("service"),
        F.unix_micros(F.col("ts")).alias("ts_us"),
        F.col("value"),
        F.col("received_at"),
        *keep,
    )
    # sorted rows can spill and serve the windows over a series too; hash tables would hold every sample several times
    copies = Window.partitionBy(*SERIES_ID, *keep, "ts_us", "name", "service").orderBy(F.desc("received_at"), F.desc("value"))
    ranked = rows.repartition(*SERIES_ID).withColumn("copy", F.row_number().over(copies)).where("copy = 1")
    value = F.when(F.col("received_at").isNotNull(), F.col("value")).alias("value")
    return ranked.select(*SERIES_ID, "name", "service", "ts_us", *keep, value)


def series_names(samples: DataFrame) -> DataFrame:
    """``sid1, sid2, series``: the text of each series id, one row per series.

    A hash-based distinct, partially aggregated on the map side, so only one
    row per series and task is shuffled.
    """
    key = series_key(F.col("name"), F.col("labels"))
    return samples.select(
        F.xxhash64(key).alias("sid1"), F.xxhash64(F.lit("series"), key).alias("sid2"), key.alias("series")
    ).distinct()


def with_series_names(result: DataFrame, samples: DataFrame) -> DataFrame:
    """Attach the series text to a result keyed by series id."""
    return result.join(series_names(samples), on=SERIES_ID, how="inner")


def _ceil_div(num: Column, den: int) -> Column:
    # num >= 0 here, so integer ceil is exact
    return F.floor((num + F.lit(den - 1)) / F.lit(den)).cast("long")


def _ticks(lo: Column, hi: Column, start_us: int, step_us: int) -> Column:
    first = _ceil_div(lo - F.lit(start_us), step_us)
    last = _ceil_div(hi - F.lit(start_us), step_us) - F.lit(1)
    return F.when((hi > lo) & (last >= first), F.sequence(first, last)).otherwise(
        F.array().cast("array<bigint>")
    )


def align_gauge(
    samples: DataFrame,
    start: TimeLike,
    end: TimeLike,
    step_s: int = 1,
    lookback_s: int = 300,
    scope: str | None = None,
    scope_s: int = 300,
) -> DataFrame:
    """Each tick takes the series' latest sample with ``g - lookback < ts <= g``.

    Input: the output of :func:`distinct_samples`.  Output: ``series, name,
    service, instante, valor``, one row per series and tick with a sample.
    """
    start_us, end_us = epoch_micros(start), epoch_micros(end)
    step_us, look_us = step_s * MICROS, lookback_s * MICROS
    keep = [scope] if scope else []
    near = samples.where((F.col("ts_us") > F.lit(start_us - look_us)) & (F.col("ts_us") < F.lit(end_us)))
    w = Window.partitionBy(*SERIES_ID, *keep).orderBy("ts_us")
    owned = near.withColumn("next_us", F.lead("ts_us").over(w))
    scope_lo, scope_hi = _scope_bounds(scope, scope_s, start_us, end_us)
    lo = F.greatest(F.col("ts_us"), scope_lo)
    hi = F.least(
        F.coalesce(F.col("next_us"), F.lit(end_us)),
        F.col("ts_us") + F.lit(look_us),
        scope_hi,
    )
    return owned.select(
        *SERIES_ID,
        "name",
        "service",
        *keep,
        F.explode(_ticks(lo, hi, start_us, step_us)).alias("i"),
        F.col("value").alias("valor"),
    ).select(
        *SERIES_ID,
        "name",
        "service",
        *keep,
        F.timestamp_micros(F.lit(start_us) + F.col("i") * F.lit(step_us)).alias("instante"),
        "valor",
    )


def _scope_bounds(scope: str | None, scope_s: int, start_us: int, end_us: int) -> tuple[Column, Column]:
    """Tick bounds of a row: the whole grid, or its scope's window within it."""
    if not scope:
        return F.lit(start_us), F.lit(end_us)
    lo = F.greatest(F.col(scope), F.lit(start_us))
    hi = F.least(F.col(scope) + F.lit(scope_s * MICROS), F.lit(end_us))
    return lo, hi


def counter_rate(
    samples: DataFrame,
    start: TimeLike,
    end: TimeLike,
    step_s: int = 1,
    range_s: int = 60,
    scope: str | None = None,
    scope_s: int = 300,
) -> DataFrame:
    """Per-second increase of each counter series at each tick, over ``(g - R, g]``.

    Input: the output of :func:`distinct_samples` with NaN dropped.  With the
    ``n`` samples of the range (none when ``n < 2``): the increase is
    ``last - first`` plus the earlier value at each drop; it is extrapolated
    to the range edges unless an edge is more than 1.1 average gaps away (then
    by half a gap), and never below a zero counter value.

    Output: ``sid1, sid2, name, service, instante, rate``.
    """
    start_us, end_us = epoch_micros(start), epoch_micros(end)
    step_us, range_us = step_s * MICROS, range_s * MICROS
    keep = [scope] if scope else []
    scope_lo, scope_hi = _scope_bounds(scope, scope_s, start_us, end_us)
    near = samples.where((F.col("ts_us") > F.lit(start_us - range_us)) & (F.col("ts_us") < F.lit(end_us)))
    w = Window.partitionBy(*SERIES_ID, *keep).orderBy("ts_us")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_v = F.lag("value").over(w)
    ranked = near.select(
        *SERIES_ID,
        "name",
        "service",
        *keep,
        "ts_us",
        "value",
        F.lag("ts_us").over(w).alias("prev_us"),
        F.lead("ts_us").over(w).alias("next_us"),
        F.row_number().over(w).alias("idx"),
        F.when(F.col("value") < prev_v, prev_v).otherwise(F.lit(0.0)).alias("drop"),
    ).withColumn("total", F.col("value") + F.sum("drop").over(running))

    t = F.col("ts_us")
    last_hi = F.least(F.coalesce(F.col("next_us"), F.lit(end_us)), t + F.lit(range_us), scope_hi)
    last_ticks = _ticks(F.greatest(t, scope_lo), last_hi, start_us, step_us)
    first_lo = F.greatest(t, F.coalesce(F.col("prev_us") + F.lit(range_us), t), scope_lo)
    first_hi = F.least(t + F.lit(range_us), scope_hi)
    first_ticks = _ticks(first_lo, first_hi, start_us, step_us)
    roles = F.concat(
        F.transform(last_ticks, lambda i: F.struct(i.alias("i"), F.lit(True).alias("is_last"))),
        F.transform(first_ticks, lambda i: F.struct(i.alias("i"), F.lit(False).alias("is_last"))),
    )
    exploded = ranked.select(
        *SERIES_ID, "name", "service", *keep, F.explode(roles).alias("role"), "ts_us", "value", "total", "idx"
    ).select(*SERIES_ID, "name", "service", *keep, "role.i", "role.is_last", "ts_us", "value", "total", "idx")

    def pick(c: str, last: bool) -> Column:
        cond = F.col("is_last") if last else ~F.col("is_last")
        return F.max(F.when(cond, F.col(c))).alias(("l_" if last else "f_") + c)

    ends = (
        exploded.groupBy(*SERIES_ID, "name", "service", *keep, "i")
        .agg(*[pick(c, last) for c in ("ts_us", "value", "total", "idx") for last in (True, False)])
    )
    g = F.lit(start_us) + F.col("i") * F.lit(step_us)
    n = F.col("l_idx") - F.col("f_idx") + F.lit(1)
    span = (F.col("l_ts_us") - F.col("f_ts_us")) / F.lit(float(MICROS))
    gap = span / (n - F.lit(1))
    head0 = (F.col("f_ts_us") - (g - F.lit(range_us))) / F.lit(float(MICROS))
    tail0 = (g - F.col("l_ts_us")) / F.lit(float(MICROS))
    head1 = F.when(head0 >= F.lit(1.1) * gap, gap / F.lit(2.0)).otherwise(head0)
    tail = F.when(tail0 >= F.lit(1.1) * gap, gap / F.lit(2.0)).otherwise(tail0)
    increase = F.col("l_total") - F.col("f_total")
    head = F.when(
        (increase > F.lit(0.0)) & (F.col("f_value") >= F.lit(0.0)),
        F.least(head1, span * F.col("f_value") / increase),
    ).otherwise(head1)
    rate = increase * (span + head + tail) / span / F.lit(float(range_s))
    return (
        ends.where(F.col("l_idx").isNotNull() & F.col("f_idx").isNotNull() & (n >= F.lit(2)))
        .select(
            *SERIES_ID,
            "name",
            "service",
            *keep,
            F.timestamp_micros(g).alias("instante"),
            rate.alias("rate"),
        )
    )


def sum_by_service(
    values: DataFrame,
    value_col: str,
    scale: float = 1.0,
    extra_keys: list[str] | None = None,
    unknown: str = UNKNOWN_CONTAINER,
) -> DataFrame:
    """Sum the values of all series sharing a service label value, per tick.

    Output: ``instante, contenedor, [extra_keys], valor``.  Series without the
    label form the ``unknown`` container.  NaN makes a sum NaN.
    """
    keys = ["instante", "contenedor"] + list(extra_keys or [])
    return (
        values.withColumn("contenedor", F.coalesce(F.col("service"), F.lit(unknown)))
        .groupBy(*keys)
        .agg((F.sum(F.col(value_col)) * F.lit(scale)).alias("valor"))
    )


def counter_resets(samples: DataFrame) -> DataFrame:
    """Per counter series: samples, resets (a sample below its predecessor), first and last time.

    Input: the output of :func:`distinct_samples` with NaN dropped.
    """
    w = Window.partitionBy(*SERIES_ID).orderBy("ts_us")
    return (
        samples.withColumn("prev", F.lag("value").over(w))
        .groupBy(*SERIES_ID)
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.count(F.when(F.col("value") < F.col("prev"), F.lit(1))).alias("resets"),
            F.timestamp_micros(F.min("ts_us")).alias("first_ts"),
            F.timestamp_micros(F.max("ts_us")).alias("last_ts"),
        )
    )


def lost_counts(samples: DataFrame) -> DataFrame:
    """Each reset of a counter series: when the lower sample was taken, and the value before it.

    Input: the output of :func:`distinct_samples` with NaN dropped.
    """
    before = F.lag("value").over(Window.partitionBy(*SERIES_ID).orderBy("ts_us"))
    return (
        samples.withColumn("valor_perdido", before)
        .where(F.col("value") < F.col("valor_perdido"))
        .select(
            *SERIES_ID,
            F.coalesce("service", F.lit(UNKNOWN_CONTAINER)).alias("contenedor"),
            F.timestamp_micros("ts_us").alias("instante"),
            "valor_perdido",
        )
    )


__all__ = [
    "select_series",
    "clip",
    "distinct_samples",
    "series_names",
    "with_series_names",
    "align_gauge",
    "counter_rate",
    "sum_by_service",
    "counter_resets",
    "lost_counts",
    "MIB",
]
