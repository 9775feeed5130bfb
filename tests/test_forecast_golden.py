"""Forecast, history cleaning and report edge cases."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from vatio.functions.values import period_label, trend_label
from vatio.functions.timefmt import ts_lit
from vatio.operators import forecast as fc
from vatio.operators import history as hist

LINES = "file_path string, line_no int, instante string, contenedor string, metrica string, valor string, unidad string"


def lines(spark, rows):
    return spark.createDataFrame(rows, LINES)


def series(container, values, start="2026-03-02 10:00:00"):
    t0 = dt.datetime.fromisoformat(start)
    return [
        ("/h/metricas_a.csv", i + 1, (t0 + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M:%S"), container,
         "cpu_usage", str(v), "percent")
        for i, v in enumerate(values)
    ]


@pytest.mark.parametrize(
    "as_of, expected",
    [
        ("2026-03-02 10:04:00", {"a": (20, 34, 48), "b": (0, 2, 10), "c": (5, 5, 5)}),
        ("2026-03-02 10:10:00", {"a": (32, 46, 60), "b": (0, 0, 0), "c": (5, 5, 5)}),
    ],
)
def test_forecast_summary_cases(spark, as_of, expected):
    rows = series("a", [10, 12, 14, 16, 18]) + series("b", [20, 18, 16, 14, 12]) + series("c", [5] * 5)
    fit = fc.fit_trend(hist.dedup_cpu(lines(spark, rows)))
    out = fc.summary(fc.project(fit, as_of)).collect()
    got = {r["contenedor"]: (r["cpu_min_predicha"], r["cpu_media_predicha"], r["cpu_max_predicha"]) for r in out}
    assert got == {k: tuple(float(x) for x in v) for k, v in expected.items()}
    slopes = {r["contenedor"]: r["pendiente_pct_min"] for r in fc.project(fit, as_of).collect()}
    assert slopes == {"a": 2.0, "b": -2.0, "c": 0.0}


def test_fit_matches_polyfit(spark):
    rnd = np.random.default_rng(3)
    secs = np.sort(rnd.choice(np.arange(0, 20000), 300, replace=False))
    vals = 40 + 0.01 * secs / 60 + rnd.normal(0, 3, 300)
    t0 = dt.datetime(2026, 3, 2, 2, 0, 0)
    rows = [("/h/x.csv", i, (t0 + dt.timedelta(seconds=int(s))).strftime("%Y-%m-%d %H:%M:%S"), "k", "cpu_usage",
             repr(float(v)), "percent") for i, (s, v) in enumerate(zip(secs, vals))]
    fit = fc.fit_trend(hist.dedup_cpu(lines(spark, rows))).first()
    b, a = np.polyfit((secs - secs[0]) / 60.0, vals, 1)
    assert fit["pendiente"] == pytest.approx(b, rel=1e-10)
    assert fit["intercepto"] == pytest.approx(a, rel=1e-10)
    assert fit["muestras"] == 300


def test_filter_before_dedup_keeps_last_valid(spark):
    # one instant read three times: 1, 2, then NaN; the NaN line is dropped first, so 2 wins
    rows = [
        ("/h/a.csv", 1, "2026-03-02 10:00:00", "k", "cpu_usage", "1", "percent"),
        ("/h/a.csv", 2, "2026-03-02 10:00:00", "k", "cpu_usage", "2", "percent"),
        ("/h/b.csv", 1, "2026-03-02 10:00:00", "k", "cpu_usage", "NaN", "percent"),
        ("/h/b.csv", 2, "2026-03-02 10:00:01", "k", "cpu_usage", "+Inf", "percent"),
        ("/h/b.csv", 3, "not a time", "k", "cpu_usage", "3", "percent"),
        ("/h/c.csv.tmp", 1, "2026-03-02 10:00:00", "k", "cpu_usage", "9", "percent"),
    ]
    out = hist.dedup_cpu(lines(spark, rows)).collect()
    assert [(r["contenedor"], r["valor"]) for r in out] == [("k", 2.0)]


def test_too_few_samples_after_dedup_are_skipped(spark):
    rows = series("k", [1, 2, 3, 4]) + [("/h/metricas_b.csv", 1, "2026-03-02 10:00:00", "k", "cpu_usage", "7", "percent")]
    fit = fc.fit_trend(hist.dedup_cpu(lines(spark, rows)))
    assert fc.project(fit, "2026-03-02 10:10:00").count() == 0
    assert [tuple(r) for r in fc.skipped(fit).collect()] == [("k", 4)]


def test_period_and_trend_labels(spark):
    df = spark.createDataFrame(
        [("2026-05-23 23:59:59", 0.01), ("2026-05-24 00:00:00", -0.01), (None, 0.01000001)], "t string, m double"
    )
    out = df.select(
        period_label(F.col("t").cast("timestamp"), ts_lit("2026-05-24 00:00:00")).alias("p"),
        trend_label("m").alias("l"),
    ).collect()
    assert [r["p"] for r in out] == ["antes", "despues", "despues"]
    assert [r["l"] for r in out] == ["tendencia_estable", "tendencia_estable", "tendencia_ascendente"]


def test_latest_run_is_global(spark):
    schema = "generado_en timestamp, instante_prediccion timestamp, contenedor string, metrica string, " \
             "valor_predicho double, unidad string, modelo string, pendiente_pct_min double"
    old = dt.datetime(2026, 3, 2, 8, 0)
    new = dt.datetime(2026, 3, 2, 8, 10)
    rows = [(old, old, "a", "cpu_usage", 1.0, "percent", "m", 0.1), (new, new, "b", "cpu_usage", 2.0, "percent", "m", 0.1),
            (new, new, "b", "cpu_usage", 2.0, "percent", "m", 0.1)]
    latest = fc.latest_run(spark.createDataFrame(rows, schema))
    assert sorted(r["contenedor"] for r in latest.collect()) == ["b", "b"]


def test_history_gaps_ignore_repeats_across_files(spark):
    rows = [
        ("/h/metricas_a.csv", 1, "2026-03-02 08:00:00", "k", "cpu_usage", "1", "percent"),
        ("/h/metricas_a.csv", 2, "2026-03-02 08:00:30", "k", "cpu_usage", "1", "percent"),
        ("/h/metricas_b.csv", 1, "2026-03-02 08:00:30", "k", "cpu_usage", "2", "percent"),
        ("/h/metricas_b.csv", 2, "2026-03-02 08:02:31", "k", "cpu_usage", "2", "percent"),
        ("/h/metricas_b.csv", 3, "2026-03-02 08:03:31", "k", "cpu_usage", "2", "percent"),
        ("/h/metricas_b.csv", 4, "2026-03-02 08:09:00", "k", "memory_usage", "2", "MiB"),
        ("/h/metricas_c.csv.tmp", 1, "2026-03-02 08:01:00", "k", "cpu_usage", "2", "percent"),
    ]
    out = [(r["metrica"], r["desde"].strftime("%H:%M:%S"), r["hasta"].strftime("%H:%M:%S"), r["segundos"])
           for r in hist.gaps(lines(spark, rows)).collect()]
    assert out == [("cpu_usage", "08:00:30", "08:02:31", 121)]
