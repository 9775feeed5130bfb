"""Plan checks: table jobs stay JVM-side, avoid pair-wise joins, and do not depend on partition counts."""

import os

import pytest

from tests.compare import close, norm
from vatio.plans import energy, forecasting, history, lateness, metrics

JOBS = [
    history.memory_mean, history.before_after, history.history_dedup, history.history_upsert,
    history.history_overlaps, history.container_resource_report, history.table_counts,
    forecasting.forecast_cpu, forecasting.forecast_run_report, forecasting.forecast_trend, forecasting.forecast_accuracy,
    metrics.gauge_align, metrics.counter_rate, metrics.counter_resets, metrics.history_build, metrics.network_rate,
    metrics.window_pending, metrics.range_response_flatten,
    energy.energy_hourly, energy.energy_line_validation, energy.energy_csv_load, energy.energy_assign_ids,
]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "NestedLoopJoin", "CartesianProduct")


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_pairwise_join(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_sample_time_range_reaches_the_scan(spark, data_dir):
    df = metrics.cpu_usage(spark, os.path.join(data_dir, "sf0.001"))
    mode = spark.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    text = df._jdf.queryExecution().explainString(mode)
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("GreaterThan(ts," in p and "LessThan(ts," in p for p in pushed)


@pytest.mark.parametrize("job", [metrics.cpu_usage, metrics.memory_usage], ids=lambda j: j.__name__)
def test_raw_samples_are_shuffled_once(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(sid1") == 1 and plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "job", [metrics.cpu_usage, metrics.memory_usage, history.history_dedup, forecasting.forecast_fit, energy.energy_assign_ids],
    ids=lambda j: j.__name__,
)
def test_result_does_not_depend_on_partitions(spark, data_dir, job):
    tables = os.path.join(data_dir, "sf0.001")
    out = []
    for parts, aqe in (("1", "false"), ("13", "true")):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", aqe)
        rows = [tuple(norm(v) for v in r) for r in job(spark, tables).collect()]
        out.append(sorted(rows, key=lambda t: tuple((x is None, str(x)) for x in t)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(out[0]) == len(out[1])
    for a, b in zip(*out):
        assert all(close(x, y, rel=1e-9, abs_=1e-9) for x, y in zip(a, b))


@pytest.mark.parametrize("job", [metrics.counter_resets, metrics.service_usage, lateness.late_sample_impact], ids=lambda j: j.__name__)
def test_no_hash_table_holds_every_sample(spark, data_dir, job):
    plan = job(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate(keys=" in line and "ts_us#" in line.split("functions=")[0]]
