"""Every job with DuckDB SQL matches it on the small and the deliberately dirty tables."""

import os

import pytest

from tests.compare import compare
from vatio.plans import backfill, energy, forecasting, history, metrics
from vatio.plans.oracles import oracle_sql

JOBS = {
    "history_backfill_merge": backfill.history_backfill_merge,
    **{n: getattr(history, n) for n in dir(history) if not n.startswith("_")},
    **{n: getattr(forecasting, n) for n in dir(forecasting) if not n.startswith("_")},
    **{n: getattr(metrics, n) for n in dir(metrics) if not n.startswith("_")},
    **{n: getattr(energy, n) for n in dir(energy) if not n.startswith("_")},
}
SQL = oracle_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_dir, folder, name):
    tables = os.path.join(data_dir, folder)
    compare(JOBS[name](spark, tables), tables, SQL[name])
