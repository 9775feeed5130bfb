"""DuckDB SQL stating what each job returns, for cross-checking the Spark plans.

Each ``sql/<job>.sql`` reads the stored tables registered as views under
their own names.  They are brute-force formulations (range joins instead of
as-of lookups, window functions instead of aggregates) so that agreement is a
real check of the distributed plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
