"""Energy jobs: reports, archive loading, surrogate ids, sampling and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.operators import energy as en
from vatio.operators import profiles
from vatio.sources.tables import load

AS_OF = "2026-03-02 08:00:00"


def _energy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "energy_readings")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "energy_lines")


def energy_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total recorded generation as an exact decimal."""
    return en.total_generation(_energy(spark, tables_dir))


def energy_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean consumption and generation per stored hour of day."""
    return en.hourly_profile(_energy(spark, tables_dir))


def energy_date_range(
    spark: SparkSession, tables_dir: str, lo: str = "2024-01-01 00:00:00", hi: str = "2024-12-31 23:59:59"
) -> DataFrame:
    """Readings in a closed date range, ordered by time."""
    return en.between_dates(_energy(spark, tables_dir), lo, hi)


def energy_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Ten readings in snapshot column order."""
    return en.preview(_energy(spark, tables_dir).select(*en.SNAPSHOT_COLUMNS), n)


def energy_complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with both consumption and generation, without their id."""
    return en.complete_rows(_energy(spark, tables_dir))


def energy_seed_sample(spark: SparkSession, tables_dir: str, k: int = 200, seed: int = 42) -> DataFrame:
    """Up to 200 complete readings drawn uniformly without replacement."""
    return en.seed_sample(_energy(spark, tables_dir), k, seed).select(*en.DATA_COLUMNS)


def energy_augment(
    spark: SparkSession, tables_dir: str, n: int = 1_000_000, k: int = 200, seed: int = 42, as_of: str = AS_OF
) -> DataFrame:
    """``n`` stand-in readings resampled from 200 seeds with date shifts and jitter."""
    seeds = en.seed_sample(_energy(spark, tables_dir), k, seed)
    return en.augment(seeds, n, seed, as_of).select(*en.DATA_COLUMNS)


def energy_assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive ids from 1 for the data lines of the energy members, in load order."""
    data = en.split_fields(en.energy_members(_lines(spark, tables_dir))).where(~F.col("blank"))
    keys = ["archive", "member", "line_no"]
    return en.dense_rank_ids(data.select(*keys), keys, start=1).select("id", *keys)


def energy_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every energy member read as headed CSV with the five-column schema; bad fields NULL."""
    return en.csv_rows(_lines(spark, tables_dir))


def energy_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good and bad data lines per archive and reason."""
    return en.validation_report(en.line_verdicts(_lines(spark, tables_dir)))


def energy_extend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The energy table plus the good archive lines, with ids continuing its sequence."""
    energy = _energy(spark, tables_dir)
    additions = en.new_readings(en.line_verdicts(_lines(spark, tables_dir)), energy)
    return en.extend(energy, additions)


def energy_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad data lines of each archive's loaded member, with the reason they were refused."""
    verdicts = en.line_verdicts(_lines(spark, tables_dir))
    return verdicts.where(F.col("motivo") != F.lit(en.REASON_OK)).select("archive", "member", "line_no", "line", "motivo")


def _repaired(spark: SparkSession, tables_dir: str) -> DataFrame:
    energy = _energy(spark, tables_dir)
    return en.repair(energy, en.repeated_readings(energy))


def energy_hourly_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumption and generation per plant sheet for every hour, missing ones estimated from other days."""
    return profiles.fill_hours(_repaired(spark, tables_dir))


def energy_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far from what their plant sheet usually consumes or generates at that hour of day."""
    return profiles.outliers(_repaired(spark, tables_dir))
