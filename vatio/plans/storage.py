"""Jobs that write: history window files, forecast run files, snapshots, catalog, JDBC, loads.

File jobs return what they wrote, read back from storage, so a caller sees
exactly what later readers will see.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.functions.names import DEFAULT_CONTAINERS, DEFAULT_MODEL, FORECAST_FILE_PREFIX, HISTORY_FILE_PREFIX, TEXT_TIME_FORMAT
from vatio.functions.timefmt import MICROS, epoch_micros, floor_time, stamp, stamp_text, to_utc, window_name
from vatio.operators import energy as en
from vatio.operators import forecast as fc
from vatio.operators import history as hist
from vatio.operators import windows as win
from vatio.operators.history import HISTORY_COLUMNS
from vatio.operators.moments import slot_start
from vatio.plans.metrics import build_history
from vatio.session import reliable_checkpoint, work_dir
from vatio.sources import catalog, jdbc, slices
from vatio.sources import replies as rp
from vatio.sources.files import TEXT_OPTIONS, exists, list_names, write_named_files
from vatio.sources.history_files import TYPED_SCHEMA
from vatio.sources.tables import load

FORECAST_SCHEMA = (
    "generado_en timestamp, instante_prediccion timestamp, contenedor string, metrica string, "
    "valor_predicho double, unidad string, modelo string, pendiente_pct_min double"
)
ENERGY_SNAPSHOT_SCHEMA = (
    "consumo decimal(10,3), fecha timestamp, generacion decimal(10,3), hora_dia int, id bigint, idexcel int"
)
ENERGY_JDBC_TYPES = (
    "id BIGINT, fecha TIMESTAMP, consumo DECIMAL(10,3), generacion DECIMAL(10,3), hora_dia INTEGER, idexcel INTEGER"
)
HISTORY_ORDER = ["instante", "metrica", "contenedor"]
UNQUOTED = {"quote": ""}  # for reading; a writer would put another character around some fields


# ---- history windows ------------------------------------------------------------


def read_history_files(spark: SparkSession, folder: str, names: list[str]) -> DataFrame:
    """Typed rows of the named history files, with ``window_name`` (file name without ``.csv``)."""
    if not names:
        return spark.createDataFrame([], "window_name string, " + TYPED_SCHEMA)
    paths = [f"{folder.rstrip('/')}/{n}" for n in names]
    df = spark.read.schema(TYPED_SCHEMA).options(**_text_read_options()).csv(paths)
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.csv$", "")
    return df.select(name.alias("window_name"), *HISTORY_COLUMNS)


def _text_read_options() -> dict[str, str]:
    return dict(TEXT_OPTIONS)


def write_history_windows(rows: DataFrame, folder: str, window_s: int = win.WINDOW_S) -> list[str]:
    """Write history rows as one write-once ``metricas_<start>_<end>.csv`` per aligned window.

    Rows are sorted by time, metric and container within each file; a
    window whose file already exists is left untouched.
    """
    start = floor_time("instante", window_s)
    end = F.timestamp_micros(F.unix_micros(start) + F.lit(window_s * MICROS))
    named = rows.withColumn("file_name", F.concat(window_name(start, end), F.lit(".csv")))
    return write_named_files(named, "file_name", folder, HISTORY_COLUMNS, HISTORY_ORDER, replace=False)


def export_windows(
    samples: DataFrame,
    window_starts: list[dt.datetime],
    folder: str,
    stored_names: DataFrame | None = None,
    pattern: str = ".+",
    step_s: int = 1,
    window_s: int = win.WINDOW_S,
) -> DataFrame:
    """Export the history rows of the given aligned windows, skipping stored ones.

    All windows are evaluated in one plan over their combined span (a tick's
    value only depends on its own look-back), then tagged with their window.
    ``stored_names`` (column ``file_name``) lists files already stored
    elsewhere; files already in ``folder`` are never rewritten either.
    Returns the rows written by this call, read back, with ``window_name``.
    """
    spark = samples.sparkSession
    starts = sorted(to_utc(s) for s in window_starts)
    if stored_names is not None and starts:
        # resolve stored windows on the short list of requested names, so the
        # large side is never joined (a window's rows all share one key)
        names = {stamp_name(s, window_s): s for s in starts}
        taken = {
            r[0]
            for r in stored_names.where(F.col("file_name").isin(list(names))).select("file_name").distinct().collect()
        }
        starts = [s for n, s in sorted(names.items()) if n not in taken]
    if not starts:
        return read_history_files(spark, folder, [])
    lo, hi = starts[0], starts[-1] + dt.timedelta(seconds=window_s)
    wanted = [epoch_micros(s) for s in starts]
    reach = range(-(-win.LOOK_BACK_S // window_s) + 1)
    needed = sorted({us - k * window_s * MICROS for us in wanted for k in reach})
    if len(needed) < (wanted[-1] - needed[0]) // (window_s * MICROS) + 1:
        # there are windows in between that nobody asked for
        samples = samples.where(slot_start(F.unix_micros("ts"), window_s).isin(needed))
    rows = build_history(samples, lo, hi, step_s, pattern)
    start_us = F.unix_micros(floor_time("instante", window_s))
    rows = rows.where(start_us.isin(wanted))
    written = write_history_windows(rows, folder, window_s)
    return read_history_files(spark, folder, written)


def export_report(
    samples: DataFrame,
    window_starts: list[dt.datetime],
    folder: str,
    stored_names: DataFrame,
    pattern: str | None = None,
    step_s: int = 1,
    window_s: int = win.WINDOW_S,
) -> DataFrame:
    """Export the given windows as :func:`export_windows` does and say what became of each.

    ``resultado`` is ``exportada`` with the rows written, ``ya_exportada`` for
    a window stored before, or ``sin_muestras``.  Without a ``pattern`` the
    default containers are exported.
    """
    spark = samples.sparkSession
    pattern = pattern or "|".join(DEFAULT_CONTAINERS)
    names = {stamp_name(s, window_s): to_utc(s) for s in window_starts}
    stored = {r[0] for r in stored_names.where(F.col("file_name").isin(list(names))).distinct().collect()}
    stored |= names.keys() & set(list_names(spark, folder, ".csv"))
    pending = [s for n, s in names.items() if n not in stored]
    written = export_windows(samples, pending, folder, None, pattern, step_s, window_s).groupBy("window_name").agg(F.count("*").alias("filas"))
    windows = [(s, s + dt.timedelta(seconds=window_s), n.removesuffix(".csv"), n in stored) for n, s in names.items()]
    known = spark.createDataFrame(windows, "window_start timestamp, window_end timestamp, window_name string, stored boolean")
    result = F.when(F.col("stored"), "ya_exportada").when(F.col("filas").isNotNull(), "exportada").otherwise("sin_muestras")
    return known.join(written, "window_name", "left").select(
        "window_start", "window_end", result.alias("resultado"), F.coalesce("filas", F.lit(0).cast("long")).alias("filas")
    )


def stamp_name(start: dt.datetime, window_s: int = win.WINDOW_S) -> str:
    """File name of the window starting at ``start``."""
    end = to_utc(start) + dt.timedelta(seconds=window_s)
    return f"{HISTORY_FILE_PREFIX}{stamp_text(start)}_{stamp_text(end)}.csv"


def last_window_export(
    samples: DataFrame,
    as_of: str | dt.datetime,
    folder: str,
    stored_names: DataFrame | None = None,
    pattern: str = ".+",
    step_s: int = 1,
    window_s: int = win.WINDOW_S,
) -> DataFrame:
    """One-shot export of the last window completed at ``as_of``, written once."""
    start, _ = win.window_start_end(as_of, window_s)
    return export_windows(samples, [start], folder, stored_names, pattern, step_s, window_s)


def backfill(
    samples: DataFrame,
    start: str | dt.datetime | None,
    end: str | dt.datetime | None,
    folder: str,
    stored_names: DataFrame | None = None,
    pattern: str = ".+",
    step_s: int = 1,
    window_s: int = win.WINDOW_S,
) -> DataFrame:
    """Export an explicit range widened to the whole aligned windows it touches."""
    if start is None or end is None:
        raise ValueError("both start and end are required")
    if to_utc(end) <= to_utc(start):
        raise ValueError("end must be after start")
    starts = win.windows_between(start, end, window_s)
    return export_windows(samples, starts, folder, stored_names, pattern, step_s, window_s)


def export_replies(replies: DataFrame, folder: str) -> DataFrame:
    """Rebuild window files from saved replies: the earliest successful reply per window and metric."""
    points = rp.window_points(rp.flatten(rp.first_replies(replies)))
    named = points.withColumn("file_name", F.concat(F.col("window_name"), F.lit(".csv")))
    written = write_named_files(named, "file_name", folder, HISTORY_COLUMNS, HISTORY_ORDER, replace=False)
    return read_history_files(replies.sparkSession, folder, written)


# ---- forecast runs ----------------------------------------------------------------


def store_forecasts(forecasts: DataFrame, folder: str) -> list[str]:
    """One unquoted, headerless file per run; rewriting a run replaces only its file.

    NULL and empty fields are both empty.  A field that holds a comma or a line break cannot be written
    unquoted and fails the job.
    """
    times = {"generado_en", "instante_prediccion"}
    fields = [
        F.coalesce(F.date_format(c, TEXT_TIME_FORMAT) if c in times else F.col(c).cast("string"), F.lit(""))
        for c in fc.FORECAST_COLUMNS
    ]
    fits = F.forall(F.array(*fields), lambda x: ~x.rlike("[,\\r\\n]"))
    refused = F.raise_error(F.concat(F.lit("a field holds a comma or a line break: "), F.concat_ws("|", *fields)))
    name = F.concat(F.lit(FORECAST_FILE_PREFIX), stamp("generado_en"), F.lit(".csv"))
    named = forecasts.withColumns({"file_name": name, "line": F.when(fits, F.concat_ws(",", *fields)).otherwise(refused)})
    return write_named_files(
        named,
        "file_name",
        folder,
        ["line"],
        ["contenedor", "instante_prediccion"],
        replace=True,
        fmt="text",
    )


def read_forecast_files(spark: SparkSession, folder: str, names: list[str] | None = None) -> DataFrame:
    """Stored run files with ``run_name`` (the file name)."""
    opts = _text_read_options()
    opts.update(UNQUOTED)
    if names is not None:
        paths = [f"{folder.rstrip('/')}/{n}" for n in names]
        df = spark.read.schema(FORECAST_SCHEMA).options(**opts).csv(paths) if paths else None
    else:
        df = spark.read.schema(FORECAST_SCHEMA).options(**opts).option("pathGlobFilter", "*.csv").csv(folder)
    if df is None:
        return spark.createDataFrame([], "run_name string, " + FORECAST_SCHEMA)
    return df.select(F.col("_metadata.file_name").alias("run_name"), *fc.FORECAST_COLUMNS)


class ForecastJobError(RuntimeError):
    """A forecast run that cannot produce a forecast."""


@dataclass
class ForecastRun:
    rows: DataFrame
    file_name: str
    filas_prediccion: int
    muestras_cpu: int
    skipped: DataFrame


def run_forecast(
    lines: DataFrame,
    folder: str,
    as_of: str | dt.datetime,
    steps: int = 15,
    step_s: int = 60,
    min_samples: int = 5,
    model_name: str = DEFAULT_MODEL,
) -> ForecastRun:
    """Whole forecast job: history lines to one stored run file plus its report.

    Fails, writing nothing, when there is no history file, no valid CPU row,
    or no container with enough samples.  The fit (one row per container) is
    checkpointed so the checks and the write share one computation.
    """
    regular = hist.regular_lines(lines)
    if regular.limit(1).count() == 0:
        raise ForecastJobError("no history file to train on")
    clean = hist.clean_cpu(lines)
    fit = reliable_checkpoint(fc.fit_trend(hist.keep_last(clean, ["contenedor", "instante"], ["valor"])))
    counts = fit.agg(
        F.coalesce(F.sum("muestras"), F.lit(0)).alias("dedup"),
        F.count(F.when(F.col("muestras") >= F.lit(min_samples), 1)).alias("eligible"),
    ).first()
    if counts["dedup"] == 0:
        raise ForecastJobError("no valid CPU sample in the history")
    if counts["eligible"] == 0:
        raise ForecastJobError(f"no container has {min_samples} samples")
    used = clean.count()
    forecast = fc.project(fit, as_of, steps, step_s, min_samples, model_name)
    written = store_forecasts(forecast, folder)
    name = FORECAST_FILE_PREFIX + stamp_text(as_of) + ".csv"
    rows = read_forecast_files(lines.sparkSession, folder, [name]).drop("run_name")
    return ForecastRun(rows, name, counts["eligible"] * steps, used, fc.skipped(fit, min_samples))


# ---- energy text snapshot, catalog and JDBC -------------------------------------------


def write_snapshot(energy: DataFrame, folder: str) -> DataFrame:
    """Full refresh of ``folder`` (Spark's overwrite) with headerless comma text, snapshot order."""
    (
        energy.select(*en.SNAPSHOT_COLUMNS)
        .write.mode("overwrite")
        .options(**_text_read_options())
        .csv(folder)
    )
    return read_snapshot(energy.sparkSession, folder)


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ENERGY_SNAPSHOT_SCHEMA).options(**_text_read_options()).csv(folder)


def derby_url(folder: str, name: str = "energiadb") -> str:
    """An embedded Derby database in ``folder`` (in-process; opens no port)."""
    return f"jdbc:derby:{folder.rstrip('/')}/{name};create=true"


DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def append_energy(energy: DataFrame, url: str, table: str = "generacion_energia", properties=None) -> DataFrame:
    """Append energy rows to a relational table (created when absent) and read it back."""
    props = properties if properties is not None else DERBY
    jdbc.append_table(energy.select(*en.TABLE_COLUMNS), url, table, props, ENERGY_JDBC_TYPES)
    return jdbc.import_table(energy.sparkSession, url, table, "id", 2, props).select(*en.TABLE_COLUMNS)


def migrate_energy(
    spark: SparkSession,
    url: str,
    table: str,
    snapshot_folder: str,
    splits: int = 2,
    properties: dict[str, str] | None = None,
) -> tuple[DataFrame, int]:
    """Import the relational table in key ranges, write the text snapshot, let the external table read it, and count it."""
    props = properties if properties is not None else DERBY
    imported = jdbc.import_table(spark, url, table, "id", splits, props)
    imported = imported.select(
        *[F.col(c.upper()).alias(c) if c.upper() in imported.columns else F.col(c) for c in en.TABLE_COLUMNS]
    )
    write_snapshot(imported, snapshot_folder)
    catalog.point_table(spark, catalog.ENERGY_DB, catalog.ENERGY_TABLE, snapshot_folder)
    registered = catalog.scan(spark, catalog.ENERGY_DB, catalog.ENERGY_TABLE)
    total = registered.count()
    return registered.select(*en.SNAPSHOT_COLUMNS), total


# ---- energy loads ---------------------------------------------------------------------


class NoEnergyMember(RuntimeError):
    """No archive holds a ``generacion_energia.csv`` member."""


def ingest_archives(lines: DataFrame, table_folder: str, quarantine_folder: str) -> DataFrame:
    """Load job: good lines of each archive's first energy member appended with new ids.

    Bad lines go to ``quarantine_folder`` with their archive, member, number
    and text.  Returns the appended rows read back from the table.
    """
    spark = lines.sparkSession
    verdicts = en.materialize(en.line_verdicts(lines))
    if verdicts.limit(1).count() == 0:
        raise NoEnergyMember("no archive holds a generacion_energia.csv member")
    energy = spark.read.parquet(table_folder)
    top = energy.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    bad = verdicts.where(F.col("motivo") != F.lit(en.REASON_OK)).select("archive", "member", "line_no", "line", "motivo")
    bad.write.mode("append").parquet(quarantine_folder)
    good = verdicts.where(F.col("motivo") == F.lit(en.REASON_OK))
    new = en.dense_rank_ids(good, ["archive", "line_no"], start=top + 1).select(*en.TABLE_COLUMNS)
    new.write.mode("append").parquet(table_folder)
    return spark.read.parquet(table_folder).where(F.col("id") > F.lit(top)).select(*en.TABLE_COLUMNS)


def generate_volume(
    table_folder: str,
    spark: SparkSession,
    n: int = 1_000_000,
    k: int = 200,
    seed: int = 42,
    as_of: str | dt.datetime = "2026-03-02 08:00:00",
) -> DataFrame:
    """Volume job: ``n`` resampled readings appended with ids continuing the table's.

    Returns the appended rows read back from the table.
    """
    energy = spark.read.parquet(table_folder)
    top = energy.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    seeds = en.seed_sample(energy, k, seed)
    new = en.augment(seeds, n, seed, as_of).select(
        (F.col("_row") + F.lit(top + 1)).cast("long").alias("id"), *en.DATA_COLUMNS
    )
    new.write.mode("append").parquet(table_folder)
    return spark.read.parquet(table_folder).where(F.col("id") > F.lit(top)).select(*en.TABLE_COLUMNS)


# ---- table-level entries (write under the shared folder) ------------------------------


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return win.stored_names(load(spark, tables_dir, "metric_history"))


def window_export(spark: SparkSession, tables_dir: str, first: str = "2026-03-02 08:00:00") -> DataFrame:
    """Export every window from ``first`` to the last one ending by the newest sample time."""
    samples = load(spark, tables_dir, "metric_samples")
    newest = samples.agg(F.max(F.unix_micros("ts"))).first()[0]
    starts = []
    if newest is not None:
        t = to_utc(first)
        while epoch_micros(t) + win.WINDOW_S * MICROS <= newest:
            starts.append(t)
            t += dt.timedelta(seconds=win.WINDOW_S)
    return export_windows(samples, starts, work_dir(spark, "window_export"), _stored(spark, tables_dir))


def window_export_report(spark: SparkSession, tables_dir: str, first: str = "2026-03-02 08:00:00") -> DataFrame:
    """Export every window from ``first`` closed by the newest arrival, and report the result for each."""
    samples = load(spark, tables_dir, "metric_samples")
    newest = samples.agg(F.max(F.unix_micros("received_at"))).first()[0] or 0
    step = win.WINDOW_S * MICROS
    end = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=newest - newest % step)
    starts = win.windows_between(first, end)
    return export_report(samples, starts, work_dir(spark, "window_export_report"), _stored(spark, tables_dir), ".+")


def metric_window_export(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-02 08:10:10") -> DataFrame:
    """One-shot export of the last completed window as of ``as_of``."""
    samples = load(spark, tables_dir, "metric_samples")
    rows = last_window_export(samples, as_of, work_dir(spark, "metric_window_export"), _stored(spark, tables_dir))
    return rows.drop("window_name")


def metric_range_backfill(
    spark: SparkSession, tables_dir: str, start: str = "2026-03-02T08:01:30Z", end: str = "2026-03-02T08:07:00Z"
) -> DataFrame:
    """Export an unaligned range widened to whole windows, skipping stored windows."""
    samples = load(spark, tables_dir, "metric_samples")
    return backfill(samples, start, end, work_dir(spark, "metric_range_backfill"), _stored(spark, tables_dir))


def replies_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window files rebuilt from saved range replies."""
    return export_replies(load(spark, tables_dir, "range_replies"), work_dir(spark, "replies_export"))


def forecast_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored forecast run written as its own file, then read back."""
    folder = work_dir(spark, "forecast_store")
    forecasts = load(spark, tables_dir, "cpu_forecasts")
    store_forecasts(forecasts, folder)
    return read_forecast_files(spark, folder)


def cpu_forecast_run(spark: SparkSession, tables_dir: str, as_of: str = "2026-03-02 10:00:00") -> DataFrame:
    """The forecast job over the stored history, returning its run file read back."""
    lines = load(spark, tables_dir, "metric_history")
    return run_forecast(lines, work_dir(spark, "cpu_forecast_run"), as_of).rows


def energy_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The energy table as a headerless text snapshot, read back."""
    return write_snapshot(load(spark, tables_dir, "energy_readings"), work_dir(spark, "energy_snapshot"))


def energy_db_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The energy table appended to a new relational table over JDBC, read back."""
    url = derby_url(work_dir(spark, "energy_db_append"))
    return append_energy(load(spark, tables_dir, "energy_readings"), url)


def external_table_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write energy, history and forecasts as headerless text, register each folder as an external table, list them.

    A table that exists already stays where it is, and nothing is written for it.
    """
    root = work_dir(spark, "warehouse")
    tables = {(catalog.ENERGY_DB, catalog.ENERGY_TABLE), (catalog.METRICS_DB, catalog.HISTORY_TABLE), (catalog.METRICS_DB, catalog.FORECAST_TABLE)}
    absent = {name for db, name in tables if not catalog.table_exists(spark, db, name)}
    if catalog.ENERGY_TABLE in absent:
        write_snapshot(load(spark, tables_dir, "energy_readings"), f"{root}/{catalog.ENERGY_TABLE}")
    if catalog.HISTORY_TABLE in absent:
        rows = hist.typed_history(load(spark, tables_dir, "metric_history")).select(*HISTORY_COLUMNS)
        rows.write.options(**_text_read_options()).csv(f"{root}/{catalog.HISTORY_TABLE}")
    if catalog.FORECAST_TABLE in absent:
        store_forecasts(load(spark, tables_dir, "cpu_forecasts"), f"{root}/{catalog.FORECAST_TABLE}")
    return catalog.register_all(spark, {(db, name): f"{root}/{name}" for db, name in tables})


# ---- keyed history table --------------------------------------------------------------

UPSERT_KEYS = ["instante", "contenedor", "metrica"]


KEYED_SCHEMA = TYPED_SCHEMA + ", file_path string, line_no int"


def read_keyed_history(spark: SparkSession, table: str) -> DataFrame:
    """The current rows of the keyed history table."""
    return slices.read_slices(spark, table, KEYED_SCHEMA).select(*HISTORY_COLUMNS)


def upsert_history(lines: DataFrame, table: str, rejected: str) -> DataFrame:
    """Merge history lines into a keyed table: per (instante, contenedor, metrica) the greatest
    (file_path, line_no) wins, even when its value is NULL or NaN.

    The table is kept by day, and a merge rewrites only the days it touches.  It keeps each row's source so
    that later merges compare against it; merging the same files again yields the same rows.  Lines whose time
    does not parse are added to ``rejected``, each once.  A merge that fails leaves the table as it was.
    """
    spark = lines.sparkSession
    refused = hist.rejected_lines(lines)
    if exists(spark, rejected):
        known = spark.read.parquet(rejected)
        refused = refused.join(known, ["file_path", "line_no"], "left_anti").select(refused.columns)
    refused.write.mode("append").parquet(rejected)
    incoming = hist.typed_history(lines, keep_source=True).where(F.col("instante").isNotNull())

    def merge(stored: DataFrame, new: DataFrame) -> DataFrame:
        return hist.keep_last(stored.unionByName(new), ["slice", *UPSERT_KEYS], ["valor", "unidad", "file_path", "line_no"])

    slices.merge_slices(incoming.withColumn("slice", F.date_format("instante", "yyyy-MM-dd")), table, KEYED_SCHEMA, merge)
    return read_keyed_history(spark, table)


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all history files into a new keyed table and read it back."""
    folder = work_dir(spark, "keyed-history")
    lines = load(spark, tables_dir, "metric_history")
    return upsert_history(lines, f"{folder}/table", f"{folder}/rejected")


# ---- condensed and repaired tables ------------------------------------------------------


def history_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history as one row per folder, minute, container and metric, stored as a table and read back.

    The table is computed from all files, so running over the same files again gives the same rows.
    """
    folder = work_dir(spark, "history-by-minute")
    hist.by_minute(load(spark, tables_dir, "metric_history")).write.parquet(folder)
    return spark.read.parquet(folder)


def energy_table_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The energy table with repeated readings once and hours that agree with the time, stored and read back.

    Removed ids are listed beside it, in ``removed``, with the id that was kept.
    """
    folder = work_dir(spark, "energy-repair")
    energy = load(spark, tables_dir, "energy_readings")
    en.repeated_readings(energy).write.parquet(f"{folder}/removed")
    en.repair(energy, spark.read.parquet(f"{folder}/removed")).write.parquet(f"{folder}/readings")
    return spark.read.parquet(f"{folder}/readings")
