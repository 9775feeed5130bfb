"""What containers used: amounts per hour, lives between restarts, and which CPU loads move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vatio.functions.names import CPU_COUNTER, CPU_METRIC, MEMORY_GAUGE, MIB, NET_RECEIVE_COUNTER, NET_TRANSMIT_COUNTER, UNKNOWN_CONTAINER
from vatio.functions.timefmt import MICROS
from vatio.functions.values import series_key
from vatio.operators.series import SERIES_ID, distinct_samples

HOUR = 3600 * MICROS
#: Output column of each series name.
AMOUNTS = {CPU_COUNTER: "cpu_segundos", MEMORY_GAUGE: "memoria_mib_h", NET_RECEIVE_COUNTER: "bytes_recibidos", NET_TRANSMIT_COUNTER: "bytes_enviados"}


def hourly_usage(samples: DataFrame, longest_gap_s: int = 300) -> DataFrame:
    """CPU seconds, MiB hours and network bytes per container and hour.

    What lies between two samples of a series is spread evenly over the time between them.  A counter that fell began
    again at zero.  Memory is not carried over more than ``longest_gap_s``.  Output: ``contenedor, hora`` and the
    four amounts, 0 where nothing was measured.
    """
    chosen = distinct_samples(samples.where(F.col("name").isin(list(AMOUNTS))), drop_nan=True)
    order = Window.partitionBy(*SERIES_ID).orderBy("ts_us")
    pairs = chosen.withColumn("from_us", F.lag("ts_us").over(order)).withColumn("was", F.lag("value").over(order)).where("from_us is not null")
    length, memory = F.col("ts_us") - F.col("from_us"), F.col("name") == MEMORY_GAUGE
    grown = F.when(F.col("value") < F.col("was"), F.col("value")).otherwise(F.col("value") - F.col("was"))
    amount = F.when(memory, F.col("was") / MIB * length / HOUR).otherwise(grown)
    hours = F.sequence(F.floor(F.col("from_us") / HOUR), F.floor((F.col("ts_us") - 1) / HOUR))
    parts = pairs.where(~memory | (length <= longest_gap_s * MICROS)).select(
        "name", F.coalesce("service", F.lit(UNKNOWN_CONTAINER)).alias("contenedor"), "from_us", "ts_us", amount.alias("amount"), F.explode(hours).alias("h")
    )
    inside = F.least("ts_us", (F.col("h") + 1) * HOUR) - F.greatest("from_us", F.col("h") * HOUR)
    share = F.col("amount") * inside / length
    sums = [F.sum(F.when(F.col("name") == name, share).otherwise(0.0)).alias(column) for name, column in AMOUNTS.items()]
    return parts.groupBy("contenedor", F.timestamp_micros(F.col("h") * HOUR).alias("hora")).agg(*sums)


def lifetimes(samples: DataFrame) -> DataFrame:
    """The lives of each container's CPU series between restarts, with the CPU time used and the memory held.

    Memory belongs to a life by its ``instance`` and ``name`` labels and its time.  Every memory sample is placed by
    one ordered pass over a series' samples and restarts, without comparing it with each life.
    """
    cpu, memory = (samples.where(F.col("name") == name) for name in (CPU_COUNTER, MEMORY_GAUGE))
    key = series_key(F.col("name"), F.col("labels"))
    place = [F.try_element_at("labels", F.lit(label)).alias(label) for label in ("instance", "name")]
    order = Window.partitionBy(*SERIES_ID).orderBy("ts_us")
    points = distinct_samples(cpu, drop_nan=True).withColumn("reset", F.coalesce(F.col("value") < F.lag("value").over(order), F.lit(False)))
    points = points.withColumn("vida", F.sum(F.col("reset").cast("bigint")).over(order.rowsBetween(Window.unboundedPreceding, 0)) + 1)
    lives = points.groupBy(*SERIES_ID, "vida").agg(
        F.first("service").alias("service"),
        F.min("ts_us").alias("from_us"),
        F.max("ts_us").alias("to_us"),
        F.min_by("value", "ts_us").alias("first"),
        F.max_by("value", "ts_us").alias("last"),
    )
    lives = lives.withColumn("reiniciado", F.lead("vida").over(Window.partitionBy(*SERIES_ID).orderBy("vida")).isNotNull())

    named = cpu.select(F.xxhash64(key).alias("sid1"), F.xxhash64(F.lit("series"), key).alias("sid2"), key.alias("series"), F.struct(*place).alias("place")).distinct()
    held = memory.where(~F.isnan("value")).select(F.struct(*place).alias("place"), F.unix_micros("ts").alias("ts_us"), "value").distinct()
    same = F.to_json(F.col("place"))  # an absent label equals an absent label
    held = held.select(same.alias("place"), "ts_us", "value").join(named.select(*SERIES_ID, same.alias("place")), "place")
    events = held.select(*SERIES_ID, "ts_us", F.lit(None).cast("bigint").alias("vida"), "value").unionByName(
        lives.select(*SERIES_ID, F.col("from_us").alias("ts_us"), "vida", F.lit(None).cast("double").alias("value"))
    )
    # a life comes before the memory samples of its first instant
    running = Window.partitionBy(*SERIES_ID).orderBy("ts_us", F.col("vida").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    placed = events.select(*SERIES_ID, F.last("vida", ignorenulls=True).over(running).alias("vida"), "ts_us", "value").where("value is not null and vida is not null")
    most = placed.groupBy(*SERIES_ID, "vida").agg(
        (F.max("value") / MIB).alias("memoria_max_mib"), (F.max(F.struct("ts_us", "value"))["value"] / MIB).alias("memoria_final_mib")
    )
    used = F.when(F.col("vida") > 1, F.col("last")).otherwise(F.col("last") - F.col("first"))
    return lives.join(most, [*SERIES_ID, "vida"], "left").join(named, SERIES_ID).select(
        F.coalesce("service", F.lit(UNKNOWN_CONTAINER)).alias("contenedor"),
        "series",
        "vida",
        F.timestamp_micros("from_us").alias("inicio"),
        F.timestamp_micros("to_us").alias("fin"),
        "reiniciado",
        used.alias("cpu_segundos"),
        "memoria_max_mib",
        "memoria_final_mib",
    )


def load_correlation(minutes: DataFrame, latest_min: int = 5, least: int = 5, constant: float = 1e-6) -> DataFrame:
    """How closely the CPU of one container follows another's of the same folder, at once or some minutes later.

    ``minutes`` is the history by minute.  Pairs with fewer than ``least`` common minutes, or with a side that does
    not vary, are left out.  Sums are added up before the shuffle, so a folder with a long history is no hot group.
    """
    cpu = minutes.where(F.col("metrica") == CPU_METRIC).select(
        "carpeta", F.struct("contenedor").alias("c"), F.floor(F.unix_seconds("minuto") / 60).alias("m"), F.col("valor_medio").alias("x")
    )
    lags = F.explode(F.sequence(F.lit(0), F.lit(latest_min))).alias("desfase_min")
    later = cpu.select("carpeta", F.col("c").alias("d"), F.col("x").alias("y"), "m", lags).withColumn("m", F.col("m") - F.col("desfase_min"))
    varies = [F.max(v) - F.min(v) > constant for v in ("x", "y")]
    pairs = cpu.join(later, ["carpeta", "m"]).where(F.col("c") != F.col("d")).groupBy("carpeta", "c", "d", "desfase_min").agg(
        F.count("*").alias("minutos"), F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"), (varies[0] & varies[1]).alias("varies")
    )
    return pairs.where(F.col("varies") & (F.col("minutos") >= least)).select(
        "carpeta", F.col("c.contenedor").alias("contenedor"), F.col("d.contenedor").alias("seguidor"), "desfase_min", "minutos",
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r")).alias("correlacion"),
    )
