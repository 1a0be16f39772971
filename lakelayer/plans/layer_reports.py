"""Reports over the stored silver and gold tables.

Each function takes the session and a lake folder and returns a lazy
DataFrame; nothing is collected.  Groupings treat NULL as its own group and
compare text exactly as stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayer.functions.calendar import arrival_delay, calendar_month, calendar_year
from lakelayer.operators.aggregates import exists_any, measure_means
from lakelayer.operators.devices import device_master
from lakelayer.operators.merge import unmatched_target
from lakelayer.schemas import MEASURES, READING_KEY
from lakelayer.sources.lake import Lake

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def device_daily_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per device and event day: reading count and mean, minimum and maximum of each measure."""
    silver = Lake(spark, root).silver()
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for m in MEASURES:
        aggs += [
            F.avg(m).cast("double").alias(f"avg_{m}"),
            F.min(m).alias(f"min_{m}"),
            F.max(m).alias(f"max_{m}"),
        ]
    return silver.groupBy("device", F.col("timestamp").alias("event_date")).agg(*aggs)


def hour_start(instant: str) -> F.Column:
    """The instant truncated to its UTC hour, independent of the session zone."""
    micros = F.unix_micros(F.col(instant))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def device_hourly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hourly means of the three measures per device."""
    silver = Lake(spark, root).silver().where(F.col("detailed_timestamp").isNotNull())
    return silver.groupBy("device", hour_start("detailed_timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), *measure_means()
    )


def area_month_year_means(spark: SparkSession, root: str) -> DataFrame:
    """The month and area report with the year kept apart."""
    gold = Lake(spark, root).gold().where(F.col("timestamp").isNotNull())
    return gold.groupBy(
        calendar_year("timestamp").alias("year"),
        calendar_month("timestamp").alias("month"),
        "area",
    ).agg(F.count(F.lit(1)).alias("n_rows"), *measure_means())


def customer_month_means(spark: SparkSession, root: str) -> DataFrame:
    """Per customer and month: devices reporting, rows and mean CO2."""
    gold = Lake(spark, root).gold().where(F.col("timestamp").isNotNull())
    return gold.groupBy(
        "customer",
        calendar_year("timestamp").alias("year"),
        calendar_month("timestamp").alias("month"),
    ).agg(
        F.count_distinct("device").alias("n_devices"),
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("CO2_level").cast("double").alias("avg_CO2_level"),
    )


def type_area_device_counts(spark: SparkSession, root: str) -> DataFrame:
    """Devices and readings per sensor type and area."""
    gold = Lake(spark, root).gold()
    return gold.groupBy("type", "area").agg(
        F.count_distinct("device").alias("n_devices"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def silver_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and devices per event-date partition of silver."""
    silver = Lake(spark, root).silver()
    return silver.groupBy(F.col("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("device").alias("n_devices"),
    )


def humidity_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned readings with relative humidity below 0 or above 100 percent."""
    silver = Lake(spark, root).silver()
    return silver.where((F.col("humidity") < 0) | (F.col("humidity") > 100))


def device_range_lookup(
    spark: SparkSession,
    root: str,
    device: str = "Hq7ZmX2vLk",
    after: dt.date = dt.date(2025, 3, 31),
    before: dt.date = dt.date(2025, 4, 5),
) -> DataFrame:
    """One device's cleaned readings strictly between two event dates."""
    silver = Lake(spark, root).silver()
    return silver.where(
        (F.col("device") == F.lit(device))
        & (F.col("timestamp") > F.lit(after))
        & (F.col("timestamp") < F.lit(before))
    )


def any_late_rows(spark: SparkSession, root: str, min_delay_days: int = 2) -> DataFrame:
    """Whether silver holds a reading received two or more days after its event date."""
    silver = Lake(spark, root).silver()
    return exists_any(silver, arrival_delay("received", "timestamp") >= F.lit(min_delay_days), "has_late")


def device_gaps(spark: SparkSession, root: str, min_gap_hours: float = 6.0) -> DataFrame:
    """Periods longer than ``min_gap_hours`` with no cleaned reading from a device.

    Consecutive distinct instants of a device form pairs.  Time is cut into
    buckets ``min_gap_hours`` wide: two instants in one bucket are closer than
    that, so every reported gap runs from the last instant of a bucket to the
    first instant of the device's next bucket with readings.  The window
    therefore runs over one summary row per device and bucket, never over all
    readings of a device, however many a busy device sends.
    """
    if min_gap_hours <= 0:
        raise ValueError("min_gap_hours must be positive")
    width = int(min_gap_hours * _MICROS_PER_HOUR)
    silver = Lake(spark, root).silver()
    buckets = (
        silver.where(F.col("device").isNotNull() & F.col("detailed_timestamp").isNotNull())
        .groupBy("device", F.floor(F.unix_micros("detailed_timestamp") / F.lit(width)).alias("bucket"))
        .agg(F.min("detailed_timestamp").alias("first"), F.max("detailed_timestamp").alias("last"))
    )
    pairs = buckets.select(
        "device",
        F.lag("last").over(Window.partitionBy("device").orderBy("bucket")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    ).where(F.col("gap_start").isNotNull())
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(float(_MICROS_PER_HOUR))
    return pairs.withColumn("gap_hours", hours.cast("double")).where(F.col("gap_hours") > F.lit(min_gap_hours))


def high_co2_episodes(silver: DataFrame, limit: int = 1000) -> DataFrame:
    """Unbroken runs of a device's readings above ``limit`` ppm CO2, single readings included.

    Several rows of a device at one instant count as their highest. Rows without
    a device, instant or CO2 level don't count.

    The readings between two low ones form an episode, so each is labelled with
    the last low reading before it. That is looked up within the device's day
    first, and among one summary row per earlier day otherwise: no window runs
    over all readings of a busy device.
    """
    readings = (
        silver.where("device is not null and detailed_timestamp is not null and CO2_level is not null")
        .groupBy("device", F.col("detailed_timestamp").alias("at"))
        .agg(F.max("CO2_level").alias("co2"))
        .withColumn("day", F.floor(F.unix_micros("at") / F.lit(_MICROS_PER_DAY)))
    )
    low = F.when(F.col("co2") <= F.lit(limit), F.col("at"))
    by_device = Window.partitionBy("device")
    earlier_days = by_device.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        readings.groupBy("device", "day")
        .agg(F.max(low).alias("low"), F.max("at").alias("last"))
        .select("device", "day", F.max("low").over(earlier_days).alias("low_before"), F.max("last").over(by_device).alias("last"))
    )
    high = readings.withColumn("low", F.max(low).over(Window.partitionBy("device", "day").orderBy("at"))).where(
        F.col("co2") > F.lit(limit)
    )
    episodes = high.join(days, ["device", "day"]).groupBy("device", F.coalesce("low", "low_before").alias("after"))
    return episodes.agg(
        F.min("at").alias("started_at"),
        F.max("at").alias("ended_at"),
        F.count("*").alias("n_readings"),
        F.max("co2").alias("max_CO2_level"),
        (F.max("at") == F.max("last")).alias("ongoing"),
    ).drop("after")


def co2_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which a device's CO2 stayed above 1,000 ppm, for ventilation alerts."""
    return high_co2_episodes(Lake(spark, root).silver())


def rolling_7day_device_humidity(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """For each device and event day, mean humidity over that day and the six before it.

    Rows are first summed per device and day, so the range window runs over
    one row per day rather than over every reading of a busy device.
    """
    silver = Lake(spark, root).silver().where(
        F.col("device").isNotNull() & F.col("timestamp").isNotNull()
    )
    daily = silver.groupBy("device", F.col("timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("humidity").alias("h_sum"),
        F.count("humidity").alias("h_n"),
    )
    window = (
        Window.partitionBy("device")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-(days - 1), 0)
    )
    h_n = F.sum("h_n").over(window)
    return daily.select(
        "device",
        "event_date",
        F.sum("n").over(window).cast("bigint").alias("n_rows_7d"),
        F.when(h_n > 0, F.sum("h_sum").over(window) / h_n).cast("double").alias("avg_humidity_7d"),
    )


def area_month_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean humidity per area and its change from the previous calendar month."""
    gold = Lake(spark, root).gold().where(F.col("timestamp").isNotNull())
    monthly = gold.groupBy(
        "area",
        calendar_year("timestamp").alias("year"),
        calendar_month("timestamp").alias("month"),
    ).agg(F.avg("humidity").cast("double").alias("avg_humidity"))
    monthly = monthly.withColumn("_ym", F.col("year") * 12 + F.col("month") - 1)
    prev = monthly.select(
        F.col("area").alias("_p_area"),
        (F.col("_ym") + 1).alias("_p_ym"),
        F.col("avg_humidity").alias("prev_avg_humidity"),
    )
    joined = monthly.join(
        prev,
        monthly["area"].eqNullSafe(prev["_p_area"]) & (monthly["_ym"] == prev["_p_ym"]),
        "left",
    )
    return joined.select(
        "area",
        "year",
        "month",
        "avg_humidity",
        "prev_avg_humidity",
        (F.col("avg_humidity") - F.col("prev_avg_humidity")).alias("change"),
    )


def daily_area_max_co2(spark: SparkSession, root: str) -> DataFrame:
    """Highest CO2 per event day and area, with the smallest device code reaching it."""
    gold = Lake(spark, root).gold().where(F.col("timestamp").isNotNull())
    candidate = F.when(
        F.col("device").isNotNull() & F.col("CO2_level").isNotNull(),
        F.struct((-F.col("CO2_level")).alias("neg"), F.col("device").alias("device")),
    )
    grouped = gold.groupBy(F.col("timestamp").alias("event_date"), "area").agg(
        F.max("CO2_level").alias("max_CO2_level"),
        F.min(candidate).alias("best"),
    )
    return grouped.select(
        "event_date",
        "area",
        "max_CO2_level",
        F.when(-F.col("best.neg") == F.col("max_CO2_level"), F.col("best.device")).alias("top_device"),
    )


def silver_gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Keys present in silver but not gold, or in gold but not silver, with row counts."""
    lake = Lake(spark, root)
    silver_keys = lake.silver().groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    gold_keys = lake.gold().groupBy(*READING_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    silver_only = unmatched_target(silver_keys, gold_keys, READING_KEY)
    gold_only = unmatched_target(gold_keys, silver_keys, READING_KEY)
    return silver_only.select(F.lit("silver_only").alias("side"), *READING_KEY, "n_rows").unionByName(
        gold_only.select(F.lit("gold_only").alias("side"), *READING_KEY, "n_rows")
    )


def gold_stale_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows whose stored device attributes differ from the current device master."""
    lake = Lake(spark, root)
    master = device_master(lake.device_feed()).select(
        F.col("code"),
        F.col("type").alias("master_type"),
        F.col("area").alias("master_area"),
        F.col("customer").alias("master_customer"),
    )
    gold = lake.gold()
    joined = gold.join(master, gold["device"] == master["code"], "inner")
    same = (
        F.col("type").eqNullSafe(F.col("master_type"))
        & F.col("area").eqNullSafe(F.col("master_area"))
        & F.col("customer").eqNullSafe(F.col("master_customer"))
    )
    return joined.where(~same).select(
        "device",
        "detailed_timestamp",
        "type",
        "master_type",
        "area",
        "master_area",
        "customer",
        "master_customer",
        (~F.col("area").eqNullSafe(F.col("master_area"))).alias("area_moves"),
    )


def silent_devices(
    spark: SparkSession,
    root: str,
    as_of: dt.datetime = dt.datetime(2026, 3, 1, 0, 0, 0),
    quiet_days: int = 7,
) -> DataFrame:
    """Master devices with no cleaned reading in the ``quiet_days`` before ``as_of`` (UTC)."""
    lake = Lake(spark, root)
    master = device_master(lake.device_feed())
    last = lake.silver().where(F.col("device").isNotNull()).groupBy("device").agg(
        F.max("detailed_timestamp").alias("last_reading")
    )
    cutoff_micros = int(
        (as_of - dt.timedelta(days=quiet_days)).replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000
    )
    joined = master.join(last, master["code"] == last["device"], "left")
    return joined.where(
        F.col("last_reading").isNull() | (F.unix_micros("last_reading") < F.lit(cutoff_micros))
    ).select("code", "area", "customer", "last_reading")


def device_peer_drift(spark: SparkSession, root: str) -> DataFrame:
    """Monthly humidity of each device beside that of the other devices of its area on the same days."""
    gold = Lake(spark, root).gold().dropna(subset=["device", "area", "timestamp", "humidity"])
    days = gold.groupBy("area", "timestamp", "device").agg(F.avg("humidity").alias("own"))
    areas = days.groupBy("area", "timestamp").agg(F.sum("own").alias("total"), F.count("*").alias("devices")).where("devices > 1")
    peers = days.join(areas, ["area", "timestamp"]).withColumn("peers", (F.col("total") - F.col("own")) / (F.col("devices") - 1))
    return peers.groupBy("device", calendar_year("timestamp").alias("year"), calendar_month("timestamp").alias("month")).agg(
        F.count("*").alias("n_days"), F.avg("own").alias("avg_humidity"), F.avg("peers").alias("peer_avg_humidity")
    )
