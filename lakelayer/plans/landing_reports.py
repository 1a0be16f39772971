"""Reports over landing readings and landed device rows.

Readings are typed exactly as the bronze job types them, so these reports
describe what the pipeline will see.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayer.functions.calendar import arrival_delay
from lakelayer.functions.timeparse import event_instant, has_utc_offset, local_date_of, utc_date
from lakelayer.operators.aggregates import group_count, row_versions
from lakelayer.operators.dedup import late_rows, rank_first_losses, silver_keep
from lakelayer.operators.devices import attribute_history, device_master, feed_conflicts
from lakelayer.operators.merge import unmatched_target
from lakelayer.operators.readings import type_readings
from lakelayer.schemas import LANDING_READINGS_DECLARED, READING_KEY
from lakelayer.sources.lake import Lake

# Arrival days of the incremental batch used by the upsert reports.
BATCH_DAYS = (dt.date(2026, 1, 10), dt.date(2026, 1, 20))


def days_between(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def typed_readings(spark: SparkSession, root: str) -> DataFrame:
    return type_readings(Lake(spark, root).readings())


def batch_kept_rows(spark: SparkSession, root: str, days: list[dt.date] | None = None) -> DataFrame:
    """The rows a silver upsert of the given arrival days keeps."""
    days = days or days_between(*BATCH_DAYS)
    readings = Lake(spark, root).readings().where(F.col("received").isin(days))
    return silver_keep(type_readings(readings))


def arrivals_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Landing readings per arrival day, repeats included."""
    return group_count(Lake(spark, root).readings(), ["received"])


def arrival_delay_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings per arrival delay in calendar days; NULL for unparsable times."""
    typed = typed_readings(spark, root)
    return group_count(typed, [arrival_delay("received", "timestamp").cast("int").alias("delay_days")])


def late_row_report(spark: SparkSession, root: str, min_delay_days: int = 2) -> DataFrame:
    """Typed readings received two or more calendar days after their event date."""
    typed = typed_readings(spark, root)
    return late_rows(typed, min_delay_days).select(
        "device",
        "detailed_timestamp",
        "timestamp",
        "received",
        arrival_delay("received", "timestamp").cast("int").alias("delay_days"),
    )


def late_share_per_device(spark: SparkSession, root: str) -> DataFrame:
    """Per device: readings, late (2+ days), early (negative delay) and the late share."""
    typed = typed_readings(spark, root)
    delay = arrival_delay("received", "timestamp")
    counted = typed.groupBy("device").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay >= 2).alias("n_late"),
        F.count_if(delay < 0).alias("n_early"),
    )
    return counted.withColumn("late_share", (F.col("n_late") / F.col("n_rows")).cast("double"))


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    """(device, instant) keys occurring in two or more typed readings, with distinct versions."""
    typed = typed_readings(spark, root)
    return row_versions(typed, list(READING_KEY)).where(F.col("n_rows") >= 2)


def duplicate_copy_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: rows, distinct rows and (device, time text) keys with conflicting copies."""
    readings = Lake(spark, root).readings()
    per_key = row_versions(readings, ["received", "device", "timestamp"])
    return per_key.groupBy("received").agg(
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("n_versions").cast("bigint").alias("n_distinct"),
        F.count_if(F.col("n_versions") > 1).alias("n_conflict_keys"),
    )


def timestamp_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival day: readings, missing event times and unreadable event times."""
    readings = Lake(spark, root).readings()
    instant = event_instant("timestamp")
    return readings.groupBy("received").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("timestamp").isNull()).alias("n_null"),
        F.count_if(F.col("timestamp").isNotNull() & instant.isNull()).alias("n_unparsable"),
    )


def offset_readings_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Readings sent with an explicit UTC offset, with their UTC instant and both dates."""
    readings = Lake(spark, root).readings()
    instant = event_instant("timestamp")
    return (
        readings.withColumn("detailed_timestamp", instant)
        .where(F.col("detailed_timestamp").isNotNull() & has_utc_offset("timestamp"))
        .select(
            "device",
            "timestamp",
            "detailed_timestamp",
            utc_date("detailed_timestamp").alias("event_date"),
            local_date_of("timestamp").alias("local_date"),
            "received",
        )
    )


def rank_first_loss_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys that the silver rule drops although one of their copies arrived on time."""
    return rank_first_losses(typed_readings(spark, root))


def top_devices_by_readings(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` device codes sending the most landing readings, ranked.

    The limit is the report itself; Spark plans it as a top-k per partition
    followed by one small merge.
    """
    counts = group_count(Lake(spark, root).readings().where(F.col("device").isNotNull()), ["device"])
    best = counts.orderBy(F.col("n_rows").desc(), F.col("device").asc()).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.col("n_rows").desc(), F.col("device").asc())).alias("rank"),
        "device",
        "n_rows",
    )


def unknown_device_readings(spark: SparkSession, root: str) -> DataFrame:
    """Landing readings from codes no device file has described, per code."""
    lake = Lake(spark, root)
    per_device = lake.readings().where(F.col("device").isNotNull()).groupBy("device").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("received").alias("first_received"),
        F.max("received").alias("last_received"),
    )
    codes = lake.device_feed().where(F.col("code").isNotNull()).select(F.col("code").alias("device"))
    return per_device.join(codes.distinct(), "device", "left_anti")


def withdrawn_rows(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows whose reading no longer appears in the landing zone."""
    lake = Lake(spark, root)
    keys = type_readings(lake.readings()).select(*READING_KEY)
    return unmatched_target(lake.silver(), keys, READING_KEY)


def batch_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Event dates of the rows the silver upsert keeps; they become the gold job's dates."""
    kept = batch_kept_rows(spark, root)
    return group_count(kept, [F.col("timestamp").alias("event_date")])


def upsert_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Before and after values of silver rows that the batch upsert changes."""
    kept = batch_kept_rows(spark, root)
    silver = Lake(spark, root).silver()
    new = kept.select(
        *READING_KEY,
        *[F.col(c).alias(f"new_{c}") for c in ("CO2_level", "humidity", "temperature", "received")],
    )
    old = silver.select(
        *[F.col(c).alias(f"_o_{c}") for c in READING_KEY],
        *[F.col(c).alias(f"old_{c}") for c in ("CO2_level", "humidity", "temperature", "received")],
    )
    joined = new.join(
        old,
        (new["device"] == old["_o_device"]) & (new["detailed_timestamp"] == old["_o_detailed_timestamp"]),
        "inner",
    )
    differs = None
    for c in ("CO2_level", "humidity", "temperature", "received"):
        d = ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
        differs = d if differs is None else differs | d
    return joined.where(differs).select(
        "device",
        "detailed_timestamp",
        "old_CO2_level",
        "new_CO2_level",
        "old_humidity",
        "new_humidity",
        "old_temperature",
        "new_temperature",
        "old_received",
        "new_received",
    )


def landing_schema_validation(spark: SparkSession, root: str) -> DataFrame:
    """Landing readings against their declared schema, with NULL counts per column.

    The actual types come from the stored files, not from the declared schema,
    and all NULL counts come from one aggregation.
    """
    readings = Lake(spark, root).spark.read.parquet(Lake(spark, root).path("readings"))
    actual = {f.name: f.dataType.simpleString() for f in readings.schema.fields}
    counts = readings.agg(
        *[
            (F.count_if(F.col(f"`{name}`").isNull()) if name in actual else F.lit(None).cast("bigint")).alias(name)
            for name, _, _ in LANDING_READINGS_DECLARED
        ]
    )
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(expected).alias("expected_type"),
            F.lit(actual.get(name)).cast("string").alias("actual_type"),
            F.lit(actual.get(name) == expected).alias("type_ok"),
            F.lit(required).alias("declared_not_null"),
            F.col(f"`{name}`").cast("bigint").alias("null_count"),
        )
        for name, expected, required in LANDING_READINGS_DECLARED
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def device_attribute_history(spark: SparkSession, root: str) -> DataFrame:
    """Per code: landed days, distinct attribute versions, first and last landed day."""
    return attribute_history(Lake(spark, root).device_feed())


def device_feed_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Codes with two or more different rows on one landed day."""
    return feed_conflicts(Lake(spark, root).device_feed())


def customer_device_counts(spark: SparkSession, root: str) -> DataFrame:
    """Devices per customer and area in the current device master."""
    master = device_master(Lake(spark, root).device_feed())
    return group_count(master, ["customer", "area"], "n_devices")
