"""Approximate reports: distinct devices, humidity quantiles and heavy senders.

Sketches merge map-side (HyperLogLog++ registers, quantile summaries), so
each group costs a fixed-size state however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.functions.calendar import calendar_month, calendar_year
from lakelayer.sources.lake import Lake

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries (relative rank error about 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_devices(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct reporting devices per year, month and area of gold."""
    gold = Lake(spark, root).gold().where(F.col("timestamp").isNotNull())
    return gold.groupBy(
        calendar_year("timestamp").alias("year"),
        calendar_month("timestamp").alias("month"),
        "area",
    ).agg(F.approx_count_distinct("device", DISTINCT_RSD).cast("double").alias("devices_est"))


def approx_humidity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 90th percentile of humidity per stored calendar month and area."""
    gold = Lake(spark, root).gold().where(F.col("humidity").isNotNull())
    q = F.percentile_approx("humidity", [0.5, 0.9], QUANTILE_ACCURACY)
    return gold.groupBy("month", "area").agg(q.alias("q")).select(
        "month",
        "area",
        F.col("q")[0].cast("double").alias("p50_est"),
        F.col("q")[1].cast("double").alias("p90_est"),
    )


def approx_heavy_devices(spark: SparkSession, root: str, min_share: float = 0.02) -> DataFrame:
    """Devices sending at least ``min_share`` of all landing readings, with their share.

    Per-device counts combine map-side, so the shuffle carries one row per
    device and task; the total is a scalar subquery over the same counts.
    Counts are exact, which is within any estimate tolerance.
    """
    counts = Lake(spark, root).readings().groupBy("device").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    share = (F.col("n") / total).cast("double")
    return counts.where(F.col("device").isNotNull()).select("device", share.alias("share_est")).where(
        F.col("share_est") >= F.lit(min_share)
    )
