"""Models learned from the layer tables: humidity anomalies and a CO2 forecast.

Both are fitted with aggregations only (quantile summaries, sums of
products), so they scale with the data like any other report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayer.sources.lake import Lake

# Robust z-score above which a reading is flagged (Iglewicz and Hoaglin).
ANOMALY_THRESHOLD = 3.5
# Scale that makes the median absolute deviation comparable to a standard deviation.
MAD_SCALE = 0.6745
# Smallest deviation used, so a device with constant humidity is not flagged for 1 point.
MIN_MAD = 1.0


def humidity_anomalies(
    silver: DataFrame, threshold: float = ANOMALY_THRESHOLD, min_mad: float = MIN_MAD
) -> DataFrame:
    """Readings whose humidity departs from the device's normal level at that hour of day.

    The normal pattern is the median humidity per (device, UTC hour of day)
    and its median absolute deviation; a reading is flagged when its robust
    z-score exceeds ``threshold``.  Humidity is a whole number, so everything is
    learned from the counts of each value, and only flagged values are looked up
    in the readings.
    """
    rows = silver.where(
        F.col("device").isNotNull() & F.col("humidity").isNotNull() & F.col("detailed_timestamp").isNotNull()
    ).withColumn("hour_of_day", F.hour(F.col("detailed_timestamp")))
    keys = ["device", "hour_of_day"]
    group = Window.partitionBy(*keys)

    def median(value: str) -> Column:
        """The lower median of the group's values, each counted ``n`` times."""
        up_to = F.sum("n").over(group.orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow))
        return F.when(2 * up_to >= F.col("n_training"), F.col(value))

    values = (
        rows.groupBy(*keys, "humidity")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("n_training", F.sum("n").over(group))
        .withColumn("upper", median("humidity"))
        .withColumn("expected_humidity", F.min("upper").over(group).cast("double"))
        .withColumn("off", F.abs(F.col("humidity") - F.col("expected_humidity")))
        .withColumn("upper", median("off"))
        .withColumn("mad", F.min("upper").over(group).cast("double"))
    )
    z = F.lit(MAD_SCALE) * (F.col("humidity") - F.col("expected_humidity")) / F.greatest(
        F.col("mad"), F.lit(min_mad)
    )
    flagged = values.withColumn("robust_z", z.cast("double")).where(F.abs(F.col("robust_z")) > F.lit(threshold))
    return rows.join(flagged, [*keys, "humidity"]).select(
        "device",
        "detailed_timestamp",
        "hour_of_day",
        "humidity",
        "expected_humidity",
        "mad",
        "robust_z",
        "n_training",
    )


def humidity_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Flag cleaned readings whose humidity departs from the device's learned pattern."""
    return humidity_anomalies(Lake(spark, root).silver())


def co2_forecast(gold: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Next-week daily mean CO2 per area: linear trend plus day-of-week effect.

    Per area, the daily means of the whole history are fitted by least squares (closed form from sums), the mean residual per
    weekday is added back, and the next ``horizon_days`` days after the
    area's last day are forecast.
    """
    daily = (
        gold.where(F.col("timestamp").isNotNull() & F.col("CO2_level").isNotNull())
        .groupBy("area", F.col("timestamp").alias("day"))
        .agg(F.avg("CO2_level").alias("y"))
        .withColumn("t", F.unix_date("day").cast("double"))
    )
    fit = daily.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("t").alias("mt"),
        F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cty"),
        F.var_pop("t").alias("vt"),
        F.max("t").alias("last_t"),
    )
    fit = fit.withColumn(
        "slope", F.when(F.col("vt") > 0, F.col("cty") / F.col("vt")).otherwise(F.lit(0.0))
    ).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mt"))
    params = fit.select(F.col("area").alias("_area"), "slope", "intercept")
    resid = (
        daily.join(params, daily["area"].eqNullSafe(params["_area"]))
        .drop("_area")
        .withColumn("dow", F.dayofweek("day"))
        .groupBy("area", "dow")
        .agg(F.avg(F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("dow_effect"))
    )
    future = fit.select(
        "area",
        "slope",
        "intercept",
        "n",
        F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("step"),
        F.col("last_t"),
    ).withColumn("t", F.col("last_t") + F.col("step"))
    future = future.withColumn("forecast_date", F.date_from_unix_date(F.col("t").cast("int")))
    future = future.withColumn("dow", F.dayofweek("forecast_date"))
    effects = resid.select(F.col("area").alias("_area"), F.col("dow").alias("_dow"), "dow_effect")
    joined = future.join(
        effects,
        future["area"].eqNullSafe(effects["_area"]) & (future["dow"] == effects["_dow"]),
        "left",
    )
    return joined.select(
        "area",
        "forecast_date",
        (F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce(F.col("dow_effect"), F.lit(0.0)))
        .cast("double")
        .alias("forecast_CO2_level"),
        F.col("n").cast("bigint").alias("history_days_used"),
    )


def co2_forecast_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Forecast next-week daily mean CO2 per area from the gold table's history."""
    return co2_forecast(Lake(spark, root).gold())
