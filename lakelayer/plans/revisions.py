"""The month and area report as it read at past month ends.

A reading is in the report from the first month end after its arrival until a better
copy of it arrives. So every chosen copy has a span of month ends. Readings are
summed per device, month and span, and only these sums are repeated for the month
ends of their span, where the device master of that day gives them their area.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayer.functions.calendar import calendar_month
from lakelayer.operators.dedup import COPY_ORDER, on_time, ordered_copy
from lakelayer.operators.devices import state_periods
from lakelayer.operators.readings import type_readings
from lakelayer.schemas import MEASURES, READING_KEY
from lakelayer.sources.lake import Lake

FIRST_REPORT, LAST_REPORT = dt.date(2024, 11, 30), dt.date(2026, 3, 31)


def chosen_copies(typed: DataFrame) -> DataFrame:
    """The first copy of every reading as of each of its arrival days, with ``since`` and ``until``.

    Readings without an event time are never reported and are left out.
    """
    order = F.struct(*ordered_copy())
    days = typed.where("detailed_timestamp is not null").groupBy(*READING_KEY, "timestamp", "received").agg(F.min(order).alias("copy"))
    so_far = Window.partitionBy(*READING_KEY).orderBy("received")
    best = days.select(
        *READING_KEY,
        "timestamp",
        F.col("received").alias("since"),
        F.lead("received").over(so_far).alias("until"),
        F.min("copy").over(so_far).alias("copy"),
    )
    return best.select("device", "timestamp", "since", "until", *[f"copy.{c}" for c in COPY_ORDER])


def month_end_reports(readings: DataFrame, feed: DataFrame, first: dt.date = FIRST_REPORT, last: dt.date = LAST_REPORT) -> DataFrame:
    """Month and area means on every month end from ``first`` to ``last``, over what had arrived by then."""
    shown = on_time(chosen_copies(type_readings(readings)))
    # The report that first shows a copy, and the first that no longer does.
    start = F.greatest(F.last_day("since"), F.lit(first))
    beyond = F.last_day(F.add_months(F.lit(last), 1))
    end = F.when(F.col("until").isNull(), beyond).otherwise(F.greatest(F.last_day("until"), F.lit(first)))
    shown = shown.select("device", calendar_month("timestamp").alias("month"), start.alias("start"), end.alias("end"), *MEASURES)
    shown = shown.where((F.col("start") < F.col("end")) & (F.col("start") <= F.lit(last)))
    sums = [x for m in MEASURES for x in (F.count(m).alias(f"n_{m}"), F.sum(m).alias(f"s_{m}"))]
    spans = shown.groupBy("device", "month", "start", "end").agg(F.count("*").alias("n_readings"), *sums)
    months = F.sequence(F.trunc("start", "month"), F.trunc(F.add_months("end", -1), "month"), F.expr("interval 1 month"))
    per_day = spans.withColumn("report_day", F.explode(F.transform(months, F.last_day))).where(F.col("report_day") <= F.lit(last))
    states = state_periods(feed).select("code", "area", "state_since", "state_until")
    in_force = (
        (F.col("device") == F.col("code"))
        & (F.col("report_day") >= F.col("state_since"))
        & (F.col("state_until").isNull() | (F.col("report_day") < F.col("state_until")))
    )
    means = [(F.sum(f"s_{m}") / F.nullif(F.sum(f"n_{m}"), F.lit(0))).cast("double").alias(f"avg_{m}") for m in MEASURES]
    reports = per_day.join(states, in_force, "left").groupBy("report_day", "month", "area")
    return reports.agg(F.sum("n_readings").alias("n_readings"), *means)


def report_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The month and area report on all month ends from November 2024 to March 2026."""
    lake = Lake(spark, root)
    return month_end_reports(lake.readings(), lake.device_feed())
