"""Device master: one current state per code, folded from landed device rows.

Landed days apply in ascending order and each day upserts on ``code``, a later
day replacing every attribute (NULLs included).  Exact repeats within a day
count once.  A code with two or more different rows on one landed day is
rejected for that day: those rows go to the conflict output and the code
keeps its state from earlier days.  Text is kept exactly as landed.

The fold is two aggregations, not a loop over days: the state of a code is
its row from the latest landed day on which it has exactly one distinct row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelayer.schemas import DEVICE_MASTER

ATTRIBUTES = ("type", "area", "customer")


def _day_versions(feed: DataFrame) -> DataFrame:
    """Distinct rows per (code, landed), NULL equal to NULL, with their count."""
    distinct_rows = feed.where(F.col("code").isNotNull()).select(
        "code", *ATTRIBUTES, "landed"
    ).distinct()
    return distinct_rows.groupBy("code", "landed").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.first(F.struct(*ATTRIBUTES)).alias("row"),
    )


def feed_conflicts(feed: DataFrame) -> DataFrame:
    """(code, landed) pairs carrying two or more different rows, with their number."""
    return (
        _day_versions(feed)
        .where(F.col("n_versions") > 1)
        .select("code", "landed", F.col("n_versions").cast("bigint").alias("n_versions"))
    )


def conflicting_rows(feed: DataFrame) -> DataFrame:
    """The distinct device rows of rejected code-days."""
    rejected = feed_conflicts(feed).select("code", "landed")
    return (
        feed.where(F.col("code").isNotNull())
        .select("code", *ATTRIBUTES, "landed")
        .distinct()
        .join(rejected, ["code", "landed"], "left_semi")
    )


def latest_states(feed: DataFrame) -> DataFrame:
    """Each code's row from its latest landed day with exactly one distinct row, plus that day."""
    single = _day_versions(feed).where(F.col("n_versions") == 1)
    return single.groupBy("code").agg(
        F.max_by(F.col("row"), F.col("landed")).alias("row"),
        F.max("landed").alias("landed"),
    ).select("code", *[F.col(f"row.{a}").alias(a) for a in ATTRIBUTES], "landed")


def device_master(feed: DataFrame) -> DataFrame:
    """The current device master from all landed device rows."""
    return latest_states(feed).select(*DEVICE_MASTER.columns)


def repaired_codes(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """Readings with damaged device codes traced back to the code that they stand for.

    A text that is no code becomes the one code that equals it without regard to
    leading and trailing spaces and to the case of A-Z. With no such code, or
    several, it stays as sent.
    """
    plain = lambda c: F.translate(F.trim(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    known = feed.where("code is not null").groupBy(plain(F.col("code")).alias("_plain")).agg(F.collect_set("code").alias("_codes"))
    device = F.when(
        (F.size("_codes") == 1) & ~F.array_contains("_codes", F.col("device")), F.element_at("_codes", 1)
    ).otherwise(F.col("device"))
    joined = readings.join(known, plain(F.col("device")) == F.col("_plain"), "left")
    return joined.withColumn("device", device).select(*readings.columns)


def state_periods(feed: DataFrame) -> DataFrame:
    """Every state a code has had, from ``state_since`` up to, but not including, ``state_until``.

    Each landed day with exactly one distinct row starts a state. The current
    state has no end.
    """
    single = _day_versions(feed).where(F.col("n_versions") == 1)
    following = F.lead("landed").over(Window.partitionBy("code").orderBy("landed"))
    return single.select(
        "code",
        *[F.col(f"row.{a}").alias(a) for a in ATTRIBUTES],
        F.col("landed").alias("state_since"),
        following.alias("state_until"),
    )


def attribute_history(feed: DataFrame) -> DataFrame:
    """Per code: landed days, distinct attribute versions, first and last landed day."""
    rows = feed.where(F.col("code").isNotNull())
    # NULL-safe distinct count of the attribute triple: count distinct
    # struct values with a NULL marker per field so NULL equals NULL.
    version = F.struct(
        *[
            part
            for a in ATTRIBUTES
            for part in (F.col(a).isNull().alias(f"{a}_null"), F.coalesce(F.col(a), F.lit("")).alias(a))
        ]
    )
    return rows.groupBy("code").agg(
        F.count_distinct("landed").alias("n_days"),
        F.count_distinct(version).alias("n_versions"),
        F.min("landed").alias("first_landed"),
        F.max("landed").alias("last_landed"),
    )
