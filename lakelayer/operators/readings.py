"""Typing of landing readings into the bronze shape."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayer.functions.timeparse import event_instant, utc_date
from lakelayer.schemas import BRONZE


def type_readings(landing: DataFrame, text_col: str = "timestamp", keep: Sequence[str] = ()) -> DataFrame:
    """Landing readings to bronze rows.

    ``detailed_timestamp`` is the instant written in the raw ``timestamp`` text
    (NULL when it does not parse) and ``timestamp`` becomes its UTC date, so the
    event date is always a function of the instant.  Device, measures and
    arrival day pass through unchanged; the device code is not trimmed.  ``keep``
    names further columns to pass through.
    """
    # The instant is computed in its own projection; Catalyst keeps it there
    # rather than inlining the parse twice into the date below.
    with_instant = landing.select(
        F.col("CO2_level").cast("bigint").alias("CO2_level"),
        F.col("device"),
        F.col("humidity").cast("bigint").alias("humidity"),
        F.col("temperature").cast("bigint").alias("temperature"),
        event_instant(F.col(text_col)).alias("detailed_timestamp"),
        F.col("received").cast("date").alias("received"),
        *keep,
    )
    return with_instant.withColumn("timestamp", utc_date("detailed_timestamp")).select(*BRONZE.columns, *keep)
