"""Calendar arithmetic on event and arrival dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def arrival_delay(arrival: Column | str = "received", event: Column | str = "timestamp") -> Column:
    """Signed number of calendar days from the event date to the arrival day.

    Calendar days, not hours: a reading from 00:01 that arrives at the end of
    the next day has a delay of 1.  NULL when either date is NULL.
    """
    return F.datediff(_as_col(arrival), _as_col(event))


def calendar_month(date: Column | str) -> Column:
    """Month number 1-12 with no year, so the same month of different years pools."""
    return F.month(_as_col(date)).cast("int")


def calendar_year(date: Column | str) -> Column:
    return F.year(_as_col(date)).cast("int")
