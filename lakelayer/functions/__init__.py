"""Column expressions: timestamp parsing, calendar arithmetic, JSON decoding."""

from lakelayer.functions.calendar import arrival_delay, calendar_month, calendar_year
from lakelayer.functions.timeparse import (
    event_instant,
    has_utc_offset,
    local_date_of,
    utc_date,
)

__all__ = [
    "arrival_delay",
    "calendar_month",
    "calendar_year",
    "event_instant",
    "has_utc_offset",
    "local_date_of",
    "utc_date",
]
