"""Parse the event time text that devices send.

Accepted text: a date, ``T`` or one space, ``hh:mm:ss``, an optional fraction
of 1 to 6 digits and an optional ``Z`` or ``+hh:mm``/``-hh:mm`` offset.  Text
without a zone is UTC.  Anything else, impossible dates included, gives NULL
instead of failing the job (Spark's ANSI mode would raise on ``to_timestamp``).

The result is an instant and does not depend on the session time zone: the
offset is always made explicit before parsing, and the UTC date is computed
from the epoch, not from the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of accepted event times: date, separator, time, fraction, zone.
EVENT_TIME_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
)
_OFFSET_PATTERN = r"[+-]\d{2}:\d{2}$"
_MICROS_PER_DAY = 86_400_000_000


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_instant(text: Column | str) -> Column:
    """The instant written in ``text``, or NULL if the text is not a valid event time.

    One anchored regular expression validates the shape; the text is then
    parsed with a fixed pattern after the separator becomes a space and a
    missing zone becomes ``Z``, so the result never depends on the session
    time zone.  Impossible dates and times fail the parse and give NULL.
    """
    t = _as_col(text)
    zoned = t.endswith("Z") | (F.substring(t, -3, 1) == F.lit(":")) & F.substring(t, -6, 1).isin("+", "-")
    spaced = F.translate(t, "T", " ")
    normalized = F.when(zoned, spaced).otherwise(F.concat(spaced, F.lit("Z")))
    parsed = F.try_to_timestamp(normalized, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))
    return F.when(t.rlike(EVENT_TIME_PATTERN), parsed)


def whole_steps(micros: Column, step: int) -> Column:
    """How many whole steps fit, rounded down, in integers: doubles are too coarse in far years."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(step)), F.lit(step))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_as_col(instant))
    return F.date_from_unix_date(whole_steps(micros, _MICROS_PER_DAY).cast("int"))


def has_utc_offset(text: Column | str) -> Column:
    """True when the text ends in an explicit ``+hh:mm``/``-hh:mm`` offset."""
    return _as_col(text).rlike(_OFFSET_PATTERN)


def local_date_of(text: Column | str) -> Column:
    """The calendar date as written in a valid event time text."""
    return F.try_to_date(F.regexp_extract(_as_col(text), EVENT_TIME_PATTERN, 1), "yyyy-MM-dd")
