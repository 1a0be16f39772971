"""The event-time text clean-up older landing jobs applied before parsing.

It replaces every ``T`` with a space and removes every ``Z``, leaving text
such as ``2025-04-01 23:54:05.396``.  Kept for jobs that still expect that
form; ``event_instant`` parses the raw text directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cleaned_time_text(text: Column | str) -> Column:
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.regexp_replace(t, "T", " "), "Z", "")
