"""Landing files delivered as headered CSV, read under the declared schema.

CSV has no NULL, so the options make it explicit: unquoted empty fields are
NULL, quoted empty fields (``""``) are empty text, values with a comma, a
quote or edge spaces are quoted, and spaces are never trimmed.  Nothing is
inferred, so digit-only text stays text.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from lakelayer.sources.files import scan_partitions

# Options for writing landing CSV: NULL as an empty field, empty text as
# "", quotes doubled, edge spaces kept.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
}

# Options for reading it back: an unquoted empty field is NULL and a quoted
# one is empty text; quoted values may span lines; a malformed row fails.
CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0001",  # in no text; an unquoted empty field is NULL anyway
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "mode": "FAILFAST",
}


def read_csv_days(
    spark: SparkSession, root: str, days: Iterable[dt.date], schema: str, strict: bool = False
) -> DataFrame:
    """The chosen arrival-day folders of CSV landing files, ``received`` from folder names."""
    return scan_partitions(spark, root, "received", days, "csv", schema, CSV_READ_OPTIONS, strict)
