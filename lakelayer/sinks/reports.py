"""Dated CSV reports."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakelayer.sources.paths import join_path

# Writer options that keep CSV text faithful: a header line, and leading or
# trailing spaces kept instead of trimmed.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_folder(root: str, run_date: dt.date | str | None = None) -> str:
    """``<root>/<run date>``; the run date defaults to today."""
    day = run_date or dt.date.today()
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return join_path(root, text)


def write_csv_report(
    df: DataFrame,
    root: str,
    run_date: dt.date | str | None = None,
    mode: str = "overwrite",
    options: Mapping[str, str] | None = None,
    single_file: bool = True,
) -> str:
    """Write the report as CSV under a folder named for the run date.

    One file with a header by default; a same-day rerun replaces the folder.
    The single file comes from one final exchange into one partition, so the
    aggregation before it still runs in parallel.
    """
    folder = report_folder(root, run_date)
    data = df.repartition(1) if single_file else df
    data.write.mode(mode).options(**{**CSV_WRITE_OPTIONS, **dict(options or {})}).csv(folder)
    return folder
