"""Ingest of raw NDJSON landing lines: decoded rows and a quarantine of unreadable lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayer.functions.json_lines import decode_lines, quarantine_lines
from lakelayer.schemas import TableSpec
from lakelayer.session import configure_session, new_run_folder
from lakelayer.sinks.tables import overwrite_partitions
from lakelayer.sources.lake import Lake
from lakelayer.sources.tables import read_table

DECODED_LINES = TableSpec(
    "landing_readings_decoded",
    "received date, file_name string, line_no int, device string, timestamp string, "
    "CO2_level bigint, humidity bigint, temperature bigint",
    partition_by=("received",),
)
LINE_QUARANTINE = TableSpec(
    "landing_line_quarantine",
    "received date, file_name string, line_no int, line string, reason string",
    partition_by=("received",),
)


def landing_json_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Decode every landing line under the declared readings schema."""
    return decode_lines(Lake(spark, root).reading_lines())


def write_line_quarantine(lines: DataFrame, path: str) -> None:
    """Write unreadable lines to the quarantine folder, by arrival day."""
    overwrite_partitions(quarantine_lines(lines), LINE_QUARANTINE, path)


def landing_lines_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the lines that are not one JSON object and return the quarantine table."""
    configure_session(spark)
    path = new_run_folder(spark, "line-quarantine")
    write_line_quarantine(Lake(spark, root).reading_lines(), path)
    return read_table(spark, LINE_QUARANTINE, path)
