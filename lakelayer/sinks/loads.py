"""A log of the loads of a table, with copies of what the latest ones replaced.

The log lies beside the table. Copies use a few folders in turn, so a load
overwrites the copy of one that can no longer be undone.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from lakelayer.schemas import TableSpec
from lakelayer.sources.paths import child_names, join_path, read_text, write_text

# Loads that can be undone, one after the other.
KEPT_LOADS = 2


def _log(path: str) -> str:
    return join_path(f"{path.rstrip('/')}.loads", "log")


def _copy(path: str, number: int) -> str:
    return join_path(f"{path.rstrip('/')}.loads", f"replaced-{number % KEPT_LOADS}")


def _entries(spark: SparkSession, path: str) -> dict[int, set[str]]:
    """The states noted for each load: ``kept``, ``other`` and ``undone``."""
    found: dict[int, set[str]] = {}
    for name in child_names(spark, _log(path)):
        number, _, state = name.partition(".")
        found.setdefault(int(number), set()).add(state)
    return found


def _note(path: str, number: int, state: str) -> str:
    return join_path(_log(path), f"{number:08d}.{state}")


def keep_replaced(spark: SparkSession, path: str, rows: DataFrame, partitions: list) -> None:
    """Copy the rows of the partitions that a load is about to replace, and log the load."""
    number = max(_entries(spark, path), default=0) + 1
    rows.hint("rebalance").write.mode("overwrite").parquet(_copy(path, number))
    write_text(spark, _note(path, number, "kept"), json.dumps(partitions))


def log_other_change(spark: SparkSession, path: str) -> None:
    """Log a change without a copy, so that no earlier load is undone over it."""
    entries = _entries(spark, path)
    if entries and "other" not in entries[max(entries)]:
        write_text(spark, _note(path, max(entries) + 1, "other"), "")


def latest_load(spark: SparkSession, spec: TableSpec, path: str) -> tuple[int, DataFrame, list]:
    """Number, replaced rows and partitions of the latest load that is not undone."""
    entries = _entries(spark, path)
    standing = [n for n, states in entries.items() if "undone" not in states]
    latest = max(standing, default=0)
    if not latest or "kept" not in entries[latest] or latest <= max(entries) - KEPT_LOADS:
        raise ValueError(f"{spec.name}: no copy is kept of what the latest load replaced")
    rows = spark.read.schema(spec.schema).parquet(_copy(path, latest)).select(*spec.columns)
    return latest, rows, json.loads(read_text(spark, _note(path, latest, "kept")))


def log_undone(spark: SparkSession, path: str, number: int) -> None:
    write_text(spark, _note(path, number, "undone"), "")
