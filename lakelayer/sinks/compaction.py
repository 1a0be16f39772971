"""Fewer, larger files for old partitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from lakelayer.schemas import TableSpec
from lakelayer.sinks.tables import finish_publishes, replace_with_same_rows
from lakelayer.sources.paths import join_path, listed_partitions
from lakelayer.sources.tables import read_partition_dirs

SMALL_FILE_BYTES = 8 << 20


def compact_partitions(
    spark: SparkSession, spec: TableSpec, path: str, before: dt.date, staging: str, partitions_at_once: int = 1000
) -> list[tuple]:
    """Rewrite partitions of days before ``before`` that hold several small files; return them.

    The table's leading partition column is a date; the partition without one is
    never old. Rows stay as they are, sorted by the table's ``sort_by`` columns
    within each file. All other partitions keep their files. Partitions are taken
    in groups, which bounds the staged copy. A run that was cut off is finished by
    the next job on the table, and a repeated run finds nothing left to do.
    """
    finish_publishes(spark, spec, path)
    old = [
        values
        for values, files in listed_partitions(spark, spec, path).items()
        if values[0] is not None and values[0] < before and sum(size < SMALL_FILE_BYTES for _, size in files) > 1
    ]
    for k in range(0, len(old), partitions_at_once):
        group = old[k : k + partitions_at_once]
        rows = read_partition_dirs(spark, spec, path, group)
        replace_with_same_rows(spark, spec, path, rows, group, join_path(staging, str(k)))
    return old
