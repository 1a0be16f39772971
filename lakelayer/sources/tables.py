"""Stored layer tables: partitioned Parquet folders read under their declared schema.

Reading with the declared schema keeps partition values intact: a string made
of digits stays a string, NULL comes back as NULL rather than the placeholder
folder name, and columns return in the table's own order instead of with the
partition columns moved to the end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.schemas import TableSpec
from lakelayer.sources.files import empty_frame
from lakelayer.sources.paths import child_names, has_data_files, partition_path, path_exists, unmarked_text


def _scan(spark: SparkSession, spec: TableSpec, path: str, *folders: str) -> DataFrame:
    df = spark.read.schema(spec.schema).option("basePath", path).parquet(*folders)
    return df.withColumns({c: unmarked_text(F.col(c)) for c in spec.text_partitions}).select(*spec.columns)


def read_table(spark: SparkSession, spec: TableSpec, path: str) -> DataFrame:
    """The current contents of a stored table; empty with its schema if it has no files."""
    if not has_data_files(spark, path):
        return empty_frame(spark, spec.schema)
    return _scan(spark, spec, path, path)


def partition_filter(column: str, values: Iterable[object]) -> Column:
    """``column IN (values)``, with NULL matched explicitly; prunes partition folders."""
    vals = list(dict.fromkeys(values))
    non_null = [v for v in vals if v is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    if len(non_null) != len(vals):
        cond = cond | F.col(column).isNull()
    return cond


def read_partition_dirs(
    spark: SparkSession, spec: TableSpec, path: str, values: Iterable[tuple]
) -> DataFrame:
    """Rows of the named partitions, listing only their folders.

    ``values`` are tuples for the leading partition columns (a full partition
    or a prefix such as the month of a month/area table).  Only those
    folders are listed, so the cost does not grow with the table's other
    partitions.  Absent partitions add nothing.
    """
    wanted = list(dict.fromkeys(tuple(v) for v in values))
    if not wanted:
        return empty_frame(spark, spec.schema)
    width = len(wanted[0])
    cols = list(spec.partition_by[:width])
    # One listing of the first level tells most absent partitions without a call for each.
    first_level = child_names(spark, path)
    wanted = [v for v in wanted if partition_path("", cols[:1], v[:1]).lstrip("/") in first_level]
    present = [partition_path(path, cols, v) for v in wanted]
    if width > 1:
        present = [folder for folder in present if path_exists(spark, folder)]
    if not present:
        return empty_frame(spark, spec.schema)
    df = _scan(spark, spec, path, *present)
    for i, c in enumerate(cols):
        df = df.where(partition_filter(c, {v[i] for v in wanted}))
    return df


def read_table_partitions(
    spark: SparkSession, spec: TableSpec, path: str, column: str, values: Iterable[object]
) -> DataFrame:
    """Only the rows of the named partition values; absent values add nothing.

    For the leading partition column only the named folders are listed;
    for any other column the partition filter prunes after listing.
    """
    values = list(values)
    if spec.partition_by and spec.partition_by[0] == column:
        return read_partition_dirs(spark, spec, path, [(v,) for v in values])
    return read_table(spark, spec, path).where(partition_filter(column, values))
