"""File sources: NDJSON, Parquet, CSV or any Spark format, optionally partition-scoped.

Readers always take a declared schema when one is known: schema inference
costs a pass over the data, and inferred types drift (digit-only text becomes
a number, a NULL-only column becomes a string).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakelayer.sources.paths import partition_folder, path_exists


class MissingPartitionError(FileNotFoundError):
    """A requested partition folder does not exist and the read is strict."""


def _schema(schema: StructType | str | None) -> StructType | None:
    if schema is None or isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema)


def scan(
    spark: SparkSession,
    path: str | list[str],
    fmt: str = "parquet",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read files of any Spark format with the given reader options."""
    reader = spark.read.format(fmt)
    declared = _schema(schema)
    if declared is not None:
        reader = reader.schema(declared)
    if options:
        reader = reader.options(**dict(options))
    return reader.load(path)


def scan_json(spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str) -> DataFrame:
    """A folder of NDJSON files; with a schema, undeclared fields are dropped."""
    return scan(spark, path, "json", schema, options)


def scan_parquet(spark: SparkSession, path: str, schema: StructType | str | None = None, **options: str) -> DataFrame:
    return scan(spark, path, "parquet", schema, options)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], _schema(schema))


def scan_partitions(
    spark: SparkSession,
    root: str,
    column: str,
    values: Iterable[object],
    fmt: str = "json",
    schema: StructType | str | None = None,
    options: Mapping[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read only the named ``column=value`` folders under ``root``.

    The partition column is discovered from folder names through ``basePath``.
    A requested value without a folder adds no rows, or raises
    ``MissingPartitionError`` when ``strict``.  When no folder exists at all
    the result is empty and carries the declared schema.
    """
    wanted = [partition_folder(root, column, v) for v in dict.fromkeys(values)]
    present = [p for p in wanted if path_exists(spark, p)]
    missing = [p for p in wanted if p not in present]
    if strict and missing:
        raise MissingPartitionError(f"partition folders not found: {missing}")
    declared = _schema(schema)
    if not present:
        if declared is None:
            raise MissingPartitionError(
                "no requested partition exists and no schema was declared"
            )
        return empty_frame(spark, declared)
    opts = {"basePath": root, **dict(options or {})}
    return scan(spark, present, fmt, declared, opts)
