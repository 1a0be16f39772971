"""Grouped measures used by the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakelayer.schemas import MEASURES


def measure_means(measures: Sequence[str] = MEASURES) -> list[Column]:
    """Mean of each measure over its non-NULL values (NULL if none)."""
    return [F.avg(F.col(m)).cast("double").alias(f"avg_{m}") for m in measures]


def group_means(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Means of several measures per group; a NULL key is its own group."""
    return df.groupBy(*keys).agg(*measure_means(measures))


def group_count(df: DataFrame, keys: Sequence[str | Column], name: str = "n_rows") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*columns).distinct()


def exists_any(df: DataFrame, condition: Column, name: str = "exists") -> DataFrame:
    """One row telling whether any row meets ``condition`` (NULL counts as false).

    Files are read a few at a time, more in each step, and the first match ends the scan.
    """
    found = bool(df.where(condition).select(F.lit(True)).take(1))
    return df.sparkSession.createDataFrame([(found,)], f"`{name}` boolean")


def row_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: rows and distinct whole rows (NULL equal to NULL).

    Two aggregations: exact repeats collapse map-side first, so a key with
    many repeated copies never travels as one large group.
    """
    everything = df.columns
    per_row = df.groupBy(*everything).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.groupBy(*keys).agg(
        F.sum("_n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_versions"),
    )
