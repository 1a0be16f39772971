"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakelayer.session import new_run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """The rows written to the shared work folder and read back, so that later steps start there."""
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
