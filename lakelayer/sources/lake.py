"""A lake folder: landing data and stored layer tables, one Parquet file set each.

Every table is read under its declared schema.  The folder holds:

``readings``       decoded landing readings with their arrival day
``reading_lines``  raw NDJSON landing lines not yet decoded
``device_feed``    landed device master rows with their landed day
``bronze_prior``, ``silver_prior``, ``gold_prior``
                   the layer tables a restarted job finds on disk
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayer.schemas import (
    BRONZE_DDL,
    DEVICE_FEED_DDL,
    GOLD_DDL,
    LANDING_LINES_DDL,
    LANDING_READINGS_DDL,
    SILVER_DDL,
)
from lakelayer.session import configure_session
from lakelayer.sources.paths import join_path

TABLE_SCHEMAS = {
    "readings": LANDING_READINGS_DDL,
    "reading_lines": LANDING_LINES_DDL,
    "device_feed": DEVICE_FEED_DDL,
    "bronze_prior": BRONZE_DDL,
    "silver_prior": SILVER_DDL,
    "gold_prior": GOLD_DDL,
}


class Lake:
    """Typed access to the tables of one lake folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return join_path(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self.path(name))

    def readings(self) -> DataFrame:
        return self.table("readings")

    def reading_lines(self) -> DataFrame:
        return self.table("reading_lines")

    def device_feed(self) -> DataFrame:
        return self.table("device_feed")

    def bronze(self) -> DataFrame:
        return self.table("bronze_prior")

    def silver(self) -> DataFrame:
        return self.table("silver_prior")

    def gold(self) -> DataFrame:
        return self.table("gold_prior")
