"""Single building blocks of the pipeline, each run on its own over a lake folder.

These expose one operator at a time (a scan, a projection, a window, a
parse) on the real tables, so each can be inspected, timed and explained
separately from the jobs that compose them.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.functions.calendar import arrival_delay, calendar_month
from lakelayer.functions.legacy_text import cleaned_time_text
from lakelayer.functions.timeparse import event_instant, utc_date
from lakelayer.operators.aggregates import distinct_values as distinct_rows
from lakelayer.operators.aggregates import group_means
from lakelayer.operators.dedup import RANK_COL, keep_first, on_time, rank_all_rows
from lakelayer.operators.devices import device_master
from lakelayer.operators.enrich import enrich_readings
from lakelayer.operators.readings import type_readings
from lakelayer.plans.jobs import JobRunner
from lakelayer.plans.pipeline import LayerPaths, upsert_device_master
from lakelayer.schemas import DEVICE_FEED_DDL, GOLD, GOLD_DDL, SILVER, SILVER_DDL, TableSpec
from lakelayer.session import configure_session, new_run_folder
from lakelayer.sinks.tables import create_table
from lakelayer.sources.files import scan_parquet as read_parquet_files
from lakelayer.sources.lake import Lake
from lakelayer.sources.tables import read_table

SQL_DIR = Path(__file__).parent / "sql"


def scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    """Landed device rows read from Parquet under their declared schema."""
    configure_session(spark)
    return read_parquet_files(spark, Lake(spark, root).path("device_feed"), DEVICE_FEED_DDL)


def write_create(spark: SparkSession, root: str) -> DataFrame:
    """Create a new silver table, partitioned by event date, from stored silver rows."""
    paths = LayerPaths(new_run_folder(spark, "create"))
    create_table(Lake(spark, root).silver(), SILVER, paths.silver)
    return read_table(spark, SILVER, paths.silver)


def project(spark: SparkSession, root: str) -> DataFrame:
    """Select, rename, reorder and drop: silver rows in the report's input shape."""
    silver = Lake(spark, root).silver()
    return silver.select(
        F.col("timestamp").alias("event_date"), "device", "humidity", "CO2_level", "temperature"
    ).drop("temperature")


def derive_columns(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings with their arrival delay and calendar month added."""
    typed = type_readings(Lake(spark, root).readings())
    return typed.withColumns(
        {
            "delay_days": arrival_delay("received", "timestamp"),
            "month": calendar_month("timestamp"),
        }
    )


def filter_late(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings received at most one calendar day after their event date."""
    return on_time(type_readings(Lake(spark, root).readings()))


def enrich_left_join(spark: SparkSession, root: str) -> DataFrame:
    """Stored silver rows with month and current device attributes (gold rows)."""
    lake = Lake(spark, root)
    return enrich_readings(lake.silver(), device_master(lake.device_feed()))


def group_avg(spark: SparkSession, root: str) -> DataFrame:
    """Means of the three measures per month and area of gold, without writing."""
    return group_means(Lake(spark, root).gold(), ["month", "area"])


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """The arrival days present in the stored silver table."""
    return distinct_rows(Lake(spark, root).silver(), ["received"])


def rank_rows_query(spark: SparkSession, root: str) -> DataFrame:
    """Typed readings numbered within their (device, instant) key in copy order."""
    ranked = rank_all_rows(type_readings(Lake(spark, root).readings()))
    return ranked.withColumnRenamed(RANK_COL, "row_num")


def dedup_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """The first copy of every (device, instant) key, before any lateness test."""
    return keep_first(type_readings(Lake(spark, root).readings()))


def parse_date(spark: SparkSession, root: str) -> DataFrame:
    """Each landing reading's event time text and its UTC event date."""
    readings = Lake(spark, root).readings()
    return readings.select("device", "timestamp", utc_date(event_instant("timestamp")).alias("event_date"))


def regex_replace(spark: SparkSession, root: str) -> DataFrame:
    """Each landing reading's event time text with ``T`` made a space and ``Z`` removed."""
    readings = Lake(spark, root).readings()
    return readings.select("device", "timestamp", cleaned_time_text("timestamp").alias("cleaned"))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Each landing reading's event time text and the instant it denotes."""
    readings = Lake(spark, root).readings()
    return readings.select("device", "timestamp", event_instant("timestamp").alias("detailed_timestamp"))


def scan_side_table(spark: SparkSession, root: str) -> DataFrame:
    """A SQL transform that joins the batch with a second table of the same environment.

    The device master is written to the environment first; the gold SQL then
    reads it by name beside the extracted silver rows.
    """
    configure_session(spark)
    paths = LayerPaths(new_run_folder(spark, "side-table"))
    upsert_device_master(spark, Lake(spark, root).device_feed(), paths)
    spec = {
        "env": "lake",
        "extract": {"format": "parquet", "load": Lake(spark, root).path("silver_prior"), "schema": SILVER_DDL},
        "transform": {
            "sql": str(SQL_DIR / "gold_enrichment.sql"),
            "inputs": {
                "devices": {
                    "format": "parquet",
                    "load": paths.device_master,
                    "schema": "code string, type string, area string, customer string",
                }
            },
        },
        "load": {
            "format": "table",
            "mode": "overwrite",
            "load_path": paths.gold,
            "partitions": list(GOLD.partition_by),
            "schema": GOLD_DDL,
        },
    }
    JobRunner(spec).run(spark)
    return read_table(spark, GOLD, paths.gold)


def transform_identity(spark: SparkSession, root: str) -> DataFrame:
    """A spec without a transform: landed device rows loaded unchanged into a table."""
    configure_session(spark)
    out = new_run_folder(spark, "identity")
    spec = {
        "env": "lake",
        "extract": {"format": "parquet", "load": Lake(spark, root).path("device_feed"), "schema": DEVICE_FEED_DDL},
        "load": {
            "format": "table",
            "mode": "overwrite",
            "load_path": f"{out}/{{ENV}}/landing/devices",
            "partitions": ["landed"],
            "schema": DEVICE_FEED_DDL,
        },
    }
    path = JobRunner(spec).run(spark)
    return read_table(spark, TableSpec("devices", DEVICE_FEED_DDL, partition_by=("landed",)), path)


