"""Pipeline jobs run over a lake folder, writing into a fresh environment.

Each job reads the lake folder's landing data or stored tables, writes its
layer tables under a new folder in the session's shared work folder
(``spark.checkpoint.dir``) and returns the written table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakelayer.operators.devices import repaired_codes
from lakelayer.operators.readings import type_readings
from lakelayer.plans.pipeline import (
    SILVER_REJECTS,
    LayerPaths,
    build_gold_as_of,
    first_load_silver,
    full_refresh,
    monthly_area_means,
    read_device_master,
    upsert_device_master,
    write_silver_rejects,
)
from lakelayer.schemas import GOLD, GOLD_AS_OF, SILVER, struct_of
from lakelayer.session import configure_session, new_run_folder
from lakelayer.sinks.reports import write_csv_report
from lakelayer.sinks.tables import create_table
from lakelayer.sources.lake import Lake
from lakelayer.sources.tables import read_table
from lakelayer.operators.aggregates import group_means

# The report's run date; its folder name, not its content.
REPORT_RUN_DATE = dt.date(2026, 3, 10)

REPORT_LABELED_DDL = (
    "month int, area string, avg_CO2_level double, avg_humidity double, avg_temperature double"
)
REPORT_UNLABELED_DDL = "avg_CO2_level double, avg_humidity double, avg_temperature double"


def fresh_environment(spark: SparkSession, label: str) -> LayerPaths:
    configure_session(spark)
    return LayerPaths(new_run_folder(spark, label))


def monthly_area_means_query(spark: SparkSession, root: str) -> DataFrame:
    """Month and area means over deduplicated, on-time, enriched readings, in one pass."""
    lake = Lake(spark, root)
    return monthly_area_means(lake.readings(), lake.device_feed())


def silver_samples_first_load(spark: SparkSession, root: str) -> DataFrame:
    """Build silver from every typed landing reading with no prior table."""
    paths = fresh_environment(spark, "silver-first-load")
    first_load_silver(spark, type_readings(Lake(spark, root).readings()), paths)
    return read_table(spark, SILVER, paths.silver)


def silver_rejects_query(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine the readings silver does not keep and return the quarantine table."""
    paths = fresh_environment(spark, "silver-rejects")
    write_silver_rejects(spark, type_readings(Lake(spark, root).readings()), paths)
    return read_table(spark, SILVER_REJECTS, paths.silver_rejects)


def device_master_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Fold every landed device row into a new device master and return it."""
    paths = fresh_environment(spark, "device-master")
    upsert_device_master(spark, Lake(spark, root).device_feed(), paths)
    return read_device_master(spark, paths)


def full_refresh_query(spark: SparkSession, root: str) -> DataFrame:
    """Build master, bronze, silver and gold from the whole landing zone; return gold."""
    paths = fresh_environment(spark, "full-refresh")
    lake = Lake(spark, root)
    full_refresh(spark, lake.readings(), lake.device_feed(), paths)
    return read_table(spark, GOLD, paths.gold)


def gold_code_repair(spark: SparkSession, root: str) -> DataFrame:
    """Build all layers from readings whose damaged device codes were repaired, and return gold."""
    lake = Lake(spark, root)
    paths = fresh_environment(spark, "code-repair")
    full_refresh(spark, repaired_codes(lake.readings(), lake.device_feed()), lake.device_feed(), paths)
    return read_table(spark, GOLD, paths.gold)


def gold_attributes_in_force(spark: SparkSession, root: str) -> DataFrame:
    """Build gold with the device attributes in force on each event day and return it."""
    paths = fresh_environment(spark, "gold-as-of")
    lake = Lake(spark, root)
    build_gold_as_of(spark, lake.silver(), lake.device_feed(), paths)
    return read_table(spark, GOLD_AS_OF, paths.gold)


def _report(spark: SparkSession, root: str, labeled: bool, run_date: dt.date | None) -> DataFrame:
    paths = fresh_environment(spark, "report")
    report = group_means(Lake(spark, root).gold(), ["month", "area"])
    ddl = REPORT_LABELED_DDL
    if not labeled:
        report = report.drop("month", "area")
        ddl = REPORT_UNLABELED_DDL
    folder = write_csv_report(report, paths.reports, run_date or REPORT_RUN_DATE)
    return (
        spark.read.schema(struct_of(ddl))
        .options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", nullValue="\u0001", emptyValue="")
        .csv(folder)
    )


def avg_report(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """Save the labeled month and area report as a dated CSV and return what was saved."""
    return _report(spark, root, True, run_date)


def avg_report_unlabeled(spark: SparkSession, root: str, run_date: dt.date | None = None) -> DataFrame:
    """The report in its original three-column shape, saved and read back."""
    return _report(spark, root, False, run_date)


def partition_value_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write gold partitioned by month and area to a new table and read it back intact."""
    paths = fresh_environment(spark, "roundtrip")
    create_table(Lake(spark, root).gold(), GOLD, paths.gold)
    return read_table(spark, GOLD, paths.gold)
