"""Spec-driven jobs over a lake folder: a SQL transform, custom code, and up-front validation."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.operators.dedup import silver_keep
from lakelayer.operators.readings import type_readings
from lakelayer.plans.jobs import JobRunner, SpecError, parse_spec
from lakelayer.schemas import BRONZE_DDL, DEVICE_FEED_DDL, LANDING_READINGS_DDL, SILVER_DDL
from lakelayer.session import configure_session, new_run_folder
from lakelayer.sources.file_facts import parquet_files
from lakelayer.sources.tables import read_table
from lakelayer.schemas import TableSpec

SQL_DIR = Path(__file__).parent / "sql"
COVERAGE_SQL = SQL_DIR / "arrival_day_device_coverage.sql"
COVERAGE_DDL = "received date, n_rows bigint, n_known_device bigint, n_devices bigint"


def coverage_spec(root: str, out: str) -> dict:
    """Readings per arrival day with device coverage, written as a table by arrival day."""
    return {
        "env": "lake",
        "extract": {"format": "parquet", "load": f"{root}/readings.parquet", "schema": LANDING_READINGS_DDL},
        "transform": {
            "sql": str(COVERAGE_SQL),
            "inputs": {
                "devices": {"format": "parquet", "load": f"{root}/device_feed.parquet", "schema": DEVICE_FEED_DDL}
            },
        },
        "load": {
            "format": "table",
            "mode": "overwrite",
            "load_path": f"{out}/{{ENV}}/reports/arrival_day_device_coverage",
            "partitions": [],
            "schema": COVERAGE_DDL,
        },
    }


def sql_transform_job(spark: SparkSession, root: str) -> DataFrame:
    """Run a user SQL file over the extracted readings with the device rows bound by name."""
    configure_session(spark)
    out = new_run_folder(spark, "sql-job")
    runner = JobRunner(coverage_spec(root, out))
    path = runner.run(spark)
    return read_table(spark, TableSpec("coverage", COVERAGE_DDL), path)


def bronze_rebuild_spec(root: str, out: str, options: dict[str, str]) -> dict:
    """All landing readings typed into one bronze table without partitions, written with the given options."""
    return {
        "env": "lake",
        "extract": {"format": "parquet", "load": f"{root}/readings.parquet", "schema": LANDING_READINGS_DDL},
        "transform": {"sql": str(SQL_DIR / "bronze_samples.sql")},
        "load": {
            "format": "table",
            "mode": "overwrite",
            "load_path": f"{out}/{{ENV}}/bronze/samples",
            "partitions": [],
            "options": options,
            "schema": BRONZE_DDL,
        },
    }


def load_writer_options(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild bronze as gzip files of at most 10,000 rows and describe the files that were stored."""
    configure_session(spark)
    spec = bronze_rebuild_spec(root, new_run_folder(spark, "writer-options"), {"compression": "gzip", "maxRecordsPerFile": "10000"})
    files = parquet_files(spark, JobRunner(spec).run(spark))
    return files.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        F.count_if(F.col("n_rows") > 0).alias("n_files"),
        F.coalesce(F.max("n_rows"), F.lit(0)).alias("max_file_rows"),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(F.collect_set("compression")))), ",").alias("compression"),
    )


class SilverFromLanding(JobRunner):
    """A job with its own transform code: the silver keep rule applied in Python."""

    def transform(self, spark: SparkSession, batch: DataFrame) -> DataFrame:
        return silver_keep(type_readings(batch))


def custom_transform_job(spark: SparkSession, root: str) -> DataFrame:
    """Extract and load from a spec, with the transform supplied as code."""
    configure_session(spark)
    out = new_run_folder(spark, "custom-job")
    spec = {
        "env": "lake",
        "extract": {"format": "parquet", "load": f"{root}/readings.parquet", "schema": LANDING_READINGS_DDL},
        "load": {
            "format": "table",
            "mode": "overwrite",
            "load_path": f"{out}/{{ENV}}/silver/samples",
            "partitions": ["timestamp"],
            "schema": SILVER_DDL,
        },
    }
    path = SilverFromLanding(spec).run(spark)
    return read_table(spark, TableSpec("silver", SILVER_DDL, partition_by=("timestamp",)), path)


def _bad_specs(root: str, out: str) -> dict[str, tuple[dict, list]]:
    good = coverage_spec(root, out)
    dated = dict(good, extract={k: v for k, v in good["extract"].items() if k != "source_partition"})
    no_sql = dict(good, transform={"inputs": {}})
    bad_mode = dict(good, load=dict(good["load"], mode="upsert_all"))
    bad_sink = dict(good, load=dict(good["load"], format="xlsx"))
    return {
        "valid": (good, []),
        "dates_without_source_partition": (dated, [dt.date(2026, 1, 10)]),
        "transform_without_sql": (no_sql, []),
        "unknown_table_mode": (bad_mode, []),
        "unknown_sink_format": (bad_sink, []),
    }


def spec_validation_errors(spark: SparkSession, root: str) -> DataFrame:
    """Validate one good and four bad specs before reading data; run only the good one.

    One row per spec: whether it was accepted, the error raised up front, and
    the rows the accepted job loaded.
    """
    configure_session(spark)
    out = new_run_folder(spark, "spec-check")
    rows = []
    for name, (spec, dates) in _bad_specs(root, out).items():
        try:
            runner = JobRunner(parse_spec(spec, dates), dates)
        except SpecError as err:
            rows.append((name, False, str(err), None))
            continue
        path = runner.run(spark)
        loaded = read_table(spark, TableSpec("coverage", COVERAGE_DDL), path)
        rows.append((name, True, None, loaded.agg(F.sum("n_rows")).first()[0]))
    return spark.createDataFrame(
        rows, "spec_name string, accepted boolean, error string, rows_loaded bigint"
    )
