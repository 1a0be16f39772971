"""The month and area report from stored sums, so that a load doesn't cost a scan of all of gold.

Gold is partitioned by what the report groups by. The sums of every partition are
stored with a digest of its file names. A load gives the partitions that it
rewrites new files, and only those are read again. So it doesn't matter which job
changed gold, or how many did.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.plans.pipeline import LayerPaths
from lakelayer.schemas import GOLD, MEASURES, TableSpec
from lakelayer.session import configure_session
from lakelayer.sinks.reports import write_csv_report
from lakelayer.sinks.tables import finish_publishes, overwrite_table
from lakelayer.sources.paths import listed_partitions
from lakelayer.sources.tables import read_partition_dirs, read_table


def _sums_table(gold: TableSpec) -> TableSpec:
    parts = [f"{c} {gold.schema[c].dataType.simpleString()}" for c in gold.partition_by]
    measures = [f"n_{m} bigint, s_{m} bigint" for m in MEASURES]
    return TableSpec(f"{gold.name}_sums", ", ".join([*parts, "files string", *measures]))


def renew_sums(spark: SparkSession, paths: LayerPaths, gold: TableSpec = GOLD) -> list[tuple]:
    """Bring the stored sums up to date with gold; return the partitions that were read."""
    configure_session(spark)
    finish_publishes(spark, gold, paths.gold)
    table, parts = _sums_table(gold), list(gold.partition_by)
    files = {
        values: hashlib.sha256("\n".join(sorted(name for name, _ in found)).encode()).hexdigest()
        for values, found in listed_partitions(spark, gold, paths.gold).items()
    }
    stored = read_table(spark, table, paths.report_sums)
    known = {tuple(r)[:-1]: r.files for r in stored.select(*parts, "files").collect()}
    changed = [values for values, digest in files.items() if known.get(values) != digest]
    if not changed and len(known) == len(files):
        return []
    # Both lists have one row per partition.
    digests = spark.createDataFrame([(*v, d) for v, d in files.items()], table.schema[: len(parts) + 1])
    digests = digests.toDF(*[f"_{c}" for c in parts], "_files")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in parts])
    sums = [x for m in MEASURES for x in (F.count(m).alias(f"n_{m}"), F.sum(m).alias(f"s_{m}"))]
    fresh = read_partition_dirs(spark, gold, paths.gold, changed).groupBy(*parts).agg(*sums)
    fresh = fresh.join(digests, same).withColumnRenamed("_files", "files").select(*table.columns)
    kept = stored.join(digests, same & (F.col("files") == F.col("_files")), "left_semi")
    overwrite_table(kept.unionByName(fresh), table, paths.report_sums, paths.staging("sums", uuid.uuid4().hex[:12]))
    return changed


def report_from_sums(spark: SparkSession, paths: LayerPaths, gold: TableSpec = GOLD) -> DataFrame:
    """Means per calendar month and area from the stored sums."""
    sums = read_table(spark, _sums_table(gold), paths.report_sums)
    means = [(F.sum(f"s_{m}") / F.nullif(F.sum(f"n_{m}"), F.lit(0))).cast("double").alias(f"avg_{m}") for m in MEASURES]
    return sums.groupBy("month", "area").agg(*means)


def renew_report(
    spark: SparkSession, paths: LayerPaths, run_date: dt.date | str | None = None, gold: TableSpec = GOLD
) -> str:
    """Renew the sums after a load and save the dated CSV report; return its folder."""
    renew_sums(spark, paths, gold)
    return write_csv_report(report_from_sums(spark, paths, gold), paths.reports, run_date)
