"""Old silver readings, aged out into daily sums per device.

The history holds sums and counts, so readings that reach silver later can be added.
Each row also names the files that it was computed from. A run that stopped after
it wrote the history, and before it removed the readings, finds the same files
again and replaces its own rows, so that no reading is lost or counted twice. After
such a stop it has to run again before another job rewrites the old partitions.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.plans.pipeline import LayerPaths
from lakelayer.schemas import MEASURES, SILVER, TableSpec
from lakelayer.session import configure_session
from lakelayer.sinks.tables import drop_partitions, finish_publishes, replace_with_same_rows
from lakelayer.sources.paths import listed_partitions
from lakelayer.sources.tables import read_partition_dirs, read_table

HISTORY = TableSpec(
    "silver_history",
    "device string, timestamp date, files string, n_rows bigint, "
    + ", ".join(f"n_{m} bigint, s_{m} bigint" for m in MEASURES)
    + ", month date",
    partition_by=("month",),
)


def age_out(spark: SparkSession, paths: LayerPaths, before: dt.date) -> list[tuple]:
    """Move silver partitions of days before ``before`` to the history; return them."""
    configure_session(spark)
    finish_publishes(spark, SILVER, paths.silver)
    finish_publishes(spark, HISTORY, paths.silver_history)
    files = listed_partitions(spark, SILVER, paths.silver)
    old = {v: found for v, found in files.items() if v[0] is not None and v[0] < before}
    if not old:
        return []
    # One row per partition.
    digests = spark.createDataFrame(
        [(v[0], hashlib.sha256("\n".join(sorted(name for name, _ in found)).encode()).hexdigest()) for v, found in old.items()],
        "timestamp date, files string",
    )
    sums = [x for m in MEASURES for x in (F.count(m).alias(f"n_{m}"), F.sum(m).alias(f"s_{m}"))]
    days = read_partition_dirs(spark, SILVER, paths.silver, old).groupBy("device", "timestamp")
    aged = days.agg(F.count("*").alias("n_rows"), *sums).join(digests, "timestamp")
    aged = aged.withColumn("month", F.trunc("timestamp", "month").cast("date")).select(*HISTORY.columns)
    months = sorted({(v[0].replace(day=1),) for v in old})
    stored = read_partition_dirs(spark, HISTORY, paths.silver_history, months)
    others = stored.join(digests, ["timestamp", "files"], "left_anti").select(*HISTORY.columns)
    run = uuid.uuid4().hex[:12]
    replace_with_same_rows(spark, HISTORY, paths.silver_history, others.unionByName(aged), months, paths.staging("history", run))
    drop_partitions(spark, SILVER, paths.silver, list(old), paths.staging("aged-out", run))
    return list(old)


def daily_history(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """Readings and means per device and day that have left silver."""
    totals = [F.sum(f"{x}_{m}").alias(f"{x}_{m}") for m in MEASURES for x in "ns"]
    days = read_table(spark, HISTORY, paths.silver_history).groupBy("device", "timestamp").agg(F.sum("n_rows").alias("n_rows"), *totals)
    means = [(F.col(f"s_{m}") / F.nullif(f"n_{m}", F.lit(0))).cast("double").alias(f"avg_{m}") for m in MEASURES]
    return days.select("device", "timestamp", "n_rows", *means)
