"""Landing files that reach bronze only if few of their lines are bad.

A file with a larger share of bad lines is set aside whole, good lines included, so
that it can be loaded later, once it is understood or delivered again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.functions.json_lines import decode_lines
from lakelayer.operators.readings import type_readings
from lakelayer.plans.pipeline import LayerPaths, add_landing_lines
from lakelayer.schemas import LANDING_LINES_DDL, TableSpec
from lakelayer.sinks.tables import overwrite_partitions

HELD_LINES = TableSpec("held_landing_lines", LANDING_LINES_DDL, partition_by=("received",))


def broken_files(lines: DataFrame, percent: int) -> DataFrame:
    """Names of the files in which more than ``percent`` % of the lines are bad.

    A line is bad if it is not one JSON object, or if its device or its event time
    is missing or unreadable.
    """
    read = type_readings(decode_lines(lines), keep=["file_name"])
    good = read.where("device is not null and detailed_timestamp is not null")
    counted = lines.select("file_name", F.lit(1).alias("line"), F.lit(0).alias("good")).unionByName(
        good.select("file_name", F.lit(0).alias("line"), F.lit(1).alias("good"))
    )
    sums = counted.groupBy("file_name").agg(F.sum("line").alias("lines"), F.sum("good").alias("good"))
    return sums.where(100 * (F.col("lines") - F.col("good")) > percent * F.col("lines")).select("file_name")


def load_sound_files(spark: SparkSession, paths: LayerPaths, lines: DataFrame, percent: int = 8) -> None:
    """Add the readings of sound files to bronze, and set the lines of broken ones aside by arrival day."""
    broken = broken_files(lines, percent).withColumnRenamed("file_name", "broken")
    same = F.col("file_name").eqNullSafe(F.col("broken"))
    overwrite_partitions(lines.join(broken, same, "left_semi"), HELD_LINES, paths.held_lines)
    add_landing_lines(spark, paths, lines.join(broken, same, "left_anti"))
