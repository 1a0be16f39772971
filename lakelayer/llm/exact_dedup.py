"""Exact duplicates of texts, found by merging runs of digests up a tree.

Every partition first reduces its own rows to one entry per digest. In each
round the runs of ``fan_in`` neighbouring partitions are merged, and an entry
keeps the id that stays and the number of rows it stands for. After the last
round one entry per distinct text is left. A group of copies of any size thus
reaches a task as at most ``fan_in`` entries for each of its digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id, SHA-256 and byte length of each whole text; NULL counts as empty."""
    text = F.encode(F.coalesce(F.col(text_column), F.lit("")), "UTF-8")
    return docs.select(
        F.col(id_column).alias("id"), F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("n_bytes")
    )


def merge_digest_runs(digests: DataFrame, keep: str = "smallest", fan_in: int = 16) -> DataFrame:
    """One row (digest, n_bytes, keep_id, group_size) per distinct text.

    Two texts are one only if digest and length agree. ``keep`` names the id of
    a group that stays: ``smallest`` or ``largest``. An empty table gives an
    empty table.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    runs = digests.withColumns({"run": F.spark_partition_id(), "keep_id": F.col("id"), "group_size": F.lit(1).cast("long")})
    width = max(1, digests.rdd.getNumPartitions())
    while True:
        runs = runs.groupBy("digest", "n_bytes", "run").agg(
            chosen("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
        )
        if width == 1:
            return runs.drop("run")
        width = -(-width // fan_in)
        runs = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int") if width > 1 else F.lit(0))


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest"
) -> DataFrame:
    """One row per document: its id, the id that stays, the group's size, and whether it stays.

    Texts are equal when identical byte for byte; NULL equals the empty text.
    Ids must be unique. Other columns are ignored.
    """
    digests = text_digests(docs, id_column, text_column)
    groups = merge_digest_runs(digests, keep).withColumnRenamed("digest", "group_digest").withColumnRenamed(
        "n_bytes", "group_bytes"
    )
    same = (F.col("digest") == F.col("group_digest")) & (F.col("n_bytes") == F.col("group_bytes"))
    return digests.join(groups, same).select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, the smallest id of each group, with their own columns."""
    groups = merge_digest_runs(text_digests(docs, id_column, text_column)).select(F.col("keep_id").alias(id_column))
    return docs.join(groups, id_column, "left_semi")


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays (the largest id) and the size of its group."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), keep="largest")
