"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayer.session import workspace_root


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every linked id but the smallest of its component.

    ``links`` has integer columns ``a`` and ``b``. Every round ties the larger
    neighbours of each id to its smallest neighbour, then the smaller ones, until
    each component is a star around its smallest id. The number of rounds grows
    with the logarithm of the longest path.
    """
    workspace_root(links.sparkSession)  # checkpoints need a shared folder
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        down = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = down.unionByName(least.withColumnRenamed("m", "v")).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first()
        if state == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = state
