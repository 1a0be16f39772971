"""Clustering around centroids with zone maps over vectors in the order of a space-filling curve.

Vectors are sorted along a Hilbert curve and cut into blocks, so that neighbours
share a block. A block carries a box, the smallest and largest value of every
component, and the sum of its vectors. The nearest and farthest point of the
box bound the distance to each centroid, which leaves few candidates. If only one
is left, the block goes to it whole; otherwise its vectors are compared exactly
with the candidates.

The curve decides only how tight the boxes are, never a result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.stored import stored
from lakelayer.llm.vectors import integer_components, one_list, squared_distances, usable

DIMENSION, CENTROIDS, ROUNDS, SCALE = 64, 16, 3, 64
BLOCK_VECTORS = 256
CELL_BITS = 3  # a component falls into one of 2**CELL_BITS cells of the curve


def hilbert_keys(cells: np.ndarray, bits: int = CELL_BITS) -> list[bytes]:
    """Position along the Hilbert curve of every row of cell numbers, as bytes that sort like it."""
    x = cells.T.astype(np.uint8).copy()  # one row per axis
    # From the coarsest bit down, undo the turns of the curve inside each cell.
    for bit in range(bits - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for axis in range(len(x)):
            turned = (x[axis] >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            if axis:
                x[axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=0)  # Gray code across the axes
    flips = np.zeros(x.shape[1], np.uint8)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, np.uint8((1 << bit) - 1), np.uint8(0))
    x ^= flips
    planes = np.concatenate([x >> bit & 1 for bit in range(bits - 1, -1, -1)])
    return [row.tobytes() for row in np.packbits(planes.T, axis=1)]


def _with_keys(low: int, high: int, dimension: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = integer_components(batch.column(1), dimension, scale)
            cells = np.clip((whole - low) * (1 << CELL_BITS) // (high - low + 1), 0, (1 << CELL_BITS) - 1)
            vectors = pa.ListArray.from_arrays(np.arange(len(whole) + 1, dtype=np.int32) * dimension, whole.astype(np.int32).ravel())
            yield pa.record_batch([batch.column(0), vectors, pa.array(hilbert_keys(cells), pa.binary())], names=["id", "vector", "key"])

    return run


def _blocks(dimension: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(at, BLOCK_VECTORS)
                flat = block.column(1).flatten()
                whole = flat.to_numpy().reshape(-1, dimension)
                zone = [one_list(x) for x in (whole.min(0), whole.max(0), whole.sum(0, dtype=np.int64))]
                yield pa.record_batch([one_list(block.column(0)), one_list(flat), *zone], names=["ids", "vectors", "low", "high", "total"])

    return run


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The centroids that can be nearest to a vector in the box, in ascending order."""
    below, above = low - centroids, centroids - high
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(1)
    farthest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(1)
    return np.flatnonzero(nearest <= farthest.min())


def _nearest(vectors: np.ndarray, chosen: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return chosen[squared_distances(vectors, centroids[chosen]).argmin(1)]


def _block_columns(batch: pa.RecordBatch, names: list[str]) -> Iterator[list[np.ndarray]]:
    for k in range(len(batch)):
        yield [batch.column(name)[k].values.to_numpy().astype(np.int64) for name in names]


def _cluster_sums(shared):
    """One row per cluster used in a partition: its number of vectors and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            for low, high, total, vectors in _block_columns(batch, ["low", "high", "total", "vectors"]):
                chosen = candidates(low, high, centroids)
                if len(chosen) == 1:
                    counts[chosen[0]] += len(vectors) // len(low)
                    sums[chosen[0]] += total
                    continue
                vectors = vectors.reshape(-1, len(low))
                best = _nearest(vectors, chosen, centroids)
                for cluster in np.unique(best):
                    own = vectors[best == cluster]
                    counts[cluster] += len(own)
                    sums[cluster] += own.sum(0)
        used = np.flatnonzero(counts)
        total = pa.ListArray.from_arrays(np.arange(len(used) + 1, dtype=np.int32) * centroids.shape[1], sums[used].ravel())
        yield pa.record_batch([pa.array(used), pa.array(counts[used]), total], names=["cluster", "n", "total"])

    return run


def _clusters(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centroids = shared.value
        for batch in batches:
            for k, (low, high, vectors) in enumerate(_block_columns(batch, ["low", "high", "vectors"])):
                vectors = vectors.reshape(-1, len(low))
                best = _nearest(vectors, candidates(low, high, centroids), centroids)
                distance = ((vectors - centroids[best]) ** 2).sum(1)
                yield pa.record_batch(
                    [batch.column("ids")[k].values, pa.array(best.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"]
                )

    return run


def cluster_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    dimension: int = DIMENSION,
    clusters: int = CENTROIDS,
    rounds: int = ROUNDS,
    scale: int = SCALE,
    seed: int = 1,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster and squared distance of every vector, and the centroids.

    Components become floor(scale * x); those beyond 2**27 count as 2**27. The
    first centroids are vectors chosen by a hash of seed and id. Of equally near
    centroids the one with the smaller number wins, and a centroid without vectors
    stays where it is. Rows whose vector is NULL, has another dimension, or holds a
    NULL, NaN or infinite component are left out. Repeated rows each get their
    cluster. With no usable vector the result and the centroids are empty.
    """
    spark = vectors.sparkSession
    source = vectors.where(usable(F.col(vector_column), dimension)).select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector")
    )
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = source.orderBy(drawn, "vector").select("vector").limit(clusters).toArrow().column("vector").combine_chunks()
    centroids = integer_components(first, dimension, scale)
    kind = source.schema["id"].dataType.simpleString()
    # The first centroids are a sample of the vectors, so their range serves for the cells.
    span = (int(centroids.min()), int(centroids.max())) if len(centroids) else (0, 0)
    keyed = source.mapInArrow(_with_keys(*span, dimension, scale), f"id {kind}, vector array<int>, key binary")
    blocks = stored(
        # The id parts equal vectors, however many there are.
        keyed.repartitionByRange("key", "id")
        .sortWithinPartitions("key", "id")
        .select("id", "vector")
        .mapInArrow(_blocks(dimension), f"ids array<{kind}>, vectors array<int>, low array<int>, high array<int>, total array<long>"),
        "vector-blocks",
    )
    for _ in range(rounds if len(centroids) else 0):
        sums = blocks.drop("ids").mapInArrow(_cluster_sums(spark.sparkContext.broadcast(centroids)), "cluster long, n long, total array<long>")
        total = F.array(*[F.sum(F.col("total")[k]) for k in range(dimension)])
        centroids = centroids.copy()
        for row in sums.groupBy("cluster").agg(F.sum("n").alias("n"), total.alias("total")).toLocalIterator():
            centroids[row.cluster] = [x // row.n for x in row.total]
    found = blocks.drop("total").mapInArrow(_clusters(spark.sparkContext.broadcast(centroids)), f"id {kind}, cluster int, distance long")
    return found.withColumnRenamed("id", id_column), centroids


def cluster_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and distance of every vector, the distances summed over its cluster and over all, and its centroid's digest."""
    found, centroids = cluster_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
    found = stored(found, "vector-clusters")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    sums = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    per_cluster = spark.createDataFrame(
        [(k, sums.get(k, 0), sum(sums.values()), digest) for k, digest in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per centroid, so the table is always small.
    return found.join(F.broadcast(per_cluster), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
