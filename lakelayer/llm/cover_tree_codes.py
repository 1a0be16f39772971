"""Short codes for vectors: product quantisation learnt by Lloyd rounds over cover trees.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry of a codebook. Rows are taken in blocks of a few hundred, and every
part of a block is held as a cover tree: centres at distances that shrink from
level to level, each with the radius that its subtree reaches. Subtrees are
contiguous, so running sums give the sum of any of them.

In a round, a subtree whose radius can't reach the border between the two
nearest entries goes to the nearest one whole, with its sum. Only ambiguous
subtrees are opened, down to single points, which are compared exactly. Tasks
return one sum per entry, and the codebooks have a fixed size. So a round moves
no vectors, and a value that many rows share is a single point.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.stored import stored
from lakelayer.llm.vectors import integer_components, one_list, squared_distances, usable

DIMENSION, PARTS, ENTRIES, ROUNDS, SCALE = 64, 4, 256, 4, 1024
BLOCK_VECTORS = 512
# The distance between centres shrinks by this factor from level to level.
SHRINK = 1.3

TREE = "struct<points:array<int>,counts:array<int>,sizes:array<int>,firsts:array<int>,centres:array<int>,radii:array<double>>"


@dataclass
class CoverTree:
    """Distinct points in an order that keeps subtrees together, and the nodes of all levels from the top.

    ``sizes`` holds the number of nodes per level. A node begins at point
    ``firsts`` and ends where the next of its level begins. On the last level
    every node is one point.
    """

    points: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    firsts: np.ndarray
    centres: np.ndarray
    radii: np.ndarray

    def assigned(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First point, end and nearest entry of subtrees that together hold all points, in order."""
        found = []
        is_open = np.ones(len(self.points), bool)
        at = 0
        for level, size in enumerate(self.sizes):
            firsts, centres, radii = (x[at : at + size] for x in (self.firsts, self.centres, self.radii))
            ends = np.append(firsts[1:], len(self.points))
            at += size
            nodes = np.flatnonzero(is_open[firsts])
            distance = squared_distances(self.points[centres[nodes]], entries)
            best = distance.argmin(1)  # of equal distances the lowest entry
            if level < len(self.sizes) - 1:
                nearest = np.sqrt(np.take_along_axis(distance, best[:, None], 1)[:, 0])
                others = distance.astype(np.float64)
                np.put_along_axis(others, best[:, None], np.inf, 1)
                sure = nearest + 2 * radii[nodes] + 1e-6 < np.sqrt(others.min(1))
                nodes, best = nodes[sure], best[sure]
            found.append((firsts[nodes], ends[nodes], best))
            borders = np.zeros(len(is_open) + 1, np.int64)
            borders[firsts[nodes]] += 1
            borders[ends[nodes]] -= 1
            is_open &= np.cumsum(borders)[:-1] == 0
        firsts, ends, best = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(firsts)
        return firsts[order], ends[order], best[order]


def cover_tree(vectors: np.ndarray) -> tuple[CoverTree, np.ndarray]:
    """The tree of some vectors, and the point that each of them is."""
    points, place, counts = np.unique(vectors, axis=0, return_inverse=True, return_counts=True)
    n = len(points)
    distance = np.sqrt(np.maximum(squared_distances(points, points), 0))
    # Farthest-first order: its beginnings are the centres of every level.
    order, reach = np.zeros(n, np.int64), np.full(n, np.inf)
    left = distance[0].copy()
    for k in range(1, n):
        order[k] = left.argmax()
        reach[k] = left[order[k]]
        np.minimum(left, distance[order[k]], out=left)
    widths = [1]
    radius = reach[1] / SHRINK if n > 1 else 0.0
    while widths[-1] < n:
        width = int(np.searchsorted(-reach, -radius))
        widths.append(width if 2 * width < n else n)  # a level with most of the points would save nothing
        radius = min(radius, reach[min(widths[-1], n - 1)]) / SHRINK
    # The centre above each point, from the last level up.
    above = [np.arange(n)]
    for width in reversed(widths[:-1]):
        centre = order[:width]
        parent = centre[distance[:, centre].argmin(1)]
        above.append(parent[above[-1]])
    above.reverse()
    sort = np.lexsort(above[::-1])
    rank = np.empty(n, np.int64)
    rank[sort] = np.arange(n)
    nodes = []
    for centres in above:
        own = centres[sort]
        firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        nodes.append((firsts, rank[own[firsts]], np.maximum.reduceat(distance[own, sort], firsts)))
    firsts, centres, radii = (np.concatenate(x) for x in zip(*nodes))
    sizes = np.array([len(x[0]) for x in nodes])
    return CoverTree(points[sort], counts[sort], sizes, firsts, centres, radii), rank[place.ravel()]


def _trees(width: int, carried: Sequence[str], dimension: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_VECTORS):
                block = batch.slice(at, BLOCK_VECTORS)
                whole = integer_components(block.column(0), dimension, scale)
                trees, places = [], []
                for k in range(0, dimension, width):
                    tree, place = cover_tree(whole[:, k : k + width])
                    trees.append(
                        pa.StructArray.from_arrays(
                            [one_list(x.astype(np.int32)) for x in (tree.points.ravel(), tree.counts, tree.sizes, tree.firsts, tree.centres)]
                            + [one_list(tree.radii)],
                            names=["points", "counts", "sizes", "firsts", "centres", "radii"],
                        )
                    )
                    places.append(place.astype(np.int32))
                columns = [one_list(pa.concat_arrays(trees)), one_list(np.concatenate(places))]
                columns += [one_list(block.column(k + 1)) for k in range(len(carried))]
                yield pa.record_batch(columns, names=["trees", "places", *carried])

    return run


def _read_trees(row: pa.ListScalar, width: int) -> Iterator[CoverTree]:
    fields = {name: row.values.field(name) for name in ("points", "counts", "sizes", "firsts", "centres", "radii")}
    for k in range(len(row.values)):
        tree = CoverTree(**{name: lists[k].values.to_numpy() for name, lists in fields.items()})
        tree.points = tree.points.reshape(-1, width).astype(np.int64)
        yield tree


def _entry_sums(shared, width: int):
    """One row per part and entry used in a partition: how many vectors it takes and their sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        counts = np.zeros(books.shape[:2], np.int64)
        sums = np.zeros(books.shape, np.int64)
        for batch in batches:
            for row in batch.column(0):
                for part, tree in enumerate(_read_trees(row, width)):
                    firsts, ends, best = tree.assigned(books[part])
                    running = np.zeros((len(tree.points) + 1, width + 1), np.int64)
                    np.cumsum(np.c_[tree.counts, tree.points * tree.counts[:, None]], axis=0, out=running[1:])
                    subtree = running[ends] - running[firsts]
                    np.add.at(counts[part], best, subtree[:, 0])
                    np.add.at(sums[part], best, subtree[:, 1:])
        part, entry = np.nonzero(counts)
        total = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * width, sums[part, entry].ravel())
        yield pa.record_batch([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), total], names=["part", "entry", "n", "total"])

    return run


def _codes(shared, width: int, carried: Sequence[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        for batch in batches:
            for k in range(len(batch)):
                places = batch.column(1)[k].values.to_numpy().reshape(len(books), -1)
                codes = np.zeros((places.shape[1], len(books)), np.uint8)
                error = np.zeros(places.shape[1], np.int64)
                for part, tree in enumerate(_read_trees(batch.column(0)[k], width)):
                    firsts, ends, best = tree.assigned(books[part])
                    best = np.repeat(best, ends - firsts)
                    codes[:, part] = best[places[part]]
                    error += ((tree.points - books[part][best]) ** 2).sum(1)[places[part]]
                columns = [batch.column(k2 + 2)[k].values for k2 in range(len(carried))]
                digits = codes.tobytes().hex()
                step = 2 * len(books)
                text = pa.array([digits[i : i + step] for i in range(0, len(digits), step)], pa.string())
                yield pa.record_batch([*columns, text, pa.array(error)], names=[*carried, "code", "error"])

    return run


def compress_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    keep: Sequence[str] = (),
    dimension: int = DIMENSION,
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, np.ndarray]:
    """Code and squared error of every vector, and the codebooks (part, entry, component).

    Components become floor(scale * x); those beyond 2**27 count as 2**27.
    Codebooks begin as the parts of the vectors with the smallest ids and have at
    most 256 entries, two hex digits in a code. Rows whose vector is NULL, has another
    dimension, or holds a NULL, NaN or infinite component are left out. Repeated rows
    each get their code. ``keep`` names columns to return beside the id. With no
    usable vector the result is empty and the codebooks have no entries.
    """
    if dimension % parts or not 0 < entries <= 256:
        raise ValueError("parts must divide the dimension, and a codebook has 1 to 256 entries")
    spark = vectors.sparkSession
    width = dimension // parts
    carried = [f"c{k}" for k in range(len(keep) + 1)]
    source = vectors.where(usable(F.col(vector_column), dimension)).select(
        F.col(vector_column).alias("vector"), *[F.col(c).alias(name) for c, name in zip([id_column, *keep], carried)]
    )
    first = source.orderBy("c0", "vector").select("vector").limit(entries).toArrow().column("vector").combine_chunks()
    books = integer_components(first, dimension, scale).reshape(-1, parts, width).transpose(1, 0, 2)
    kinds = [source.schema[name].dataType.simpleString() for name in carried]
    lists = ", ".join(f"{name} array<{kind}>" for name, kind in zip(carried, kinds))
    trees = stored(
        source.mapInArrow(_trees(width, carried, dimension, scale), f"trees array<{TREE}>, places array<int>, {lists}"), "cover-trees"
    )
    for _ in range(rounds if len(first) else 0):
        shared = spark.sparkContext.broadcast(books)
        sums = trees.select("trees").mapInArrow(_entry_sums(shared, width), "part long, entry long, n long, total array<long>")
        total = F.array(*[F.sum(F.col("total")[k]) for k in range(width)])
        books = books.copy()
        for row in sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), total.alias("total")).toLocalIterator():
            books[row.part, row.entry] = [x // row.n for x in row.total]
    values = ", ".join(f"{name} {kind}" for name, kind in zip(carried, kinds))
    coded = trees.mapInArrow(_codes(spark.sparkContext.broadcast(books), width, carried), f"{values}, code string, error long")
    return coded.toDF(id_column, *keep, "code", "error"), books


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector, the error summed over its label, and a digest of the codebooks."""
    coded, books = compress_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), keep=["label"])
    coded = stored(coded, "vector-codes")
    labels = coded.groupBy(F.col("label").alias("same_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("same_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
