"""Near duplicates of texts with SetSketch registers.

A text is the set of its five-word shingles. Its sketch holds, per register, the
smallest of exponentially distributed values that the shingles draw, cut down to
an exponent. Registers merge by maximum and agree between two texts about as
often as their sets overlap.

* Texts with the same set are one class; its smallest id stands for it.
* Bands of registers put similar texts into common buckets; of the pairs that
  share 80 % of their shingles, about 5 in a million have none. In every bucket all
  members are paired with one of them, another one in each band, so a bucket of
  any size gives as many pairs as it has members.
* A likelihood estimate from both sketches drops clearly different pairs, and
  the full shingle sets decide the rest.
* Links are closed to components. That settles buckets whose members all end in
  one component. Look-alikes, such as filled-in forms or copies that were each
  edited elsewhere, leave others open, and two of them may be linked though
  neither is linked to the one it was paired with. Texts that open buckets hold
  together form a group, and in a group the full sets of all texts are compared.

A group is compared in blocks, every two blocks in a task of their own. A task
returns at most one link less than it has components, however many texts match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.components import connected_components
from lakelayer.llm.text_arrays import LOWER, RangeHashes, mixed, pieces, word_bounds, word_hashes
from lakelayer.session import workspace_root

SHINGLE_WORDS = 5
BANDS, BAND_REGISTERS = 40, 6
# Sketch parameters: base of the exponents, rate of the draws, largest exponent.
BASE, RATE, TOP = 1.001, 20.0, 65_535
# A sketch of 240 registers strays from the true similarity by less than this, six deviations.
ESTIMATE_MARGIN = 0.15

# Texts and shingles in a block of a group, about.
BLOCK_TEXTS, BLOCK_SHINGLES = 128, 250_000
# Shingles counted at a time when the texts of two blocks are compared.
COLUMNS = 4096

_FACTORS = np.random.default_rng(17).integers(1, 1 << 63, BANDS * BAND_REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct shingle hashes of each text; fewer than five words make one shingle."""
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets)
    hashes = RangeHashes(word_hashes(data, starts, ends))
    size = np.diff(firsts)
    every = hashes.all_of_length(SHINGLE_WORDS) if len(starts) >= SHINGLE_WORDS else np.zeros(0, np.uint64)
    whole = hashes.of(firsts[:-1], firsts[1:])
    return [
        np.unique(every[a : a + n - SHINGLE_WORDS + 1]) if n >= SHINGLE_WORDS else whole[k : k + (n > 0)]
        for k, (a, n) in enumerate(zip(firsts[:-1].tolist(), size.tolist()))
    ]


def registers(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sketch of each set, one row per set; the sets follow each other and none is empty."""
    least = np.empty((len(_FACTORS), len(firsts)), np.uint64)
    for k, factor in enumerate(_FACTORS):
        least[k] = np.minimum.reduceat(shingles * factor, firsts)
    draw = -np.log1p(-(least.astype(np.float64) + 1) / 2.0**64.001) / RATE
    return np.clip(np.floor(1 - np.log(draw) / np.log(BASE)), 0, TOP).astype(np.uint16).T


def likely_similarity(ahead: np.ndarray, behind: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of two sets of known sizes.

    ``ahead`` and ``behind`` count the registers in which the first sketch is
    larger or smaller than the second.
    """
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    step = lambda x: -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)
    first, second = step(u - v * grid), step(v - u * grid)
    same = np.clip(1 - first - second, 1e-12, 1)
    equal = len(_FACTORS) - ahead - behind
    fit = ahead[:, None] * np.log(first) + behind[:, None] * np.log(second) + equal[:, None] * np.log(same)
    return np.take_along_axis(grid, fit.argmax(1)[:, None], 1)[:, 0]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in pieces(batch.column(1)):
            sets = shingle_sets(data, offsets)
            size = np.array([len(s) for s in sets])
            filled = np.flatnonzero(size)
            rows = {"set_a": np.zeros(end - row, np.int64), "set_b": np.zeros(end - row, np.int64)}
            bands, sketch = [[]] * (end - row), [None] * (end - row)
            if len(filled):
                joined = np.concatenate(sets)
                firsts = np.cumsum(size[filled]) - size[filled]
                for k, name in enumerate(rows):
                    rows[name][filled] = np.add.reduceat(mixed(joined + np.uint64(k)), firsts).view(np.int64)
                found = registers(joined, firsts)
                keys = found.reshape(len(filled), BANDS, BAND_REGISTERS).astype(np.uint64)
                code = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), keys.shape[:2])
                for k in range(BAND_REGISTERS):
                    code = mixed(code * np.uint64(TOP + 1) + keys[:, :, k])
                for k, at in enumerate(filled):
                    bands[at], sketch[at] = code[k].view(np.int64), found[k].tobytes()
            yield pa.record_batch(
                [
                    batch.column(0).slice(row, end - row),
                    pa.array(size),
                    *map(pa.array, rows.values()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(sketch, pa.binary()),
                ],
                names=["id", "n_shingles", *rows, "bands", "sketch"],
            )


def _estimated(least: float):
    """Pairs whose sketches allow the given similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            first, second = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(len(batch), -1) for k in (2, 3)
            )
            likely = likely_similarity(
                (first > second).sum(1), (first < second).sum(1), *(np.asarray(batch.column(k), np.float64) for k in (4, 5))
            )
            yield batch.select([0, 1]).filter(pa.array(likely >= least))

    return run


def _verified(percent: int):
    """Pairs whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                sides = [
                    [s for _, _, data, offsets in pieces(part.column(k)) for s in shingle_sets(data, offsets)] for k in (2, 3)
                ]
                common = np.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in zip(*sides)])
                total = np.array([len(a) + len(b) for a, b in zip(*sides)]) - common
                yield part.select([0, 1]).filter(pa.array(100 * common >= percent * total))

    return run


def common_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of common members of every two of the sets; the diagonal counts only members that another set has too."""
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, texts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = texts > 1
    number = np.cumsum(shared) - 1
    row, column = row[shared[column]], number[column[shared[column]]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, int(shared.sum()), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        has = np.zeros((len(sets), COLUMNS), np.float32)
        has[row[a:b], column[a:b] - start] = 1
        common += (has @ has.T).astype(np.int64)
    return common


def _joined(percent: int):
    """Links between the components of a table of texts, without those that follow from others."""

    def run(table: pa.Table) -> pa.Table:
        component = table.column("component").to_numpy()
        found: list[tuple[int, int]] = []
        if (component != component[0]).any():
            texts = table.column("text").combine_chunks()
            sets = [s for _, _, data, offsets in pieces(texts) for s in shingle_sets(data, offsets)]
            size, common = np.array([len(s) for s in sets]), common_shingles(sets)
            linked = 100 * common >= percent * (size[:, None] + size - common)
            a, b = np.nonzero(linked & (component[:, None] < component))
            above = {c: c for c in component.tolist()}
            for pair in zip(component[a].tolist(), component[b].tolist()):
                ends = []
                for c in pair:
                    while above[c] != c:
                        above[c] = c = above[above[c]]
                    ends.append(c)
                if ends[0] != ends[1]:
                    above[max(ends)] = min(ends)
                    found.append(pair)
        return pa.table({k: pa.array([pair[at] for pair in found], pa.int64()) for at, k in enumerate("ab")})

    return run


def _open_groups(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Rows (id, n_shingles, component, group) of the texts in buckets whose members are in several components."""
    members = buckets.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = members.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least != most")
    members = members.join(several.select("bucket"), "bucket", "left_semi").checkpoint()
    groups = connected_components(members.select(F.col("id").alias("a"), F.col("centre").alias("b")))
    return (
        members.select("id", "n_shingles", "component")
        .distinct()
        .join(groups.withColumnRenamed("component", "group"), "id", "left")
        .withColumn("group", F.coalesce("group", "id"))
        .checkpoint()
    )


def _links_in_groups(groups: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between components, from comparing all texts of each group."""
    blocks = groups.groupBy("group").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    return (
        groups.join(blocks, "group")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .join(texts, "id")
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .where("blocks = 1 or block != other")
        .select("group", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "component", "text")
        .groupBy("group", "first", "second")
        .applyInArrow(_joined(percent), "a long, b long")
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """One row per document: its id, set size, component and whether it stays.

    Documents are linked when their shingle sets overlap by ``percent`` of the
    union or more. A component is named by its smallest id, and that document
    stays. NULL, empty and white-space texts have no shingles and no links. Ids
    must be unique integers.
    """
    workspace_root(docs.sparkSession)  # checkpoints need a shared folder
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    sketches = docs.mapInArrow(
        _sketches, "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"
    ).checkpoint()
    classes = sketches.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("class"))
    of_class = sketches.join(classes.select(F.col("class").alias("id")), "id", "left_semi")

    members = of_class.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    centres = (
        members.groupBy("bucket")
        .agg(F.min(F.struct(F.xxhash64("id", "bucket"), "id")).alias("least"), F.count("*").alias("n"))
        .where("n > 1")
        .select("bucket", F.col("least.id").alias("centre"), "n")
    )
    buckets = members.join(centres, "bucket").checkpoint()
    pairs = (
        buckets.where("id != centre")
        .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b"))
        .distinct()
    )
    side = lambda x: sketches.select(F.col("id").alias(x), F.col("sketch").alias(f"sketch_{x}"), F.col("n_shingles").alias(f"n_{x}"))
    likely = (
        pairs.join(side("a"), "a")
        .join(side("b"), "b")
        .select("a", "b", "sketch_a", "sketch_b", "n_a", "n_b")
        .mapInArrow(_estimated(percent / 100 - ESTIMATE_MARGIN), "a long, b long")
        .checkpoint()
    )
    crowded = buckets.where("n > 2")  # a bucket of two is settled by its one pair
    named = likely.select(F.explode(F.array("a", "b")).alias("id")).union(crowded.select("id")).distinct()
    texts = docs.join(named, "id", "left_semi").checkpoint()
    links = (
        likely.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(_verified(percent), "a long, b long")
    )
    components = connected_components(links)
    joined = connected_components(_links_in_groups(_open_groups(crowded, components), texts, percent))
    named_classes = (
        classes.join(components.withColumnRenamed("id", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
        .join(joined.select(F.col("id").alias("component"), F.col("component").alias("least")), "component", "left")
        .select("set_a", "set_b", F.coalesce("least", "component").alias("component"))
    )
    result = sketches.select("id", "n_shingles", "set_a", "set_b").join(named_classes, ["set_a", "set_b"], "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that stay, one of each component, with their own columns."""
    return docs.join(near_duplicates(docs, percent=percent).where("kept").select("doc_id"), "doc_id", "left_semi")


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near duplicates (85 % common shingles) of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
