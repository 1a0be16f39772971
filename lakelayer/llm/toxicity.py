"""Toxicity scores from an FTRL-proximal logistic regression over hashed word features.

Features are words and their stems, pairs and triples of neighbouring words, and
pairs that skip one or two words, each hashed to one of ``2**BITS`` coordinates and counted once
per text. Training is online: every coordinate has its own learning rate, and
the L1 term leaves most weights at exactly zero. The few weights that remain are
sent to all tasks, and each text is scored whole in one pass.

The model is fitted on at most about ``TRAINING_ROWS`` labelled texts, chosen by
a hash of their id. Scoring covers all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.text_arrays import LOWER, byte_hashes, mixed, pieces, word_bounds

TRAINING_ROWS = 12_000
PASSES = 4
BITS = 20

ALPHA, BETA, L1, L2 = 1.0, 1.0, 3.0, 0.0

# Everything but ASCII letters and digits and the bytes of other letters parts words.
_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

# Distances from a word to the words it is combined with; () is the word alone.
_COMBINATIONS = ((), (1,), (1, 2), (2,), (3,))


# Beginnings of longer words stand for all words of one stem, for languages that compound.
_STEM_BYTES = (5, 6, 7, 8)


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coordinate and text number of every feature in a piece of texts, with repeats."""
    data = LOWER[data]
    starts, ends, firsts = word_bounds(data, offsets, _SEPARATORS)
    hashes = byte_hashes(data)
    words = hashes.of(starts, ends)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    where, owner = [], []
    for k, length in enumerate(_STEM_BYTES):
        longer = np.flatnonzero(ends - starts > length)
        stems = hashes.of(starts[longer], starts[longer] + length)
        where.append((mixed(stems + np.uint64(k)) >> np.uint64(64 - BITS)).astype(np.int32))
        owner.append(text[longer])
    for k, steps in enumerate(_COMBINATIONS):
        n = max(0, len(words) - max(steps, default=0))
        code = words[:n] * np.uint64(2 * k + 1)
        for j, step in enumerate(steps):
            code = mixed(code + np.uint64(j + 1)) + words[step : step + n]
        same = text[:n] == text[len(text) - n :] if steps else slice(None)
        where.append((mixed(code) >> np.uint64(64 - BITS)).astype(np.int32)[same])
        owner.append(text[:n][same])
    return np.concatenate(where), np.concatenate(owner)


class FtrlModel:
    """Per-coordinate state of the follow-the-regularised-leader update; the last coordinate is the bias."""

    def __init__(self) -> None:
        self.z = np.zeros(2**BITS + 1)
        self.n = np.zeros(2**BITS + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        l1 = np.full(z.shape, L1)
        l1[-1:] = 0  # the bias is the last of every row's coordinates
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    def learn(self, at: np.ndarray, label: int) -> None:
        """Update from one text with these distinct coordinates."""
        at = np.append(at, 2**BITS)
        weights = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(weights.sum(), -35, 35))) - label
        rate = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / ALPHA
        self.z[at] += gradient - rate * weights
        self.n[at] += gradient**2


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS, passes: int = PASSES) -> dict[int, float]:
    """Nonzero weights by coordinate, learnt from rows (id, text, label).

    Rows with a NULL label are left out. Without rows there are no weights, and all
    scores are 0.5.
    """
    labelled = labelled.where("label is not null")
    order = F.xxhash64(F.col("id").cast("string"), F.lit("order"))
    share = min(1.0, rows / max(1, labelled.select("id").count()))
    # The finest steps a hash allows, so that a small share of very many rows is still one.
    sample = labelled.where(F.pmod(order, F.lit(1 << 62)) < int(share * (1 << 62)))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FtrlModel()
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for row, _, data, offsets in pieces(batch.column(0)):
                where, owner = features(data, offsets)
                order = np.argsort(owner, kind="stable")
                for k, own in enumerate(np.split(where[order], np.searchsorted(owner[order], range(1, len(offsets) - 1)))):
                    model.learn(np.unique(own), labels[row + k])
        weights = model.weights(slice(None))
        kept = np.flatnonzero(weights)
        yield pa.record_batch([pa.array(kept), pa.array(weights[kept])], names=["at", "weight"])

    learnt = (
        sample.withColumn("turn", F.explode(F.sequence(F.lit(1), F.lit(passes))))
        .repartition(1)
        .sortWithinPartitions("turn", F.xxhash64("id", "turn"))
        .select(F.col("text").cast("string"), F.col("label").cast("int"))
        .mapInArrow(train, "at long, weight double")
    )
    return {r.at: r.weight for r in learnt.collect()}


def score(docs: DataFrame, weights: dict[int, float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Id and score between 0 and 1 of every whole text; empty and NULL texts get the bias alone."""
    table = np.zeros(2**BITS + 1, np.float32)
    table[list(weights)] = list(weights.values())
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        used = table != 0
        for batch in batches:
            sums = np.full(len(batch), table[-1], np.float64)
            for row, _, data, offsets in pieces(batch.column(1)):
                where, owner = features(data, offsets)
                hit = used[where]
                once = np.unique(owner[hit].astype(np.int64) << BITS | where[hit])
                np.add.at(sums, row + (once >> BITS), table[once & (2**BITS - 1)])
            scores = 1 / (1 + np.exp(-np.clip(sums, -35, 35)))
            yield pa.record_batch([batch.column(0), pa.array(scores)], names=["id", "score"])

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_column)


def held_out(id_column: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on."""
    return F.crc32(id_column.cast("string")) % 5 == 0


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents with a toxicity label that are open for training, as (id, text, label)."""
    return (
        docs.select(F.col("doc_id").alias("id"), "text")
        .where(~held_out(F.col("id")))
        .join(labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")), "id")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and prediction for every document, and whether it was held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    weights = fit(labelled_documents(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return score(docs, weights).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"),
    )


def drop_toxic(docs: DataFrame, weights: dict[int, float], threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with their own columns.

    Without weights nothing is known about any document, and all stay.
    """
    if not weights:
        return docs
    rejected = score(docs, weights).where(F.col("score") >= threshold).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti")
