"""Removal of word sequences that already occurred, found through recompression.

Recompression renames a text in levels. One round gives every run of equal
symbols a name, the next gives names to pairs: each symbol is by its name either
a left or a right one, and a left one followed by a right one becomes a new
symbol. A name is a hash of what it replaces, so all tasks give equal stretches
equal names without talking to each other.

For every symbol the stretch of words that decided its name and its borders is
known. A window that contains this stretch whole contains the symbol wherever it
occurs. Each window takes its highest such symbol as its anchor, and anchors
that occur again lead to the repeated windows (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.repeats import BLOCK_SCHEMA, block_batch, classify, covered, ranges_by_text
from lakelayer.llm.text_arrays import RangeHashes, mixed, pieces, repeated_ranges, word_bounds, word_hashes

WINDOW_WORDS = 20
LEVELS = 1  # more levels give rarer anchors but shorter blocks

_GAP = np.uint64(0)  # the name of the places before, between and after texts


def _named_runs(names: np.ndarray, low: np.ndarray, high: np.ndarray):
    """One symbol per run of equal names. A run is decided by itself and both neighbours."""
    new = np.append(True, (names[1:] != names[:-1]) | (names[1:] == _GAP))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(names)) - 1
    count = (last - first + 1).astype(np.uint64)
    run = np.where(count > 1, mixed(names[first] + count * np.uint64(0xD6E8FEB86659FD93)), names[first])
    return run, low[np.maximum(first - 1, 0)], high[np.minimum(last + 1, len(names) - 1)]


def _named_pairs(names: np.ndarray, low: np.ndarray, high: np.ndarray, level: int):
    """One symbol per pair of a left and a right name; others stay."""
    side = mixed(names + np.uint64(level + 1)) >> np.uint64(63)
    text = names != _GAP
    joins = np.append((side[:-1] == 0) & (side[1:] == 1) & text[:-1] & text[1:], False)
    follows = np.append(False, joins[:-1])
    pair = mixed(names * np.uint64(3) + np.roll(names, -1))
    # A right symbol stays single because of what precedes it, a left one because of what follows.
    low = np.where(~joins & (side == 1), np.append(low[:1], low[:-1]), low)
    high = np.where(joins | (side == 0), np.append(high[1:], high[-1:]), high)
    return np.where(joins, pair, names)[~follows], low[~follows], high[~follows]


def _least_between(values: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The minimum of values[first:end] for many ranges that are not empty."""
    width = end - first
    result = np.empty(len(first), values.dtype)
    table, size = values, 1
    while len(width) and size <= width.max():
        fits = (width >= size) & (width < 2 * size)
        result[fits] = np.minimum(table[first[fits]], table[end[fits] - size])
        table = np.minimum(table[:-size], table[size:]) if len(table) > size else table
        size *= 2
    return result


def anchors(words: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window start, the number of its anchor's occurrence and a hash of the words that decided it.

    ``words`` holds a hash for each word and gaps around each text.
    """
    levels = [(words, np.arange(len(words)), np.arange(1, len(words) + 1))]
    for level in range(LEVELS):
        levels.append(_named_pairs(*_named_runs(*levels[-1]), level))
    hashes = RangeHashes(words)
    occurrence, anchor = np.empty(len(starts), np.int64), np.empty(len(starts), np.uint64)
    left = np.arange(len(starts))
    for level in range(LEVELS, -1, -1):
        names, low, high = levels[level]
        first = np.searchsorted(low, starts[left])
        end = np.searchsorted(high, starts[left] + window, "right")
        found = end > first
        bits = np.uint64((1 << len(names).bit_length()) - 1)
        ordered = (mixed(names) & ~bits) | np.arange(len(names), dtype=np.uint64)
        best = (_least_between(ordered, first[found], end[found]) & bits).astype(np.int64)
        occurrence[left[found]] = best * (LEVELS + 1) + level
        anchor[left[found]] = hashes.of(low[best], high[best])
        left = left[~found]
    return occurrence, anchor


def _blocks(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(1)):
                from_, to, firsts = word_bounds(data, offsets)
                texts = firsts + np.arange(1, len(firsts) + 1)  # one gap before each text
                starts = repeated_ranges(texts[:-1], np.maximum(np.diff(firsts) - window + 1, 0))
                if not len(starts):
                    continue
                words = np.full(len(from_) + len(offsets), _GAP)
                words[np.arange(len(from_)) + np.repeat(np.arange(1, len(offsets)), np.diff(firsts))] = word_hashes(data, from_, to)
                occurrence, anchor = anchors(words, starts, window)
                yield block_batch(
                    batch.column(0).slice(row, end - row), texts, RangeHashes(words), window, starts, occurrence, anchor
                )

    return run


def _open_windows(window: int):
    """Hash, text and start of every window in the blocks left open."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            blocks = batch.column(2)
            for row, end, data, offsets in pieces(batch.column(1)):
                from_, to, firsts = word_bounds(data, offsets)
                part = blocks.slice(row, end - row)
                flat = part.flatten()
                text = np.repeat(np.arange(end - row), np.diff(np.asarray(part.offsets)))
                n = np.asarray(flat.field("n"))
                starts = repeated_ranges(np.asarray(flat.field("start")) + firsts[text], n)
                text = np.repeat(text, n)
                hashes = RangeHashes(word_hashes(data, from_, to)).of(starts, starts + window)
                yield pa.record_batch(
                    [
                        pa.array(hashes.view(np.int64)),
                        batch.column(0).slice(row, end - row).take(pa.array(text)),
                        pa.array((starts - firsts[text]).astype(np.int32)),
                    ],
                    names=["hash", "id", "start"],
                )

    return run


def later_ranges_of(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Rows (id, start, n): n neighbouring window starts whose words already occurred.

    ``docs`` has an integer ``id``, which gives the order, and a ``text``.
    """
    blocks = classify(docs.mapInArrow(_blocks(window), BLOCK_SCHEMA))
    whole = blocks.where("not is_first").select("id", "start", "n")
    left = blocks.where("is_first and texts > 1").groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("blocks"))
    # An outer join, so that this and the later join of texts share one shuffle.
    windows = docs.join(left, "id", "left").select("id", "text", "blocks").mapInArrow(
        _open_windows(window), "hash long, id long, start int"
    )
    firsts = (
        windows.groupBy("hash")
        .agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("places"))
        .where("places > 1")
    )
    later = windows.join(firsts, "hash").where(F.struct("id", "start") != F.col("first"))
    return whole.unionByName(later.select("id", "start", F.lit(1).alias("n")))


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                words = (text or "").encode().split()
                edges = [0, *covered(ranges, window).ravel().tolist(), len(words)]
                kept = [w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]]
                rows.append({"id": id_, "n_words": len(words), "n_removed": len(words) - len(kept), "kept": b" ".join(kept)})
            yield pa.RecordBatch.from_pylist(rows, _CUT)

    return run


_CUT = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.binary())])


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """One row per document: its words, how many go, and the rest joined by one space.

    A word goes if it lies in a window of ``window`` words that already started
    earlier: in a document with a smaller id, or further up in the same one. The
    first occurrence stays. Windows are judged on the input. NULL has no words,
    and texts with fewer words than a window stay as they are. Ids must be unique
    integers.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ranges = ranges_by_text(later_ranges_of(docs, window))
    cut = docs.join(ranges, "id", "left").select("id", "text", "ranges").mapInArrow(
        _cut(window), "id long, n_words long, n_removed long, kept binary"
    )
    return cut.withColumnRenamed("id", id_column)


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages of 20 words leaves of every document."""
    cut = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
