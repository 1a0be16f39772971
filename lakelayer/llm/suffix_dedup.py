"""Removal of long byte strings that occur anywhere else in a corpus.

Blocks around shared anchors (see ``repeats``) are dealt to shards by their
anchor, and each shard sorts the suffixes of its texts by induced sorting. Two
equal strings are neighbours in that order, and the common prefix with a
neighbour tells whether a string is repeated.

No shard may grow with the corpus. So an anchor with more than ``SHARD_TEXTS``
different texts is not sorted in one shard. Its windows are counted by their hash
instead, which any number of tasks can share and which gives the same answer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.repeats import BLOCK_SCHEMA, block_batch, classify, covered, ranges_by_text, window_starts
from lakelayer.llm.suffix_arrays import common_prefixes, suffix_array
from lakelayer.llm.text_arrays import RangeHashes, byte_hashes, pieces

WINDOW_BYTES = 400
ANCHOR_BYTES = 128
SHARD_BYTES = 1 << 20
SHARD_TEXTS = 1000
# A dozen arrays hold eight bytes for every byte of a piece, so small pieces keep tasks small.
TEXT_BYTES = 1 << 18


def _smallest_in(values: np.ndarray, span: int) -> np.ndarray:
    """The minimum of every ``span`` neighbours, by first position."""
    n = len(values)
    rows = np.append(values, np.full(-n % span, values.max(initial=0))).reshape(-1, span)
    left = np.minimum.accumulate(rows, 1).ravel()
    right = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(right[: n - span + 1], left[span - 1 : n])


def _blocks(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in pieces(batch.column(1), TEXT_BYTES):
                starts = window_starts(offsets, window)
                if not len(starts):
                    continue
                hashes = byte_hashes(data)
                grams = hashes.all_of_length(anchor)
                low = np.uint64((1 << len(grams).bit_length()) - 1)
                best = _smallest_in((grams & ~low) | np.arange(len(grams), dtype=np.uint64), window - anchor + 1)
                chosen = (best[starts] & low).astype(np.int64)
                yield block_batch(batch.column(0).slice(row, end - row), offsets, hashes, window, starts, chosen, grams[chosen])

    return run


def _open_texts(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            columns = [batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2)]
            rows = [
                (id_, b["anchor"], b["start"], text[b["start"] : b["start"] + b["n"] - 1 + window], b["texts"])
                for id_, text, blocks in zip(*(c.to_pylist() for c in columns))
                for b in blocks
            ]
            for at in range(0, len(rows), 4096):
                names = ["id", "anchor", "start", "text", "texts"]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows[at : at + 4096]], _OPEN)

    return run


_OPEN = pa.schema([("id", pa.int64()), ("anchor", pa.int64()), ("start", pa.int32()), ("text", pa.binary()), ("texts", pa.int32())])


def _shard_repeats(window: int):
    """Start ranges of repeated windows among the texts of each shard."""

    def solved(ids: list, starts: list, texts: list) -> pa.RecordBatch:
        data = np.frombuffer(b"\0".join(texts), np.uint8)
        offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
        # Zero is no separator of its own: shift all bytes and set the places between texts apart.
        symbols = data.astype(np.int64) + 2
        symbols[offsets[1:-1] - 1] = 1
        valid = np.zeros(len(symbols), bool)
        counts = np.array([len(t) - window + 1 for t in texts])
        inside = np.concatenate([np.arange(o, o + n) for o, n in zip(offsets, counts)])
        valid[inside] = True
        order = suffix_array(symbols)
        order = order[valid[order]]
        common = common_prefixes(RangeHashes(symbols.astype(np.uint64)), order[:-1], order[1:], window) == window
        repeated = np.zeros(len(symbols) + 1, bool)
        repeated[order[:-1][common]] = True
        repeated[order[1:][common]] = True
        edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0))
        first, end = edges[::2], edges[1::2]
        text = np.searchsorted(offsets, first, "right") - 1
        return pa.record_batch(
            [
                pa.array(np.array(ids, np.int64)[text]),
                pa.array((first - offsets[text] + np.array(starts, np.int64)[text]).astype(np.int32)),
                pa.array((end - first).astype(np.int32)),
            ],
            names=["id", "start", "n"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, texts, size, last = [], [], [], 0, None
        for batch in batches:
            for id_, anchor, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if size > SHARD_BYTES and anchor != last:
                    yield solved(ids, starts, texts)
                    ids, starts, texts, size = [], [], [], 0
                ids.append(id_)
                starts.append(start)
                texts.append(text)
                size, last = size + len(text), anchor
        if texts:
            yield solved(ids, starts, texts)

    return run


def _window_hashes(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                codes = byte_hashes(np.frombuffer(text, np.uint8)).all_of_length(window)
                yield pa.record_batch(
                    [
                        pa.array(codes.view(np.int64)),
                        pa.array(np.full(len(codes), id_, np.int64)),
                        pa.array(np.arange(start, start + len(codes), dtype=np.int32)),
                    ],
                    names=["hash", "id", "start"],
                )

    return run


def repeated_ranges_of(docs: DataFrame, window: int = WINDOW_BYTES, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Rows (id, start, n): n neighbouring window starts whose strings occur elsewhere too.

    ``docs`` has an integer ``id`` and a ``text``.
    """
    blocks = classify(docs.mapInArrow(_blocks(window, anchor), BLOCK_SCHEMA))
    whole = blocks.where("copies > 1").select("id", "start", "n")
    left = blocks.where("is_first and texts > 1").groupBy("id").agg(
        F.collect_list(F.struct("anchor", "start", "n", "texts")).alias("blocks")
    )
    # An outer join, so that this and the later join of texts share one shuffle.
    texts = (
        docs.join(left, "id", "left")
        .select("id", "text", "blocks")
        .mapInArrow(_open_texts(window), "id long, anchor long, start int, text binary, texts int")
    )
    sharded = (
        texts.where(F.col("texts") <= SHARD_TEXTS)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .select("id", "anchor", "start", "text")
        .mapInArrow(_shard_repeats(window), "id long, start int, n int")
    )
    windows = texts.where(F.col("texts") > SHARD_TEXTS).select("id", "start", "text").mapInArrow(
        _window_hashes(window), "hash long, id long, start int"
    )
    again = windows.groupBy("hash").agg(F.count("*").alias("places")).where("places > 1").select("hash")
    counted = windows.join(again, "hash", "left_semi").select("id", "start", F.lit(1).alias("n"))
    return whole.unionByName(sharded).unionByName(counted)


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, text, ranges in zip(*(c.to_pylist() for c in batch.columns)):
                text = (text or "").encode()
                spans = covered(ranges, window)
                edges = [0, *spans.ravel().tolist(), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((id_, len(text), len(text) - len(kept), len(spans), kept))
            names = ["id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _CUT)

    return run


_CUT = pa.schema([("id", pa.int64()), *((n, pa.int64()) for n in ("n_bytes", "n_removed", "n_spans")), ("kept", pa.binary())])


def remove_repeated_strings(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = WINDOW_BYTES
) -> DataFrame:
    """One row per document: length, removed bytes and runs, and the bytes that stay.

    Every byte is removed that lies in a string of ``window`` bytes which also
    starts at another place, in the same document or another. All places count,
    the first one too. NULL counts as empty; texts shorter than the window are
    kept whole. Ids must be unique integers.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ranges = ranges_by_text(repeated_ranges_of(docs, window))
    cut = docs.join(ranges, "id", "left").select("id", "text", "ranges").mapInArrow(
        _cut(window), "id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    return cut.withColumnRenamed("id", id_column)


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of every document."""
    cut = remove_repeated_strings(spark.read.parquet(f"{folder}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
