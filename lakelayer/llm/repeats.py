"""Finding every repeated window of a fixed length without comparing all windows.

The starts of a text's windows are grouped into blocks. All windows of a block
contain one and the same short stretch, its anchor, which is chosen by the
window's own content. Equal windows therefore have equal anchors wherever they
stand, and only blocks whose anchor occurs again need a closer look:

* Blocks with equal text repeat each other as a whole.
* Of each different text one block is left open where its anchor has several
  texts. Only these blocks are compared window by window.

All steps are aggregations and joins on hashes, so an anchor with very many
copies is reduced before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayer.llm.text_arrays import RangeHashes, repeated_ranges
from lakelayer.session import workspace_root

BLOCK_SCHEMA = "id long, anchor long, name long, start int, n int"


def window_starts(offsets: np.ndarray, window: int) -> np.ndarray:
    """All starts of whole windows inside the texts that the offsets bound."""
    return repeated_ranges(offsets[:-1], np.maximum(np.diff(offsets) - window + 1, 0))


def block_batch(
    ids: pa.Array, offsets: np.ndarray, hashes: RangeHashes, window: int, starts: np.ndarray, chosen: np.ndarray,
    anchors: np.ndarray,
) -> pa.RecordBatch:
    """Blocks of consecutive window starts that chose the same anchor occurrence.

    ``chosen`` numbers the anchor occurrence of each start, ``anchors`` is its hash.
    """
    edges = np.flatnonzero(np.diff(chosen, prepend=-1) | (np.diff(starts, prepend=-1) != 1)) if len(starts) else starts
    ends = np.append(edges[1:], len(starts))[: len(edges)]
    first, last = starts[edges], starts[ends - 1]
    text = np.searchsorted(offsets, first, "right") - 1
    return pa.record_batch(
        [
            ids.take(pa.array(text)),
            pa.array(anchors[edges].view(np.int64)),
            pa.array(hashes.of(first, last + window).view(np.int64)),
            pa.array((first - offsets[text]).astype(np.int32)),
            pa.array((ends - edges).astype(np.int32)),
        ],
        names=["id", "anchor", "name", "start", "n"],
    )


def classify(blocks: DataFrame) -> DataFrame:
    """Blocks that repeat or may do so, as (id, start, n, anchor, is_first, copies, texts).

    ``is_first``: the block is the first of its text, by id and start.
    ``copies``: blocks with this text. ``texts``: different texts around the anchor.
    Blocks without a copy whose anchor has no other text are left out.
    """
    workspace_root(blocks.sparkSession)  # checkpoints need a shared folder
    # All uses of the blocks filter alike and read all columns, so that Spark shuffles them once.
    blocks = blocks.where("anchor is not null and name is not null")
    again = blocks.groupBy("anchor").agg(F.count("*").alias("blocks")).where("blocks > 1").select("anchor")
    shared = blocks.join(again, "anchor", "left_semi")
    names = shared.groupBy("anchor", "name").agg(
        F.min(F.struct("id", "start", "n")).alias("first"), F.count("*").cast("int").alias("copies")
    )
    texts = names.groupBy("anchor").agg(F.count("first").cast("int").alias("texts"))
    return (
        shared.join(names.join(texts, "anchor"), ["anchor", "name"])
        .withColumn("is_first", F.struct("id", "start", "n") == F.col("first"))
        .where("copies > 1 or texts > 1")
        .select("id", "start", "n", "anchor", "is_first", "copies", "texts")
        .checkpoint()
    )


def ranges_by_text(ranges: DataFrame) -> DataFrame:
    """One row per text with the list of its (start, n) ranges."""
    return ranges.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("ranges"))


def covered(ranges: list[dict] | None, window: int) -> np.ndarray:
    """Disjoint, ordered (from, to) stretches that the windows of these start ranges cover."""
    if not ranges:
        return np.zeros((0, 2), np.int64)
    spans = np.array(sorted((r["start"], r["start"] + r["n"] - 1 + window) for r in ranges))
    reach = np.maximum.accumulate(spans[:, 1])
    new = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[new, 0], reach[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]], 1)
