"""What the data files of a stored table hold, taken from the files themselves."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(*(batch.column(k) for k in (0, 1))):
            footer = pq.read_metadata(pa.BufferReader(content.as_buffer()))
            groups = [footer.row_group(k) for k in range(footer.num_row_groups)]
            codecs = {g.column(c).compression.lower() for g in groups for c in range(g.num_columns)}
            yield pa.record_batch(
                [pa.array([path.as_py()]), pa.array([footer.num_rows]), pa.array([sorted(codecs)], pa.list_(pa.string()))],
                names=["path", "n_rows", "compression"],
            )


def parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per Parquet file below a folder: its path, rows and the compression of its columns.

    Each file is read whole by one task, so this is for tables of moderate files.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(path)
    return files.select("path", "content").mapInArrow(_footers, "path string, n_rows long, compression array<string>")
