"""Byte-level BPE encoding and decoding by tree reduction.

A text is encoded by halves: parts of a few thousand characters are encoded on
their own, and neighbours are joined on the way up. A seam can cut through a
token, so a window around it is encoded again. The window grows until both of
its edges are borders that no context can move: a space or line feed after any
other visible character always starts a new match of the split pattern, so
tokens outside the window are certain to stay as they are.

Decoding looks tokens up and concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The published split pattern of the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARS = 1 << 13
LEAF_TOKENS = 1 << 14
WINDOW_CHARS = 64


class ByteBpe:
    """Encoder and decoder for one table of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.leaf = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = {i: t for t, i in ranks.items()}
        self.lengths = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for token, i in ranks.items():
            self.lengths[i] = len(token)
        self.border = re.compile(r"(?<=[^\s\x85\xa0])[ \n]")

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        if len(text) <= LEAF_CHARS:
            return np.array(self.leaf.encode_ordinary(text), np.uint32)
        half = len(text) // 2
        return self._joined(text, half, self.encode(text[:half]), self.encode(text[half:]))

    def _joined(self, text: str, seam: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the text from those of its two parts, with a window around the seam encoded anew."""
        start, size = seam, WINDOW_CHARS
        while start:
            start = max(0, seam - size)
            if borders := [m.start() for m in self.border.finditer(text, start, seam) if m.start() > start]:
                start = borders[-1]
                break
            size *= 2
        found = self.border.search(text, seam + 1)
        end = found.start() if found else len(text)
        window = np.array(self.leaf.encode_ordinary(text[start:end]), np.uint32)
        return np.concatenate(
            [
                left[: len(left) - self._count(left[::-1], text[start:seam])],
                window,
                right[self._count(right, text[seam:end]) :],
            ]
        )

    def _count(self, ids: np.ndarray, text: str) -> int:
        """How many of the first ids make up as many bytes as the text has."""
        n_bytes = len(text.encode())
        return int(np.searchsorted(np.cumsum(self.lengths[ids[:n_bytes]]), n_bytes)) + 1 if n_bytes else 0

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens with these ids."""
        if len(ids) > LEAF_TOKENS:
            half = len(ids) // 2
            return self.decode(ids[:half]) + self.decode(ids[half:])
        tokens = self.tokens
        return b"".join([tokens[i] for i in ids.tolist()])


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank table of a .tiktoken file: one base64 token and its rank per line.

    The vocabulary has a fixed size of some ten thousand tokens.
    """
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row per document: its id, token ids (binary, little-endian 32-bit), and the decoded bytes' SHA-256.

    NULL counts as the empty text, which has no tokens. Texts are encoded whole,
    and special tokens in a text are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                ids = [bpe.encode(text or "") for text in part.column(1).to_pylist()]
                decoded = [hashlib.sha256(bpe.decode(x)).hexdigest() for x in ids]
                yield pa.record_batch(
                    [part.column(0), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(decoded)],
                    names=["id", "ids", "decoded"],
                )

    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(encode, f"id {kind}, ids binary, decoded string").select(
        F.col("id").alias(id_column), F.col("ids").alias("token_ids"), F.col("decoded").alias("decoded_sha256")
    )


def token_report(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "decoded_sha256",
    )
