"""Packing of tokenised documents into sequences of a fixed length, by best fit up a tree.

Documents become pieces of at most one sequence; only longer documents are cut.
Every partition places its pieces, the longest first, into the sequence with the
least room that still takes them. Then neighbouring partitions bring their
underfull sequences together, and these are placed as items by the same rule,
round after round.

Best fit leaves at most one sequence per task that is half full or less, and two
fuller ones never fit together. So a task hands on that one and its roomiest
others. More could not save a sequence: each round uses up at most as many
others as it has tasks to merge. All the rest is final, and no task of a later
round grows with the data.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakelayer.llm.stored import stored
from lakelayer.llm.text_arrays import pieces, repeated_ranges

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
FAN_IN = 16
# Sequences over half full that a task hands on: FAN_IN for each of five rounds, enough for a million tasks.
HANDED_ON = 5 * FAN_IN
# Words whose ids are remembered before the memory starts anew.
KNOWN_WORDS = 1 << 19
# Lower-case letters that every step before the merges leaves alone.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+").fullmatch
# Texts taken together hold about this much, or are a single longer one.
TEXT_BYTES = 1 << 22


def word_ranks(vocabulary: dict[str, int], word_end: str) -> dict[bytes, int]:
    """The vocabulary as ranks of byte strings, in which a space marks the end of a word.

    Vocabularies write printable bytes as themselves and number the others from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {}
    for token, rank in vocabulary.items():
        stem = token.removesuffix(word_end)
        if all(c in byte_of for c in stem):
            ranks[bytes(byte_of[c] for c in stem) + b" " * (stem != token)] = rank
    return ranks


class WordIds:
    """Token ids of texts, put together from the ids of their words.

    The tokenizer is a byte-level BPE that folds case, drops white space and joins
    nothing across it. So a word has the same ids in every text, and each distinct
    word is encoded once. Words of plain lower-case letters, nearly all, need only
    the merges; the full tokenizer takes the rest.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        model = json.loads(vocabulary)["model"]
        special = {t.content for t in self.tokenizer.get_added_tokens_decoder().values()}
        ranks = word_ranks({t: k for t, k in model["vocab"].items() if t not in special}, model["end_of_word_suffix"])
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends_word = np.zeros(max(ranks.values()) + 1, bool)
        self.ends_word[[rank for token, rank in ranks.items() if token.endswith(b" ")]] = True
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.ends = np.append(self.ends, len(self.ids) + ends)
        self.ids = np.append(self.ids, ids)

    def _places(self, words: list[str]) -> np.ndarray:
        """Where the ids of each of these distinct words lie."""
        new = [word for word in words if word not in self.known]
        if new and len(self.known) > KNOWN_WORDS:
            self._forget()
            new = words
        if plain := [word for word in new if PLAIN_WORD(word)]:
            ids = np.array(self.merges.encode_ordinary(" ".join(plain) + " "), np.uint32)
            self._learn(plain, ids, np.flatnonzero(self.ends_word[ids]) + 1)
        others = [word for word in new if not PLAIN_WORD(word)]
        for k in range(0, len(others), 4096):
            part = others[k : k + 4096]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            self._learn(part, np.fromiter(chain.from_iterable(found), np.uint32), np.cumsum(list(map(len, found))))
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))

    def of(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        # The tokenizer folds case and parts letters and digits from punctuation, so fewer words differ.
        texts = pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z0-9])([!-/:-@\[-`{-~])", r"\1 \2")
        split = pc.ascii_split_whitespace(texts)
        words = pc.list_flatten(split).dictionary_encode()
        at = self._places(words.dictionary.to_pylist())[words.indices.to_numpy()] if len(words) else np.zeros(0, np.int64)
        counts = self.ends[at + 1] - self.ends[at]
        ids = self.ids[repeated_ranges(self.ends[at], counts)]
        n_words = pc.list_value_length(split).to_numpy(zero_copy_only=False)
        borders = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum(n_words))]
        return [ids[a:b] for a, b in zip(borders, borders[1:])]


def _pieces(vocabulary, room: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = None
        for batch in batches:
            words = words or WordIds(vocabulary.value)
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            for row, end, _, _ in pieces(texts, TEXT_BYTES):
                found = words.of(texts.slice(row, end - row))
                rows, numbers, starts, lengths, sums = [], [], [], [], []
                for k, ids in enumerate(found):
                    ids = np.append(ids, END_OF_TEXT).astype("<u4")
                    for number, start in enumerate(range(0, len(ids), room)):
                        part = ids[start : start + room]
                        rows.append(row + k)
                        numbers.append(number)
                        starts.append(start)
                        lengths.append(len(part))
                        sums.append(zlib.crc32(part.tobytes()))
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32())]
                    + [pa.array(x, pa.int64()) for x in (starts, lengths, sums)],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def best_fit(lengths: list[int], room: int) -> list[list[int]]:
    """Place items, given from the longest to the shortest, into as few bins as best fit finds."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(room + 1)]
    some = 0  # bit r is set if a bin has exactly r left
    for item, length in enumerate(lengths):
        if fitting := some >> length:
            left = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[left].pop()
            if not with_room[left]:
                some ^= 1 << left
        else:
            left, chosen = room, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if left > length:
            with_room[left - length].append(chosen)
            some |= 1 << left - length
    return bins


def merged(items: pa.Table, room: int) -> pa.Table:
    """Sequences of the given ones, each placed whole; ``handed_on`` marks those that others may still fill.

    A sequence that takes in others keeps its own number.
    """
    items = items.take(pc.sort_indices(items, [("length", "descending"), ("sequence_id", "ascending")])).combine_chunks()
    bins = best_fit(items.column("length").to_pylist(), room)
    order = items.take(pa.array([item for own in bins for item in own], pa.int64()))
    firsts = np.append(0, np.cumsum([len(own) for own in bins])).astype(np.int64)
    lists = order.column("members").combine_chunks()
    borders = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))[firsts]
    lengths = np.add.reduceat(order.column("length").to_numpy(), firsts[:-1]) if bins else np.zeros(0, np.int64)
    handed_on = np.zeros(len(bins), bool)
    handed_on[np.argsort(lengths, kind="stable")[: HANDED_ON + 1]] = True
    return pa.table(
        {
            "members": pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pc.list_flatten(lists)),
            "length": lengths,
            "sequence_id": order.column("sequence_id").take(pa.array(firsts[:-1])),
            "handed_on": handed_on & (lengths < room),
        }
    )


def _first_round(room: int):
    """Pack all pieces of a partition; sequences are numbered by partition and place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not sum(map(len, batches)):
            return
        found = pa.Table.from_batches(batches)
        found = found.sort_by([("id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]).combine_chunks()
        members = pa.ListArray.from_arrays(pa.array(range(len(found) + 1), pa.int32()), found.to_struct_array().combine_chunks())
        task = TaskContext.get().partitionId()
        numbers = np.arange(len(found)) + (task << 32)
        out = merged(pa.table({"members": members, "length": found.column("length"), "sequence_id": numbers}), room)
        yield from out.append_column("task", pa.array(np.full(len(out), task))).to_batches(max_chunksize=10_000)

    return run


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece, with its sequence and the tokens before it there."""
    for batch in batches:
        lists = batch.column(0)
        counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
        members = pc.list_flatten(lists)
        ends = np.cumsum(members.field("length").to_numpy())
        before = ends - members.field("length").to_numpy()
        firsts = np.cumsum(counts) - counts
        yield pa.record_batch(
            [*members.flatten(), pa.array(np.repeat(batch.column(1).to_numpy(), counts)), pa.array(before - np.repeat(before[firsts], counts))],
            names=[*(field.name for field in members.type), "sequence_id", "offset"],
        )


def pack_documents(
    docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text", sequence_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """One row per piece: its document, number, start and length in tokens, CRC-32 of its ids, sequence and offset there.

    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer with word ends, which
    folds case and drops white space. Every document ends with the id 0, so NULL and empty texts have one token. Repeated
    rows are packed once each, and an empty table gives no rows.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    fields = f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long"
    found = source.mapInArrow(_pieces(docs.sparkSession.sparkContext.broadcast(vocabulary), sequence_tokens), fields)
    sequence = f"members array<struct<{fields.replace(' ', ':').replace(',:', ',')}>>, length long, sequence_id long, handed_on boolean"
    # Dealt by document and piece, every partition sees the same mix of lengths.
    packed = stored(found.hint("rebalance", "id", "piece").mapInArrow(_first_round(sequence_tokens), f"{sequence}, task long"), "sequences")
    last_task = packed.agg(F.max("task")).first()[0] or 0
    final = []
    while last_task:
        last_task //= FAN_IN
        final.append(packed.where("not handed_on"))
        groups = packed.where("handed_on").withColumn("task", F.floor(F.col("task") / FAN_IN)).groupBy("task")

        def merge(key: tuple[pa.Scalar], group: pa.Table) -> pa.Table:
            out = merged(group, sequence_tokens)
            return out.append_column("task", pa.array([key[0].as_py()] * len(out), pa.int64()))

        packed = stored(groups.applyInArrow(merge, f"{sequence}, task long"), "sequences")
    sequences = reduce(DataFrame.unionByName, [*final, packed]).select("members", "sequence_id")
    return sequences.mapInArrow(_placed, f"{fields}, sequence_id long, offset long").withColumnRenamed("id", id_column)


def packing_report(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 2,048 tokens."""
    with open(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), file.read())
