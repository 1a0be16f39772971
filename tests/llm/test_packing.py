"""Packing of invented documents: ids as the tokenizer gives them, sequences without gaps, few of them."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lakelayer.llm import packing


@pytest.fixture(scope="module")
def vocabulary() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Invented texts with odd white space, joined marks and special names, empty and very long ones."""
    rng = random.Random(4)
    words = ["River", "don't", "Été", "́x", "a b", "x\x1fy", " ", "<|endoftext|>", "12345", "ΣΑΣ", "\U0001f600\U0001f600", "İi", "'s", "...?!", "z\u0085z"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", "\t ", "\r\n", "\x0b"]) for _ in range(n))
    return [None, "", " \n ", *words, *(text(rng.randint(1, 400)) for _ in range(150)), text(9000), "x" * 5000, text(700), text(700)]


def expected_ids(vocabulary, text) -> np.ndarray:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")


def test_pieces_and_places(spark, vocabulary, texts):
    docs = spark.createDataFrame([(k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, length int, id int")
    rows = packing.pack_documents(docs.repartition(4), vocabulary).collect()
    total = 0
    for k, text in enumerate(texts):
        ids = expected_ids(vocabulary, text)
        own = sorted((r for r in rows if r.doc_id == k), key=lambda r: r.piece)
        total += len(ids)
        assert [(r.piece, r.start, r.length) for r in own] == [(n, s, min(2048, len(ids) - s)) for n, s in enumerate(range(0, len(ids), 2048))]
        assert [r.ids_crc32 for r in own] == [zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in own]
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(sequences) <= -(-total // 2048) + 1


def test_plain_words_have_the_ids_of_the_tokenizer(vocabulary):
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlucmfwypvbgkqjxzéüßñ", k=rng.randint(1, 20))) for _ in range(20_000)]
    tokenizer = Tokenizer.from_str(vocabulary)
    expected = [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]
    assert [ids.tolist() for ids in packing.WordIds(vocabulary).of(pa.array(words, pa.large_string()))] == expected


def test_empty_table(spark, vocabulary):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).collect() == []


def test_best_fit_takes_the_tightest_place():
    assert packing.best_fit([7, 6, 4, 3, 3], 10) == [[0, 3], [1, 2], [4]]
    assert packing.best_fit([10, 10], 10) == [[0], [1]]


def test_rounds_of_many_tasks_save_as_much_as_one_merge():
    """Handing on only the roomiest sequences costs nothing against handing on all."""
    rng = random.Random(8)
    for _ in range(5):
        tasks = []
        for task in range(40):
            lengths = [rng.randint(1030, 2048) for _ in range(150)] + [rng.randint(1, 900)]
            tasks.append(pa.table({"members": [[1]] * 151, "length": lengths, "sequence_id": [task * 1000 + k for k in range(151)]}))
        whole = len(packing.merged(pa.concat_tables(tasks), 2048))
        final, width = 0, len(tasks)
        tasks = [packing.merged(t, 2048) for t in tasks]
        while True:
            handed_on = [t.filter(t["handed_on"]) for t in tasks]
            final += sum(len(t) for t in tasks) - sum(len(t) for t in handed_on)
            if width == 1:
                break
            width = -(-width // packing.FAN_IN)
            tasks = [packing.merged(pa.concat_tables(handed_on[k * 16 : k * 16 + 16]), 2048) for k in range(width)]
        assert final + len(handed_on[0]) == whole
