"""The corpus pipeline over a small invented folder, with and without labels."""

from __future__ import annotations

import random

import numpy as np
import pytest

import corpus_pipeline
from lakelayer.llm import toxicity


def text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(3, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    """Invented documents: clean ones, copies, near copies, benchmark items, and toxic ones marked by made-up slurs."""
    rng = random.Random(12)
    clean = {k: text(rng, 120) for k in range(40)}
    item = text(rng, 60)
    toxic = {100 + k: text(rng, 30) + " grumblefrat snorkwit zobblehead " * 4 + text(rng, 30) for k in range(60)}
    copies = {200: clean[3], 201: clean[4].replace(clean[4].split()[60], "changed"), 202: text(rng, 20) + " " + item + " " + text(rng, 20)}
    return clean, toxic, copies, item


def write(spark, folder, docs, labels, item):
    spark.createDataFrame([(k, t, "en", "web", len(t or "")) for k, t in docs.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_out_its_own(spark, tmp_folder, corpus):
    clean, toxic, copies, item = corpus
    labels = [(k, 1, int(k in toxic)) for k in [*clean, *toxic]]
    write(spark, tmp_folder, clean | toxic | copies | {300: None, 301: ""}, labels, item)
    rows = {r.doc_id: r.token_ids for r in corpus_pipeline.run(spark, tmp_folder).collect()}
    assert set(rows) == {*clean, 300}
    assert len(np.frombuffer(rows[0], "<u4")) > 120 and len(rows[300]) == 0


def test_without_labels_no_document_counts_as_toxic(spark, tmp_folder, corpus):
    clean, toxic, _, item = corpus
    write(spark, tmp_folder, clean | toxic, [(1, 1, None)], item)
    docs = spark.read.parquet(f"{tmp_folder}/documents.parquet")
    assert corpus_pipeline.without_toxic(spark, docs, tmp_folder).count() == len(clean) + len(toxic)


def test_a_small_share_of_very_many_rows_is_not_empty(spark, monkeypatch):
    """The share of rows to learn from is tiny, as for a table of many billions."""
    rows = spark.range(200_000).selectExpr("id", "concat('word', id % 7) text", "int(id % 7 = 0) label")
    assert toxicity.fit(rows, rows=40, passes=1)
