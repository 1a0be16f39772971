"""Corpus operators on small invented texts, against brute force, round trips and library results."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from lakelayer.llm import (
    byte_bpe,
    components,
    decontamination,
    exact_dedup,
    host_reputation,
    html_wrappers,
    near_dedup,
    personal_data,
    recompression,
    suffix_arrays,
    suffix_dedup,
    toxicity,
)

DOCS = "doc_id long, text string, id int, seed string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: empty, NULL, copies, shared passages, repeats inside one text and one long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(3000)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, other = text(90), text(25)
    made = [None, "", " \n\t ", "one", "a b c d", text(300), text(60) + " " + passage + " " + text(40), passage + "\n" + text(50)]
    made += [made[5], made[5], text(30) + " " + other + " " + text(10), other, "x " * 400, text(9000), passage + " " + passage, made[5] + " end"]
    return dict(enumerate(made))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, 7, "x") for k, t in texts.items()], DOCS).repartition(3)


def test_exact_duplicates(docs, texts):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, keep="largest").collect()}
    groups: dict[str, list[int]] = {}
    for k, t in texts.items():
        groups.setdefault(t or "", []).append(k)
    for t, members in groups.items():
        for k in members:
            assert (rows[k].keep_id, rows[k].group_size, rows[k].kept) == (max(members), len(members), k == max(members))
            assert rows[k].text_sha256 == hashlib.sha256(t.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {min(m) for m in groups.values()}


@pytest.mark.parametrize("texts_in_a_shard", [suffix_dedup.SHARD_TEXTS, 1])
def test_repeated_strings_match_brute_force(docs, texts, texts_in_a_shard, monkeypatch):
    """Both ways to settle an anchor: sorted in one shard, and counted by many tasks."""
    monkeypatch.setattr(suffix_dedup, "SHARD_TEXTS", texts_in_a_shard)
    window, seen = 400, {}
    data = {k: (t or "").encode() for k, t in texts.items()}
    for b in data.values():
        for i in range(len(b) - window + 1):
            seen[b[i : i + window]] = seen.get(b[i : i + window], 0) + 1
    for r in suffix_dedup.remove_repeated_strings(docs).collect():
        b = data[r.doc_id]
        gone = set()
        for i in range(len(b) - window + 1):
            if seen[b[i : i + window]] > 1:
                gone.update(range(i, i + window))
        assert r.kept == bytes(x for i, x in enumerate(b) if i not in gone)
        assert (r.n_bytes, r.n_removed) == (len(b), len(gone))


def test_search_for_repeated_strings_needs_little_memory():
    # Invented texts of 5 KB; the step may not hold arrays over all of them at once.
    made = ["".join(random.Random(i).choices("abcdefgh ", k=5000)) for i in range(800)]
    batch = pa.record_batch([pa.array(range(len(made)), pa.int64()), pa.array(made)], names=["id", "text"])
    tracemalloc.start()
    try:
        n_starts = sum(pc.sum(b.column(4)).as_py() for b in suffix_dedup._blocks(400, 128)(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_starts == 800 * (5000 - 400 + 1)
    assert peak < 100 << 20


def test_repeated_passages_match_brute_force(docs, texts):
    rows, seen = {r.doc_id: r for r in recompression.remove_repeated_passages(docs).collect()}, set()
    for k, t in texts.items():
        words, gone = re.findall(r"[^\x20\x09-\x0D]+", t or ""), set()
        for i in range(len(words) - 19):
            if tuple(words[i : i + 20]) in seen:
                gone.update(range(i, i + 20))
            seen.add(tuple(words[i : i + 20]))
        assert rows[k].kept == " ".join(w for i, w in enumerate(words) if i not in gone).encode()
        assert (rows[k].n_words, rows[k].n_removed) == (len(words), len(gone))


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(3)
    for n, kinds in ((1, 1), (2, 1), (40, 2), (500, 3), (300, 1), (400, 90)):
        s = rng.integers(1, kinds + 1, n)
        assert suffix_arrays.suffix_array(s).tolist() == sorted(range(n), key=lambda i: s[i:].tolist())


def test_near_duplicates_link_only_similar_texts(spark):
    rng = random.Random(2)
    base = [f"w{rng.randint(0, 9999)}" for _ in range(400)]
    edited = lambda at: " ".join(w if i not in at else "other" for i, w in enumerate(base))
    made = [edited({}), edited({200}).upper(), edited({10, 90, 250}), edited(set(range(0, 400, 9))), None, " ", "a b", "A  b"]
    rows = near_dedup.near_duplicates(spark.createDataFrame([(k, t, 7, "x") for k, t in enumerate(made)], DOCS), percent=85)
    found = {r.doc_id: (r.component_id, r.kept) for r in rows.collect()}
    assert [found[k][0] for k in range(8)] == [0, 0, 0, 3, 4, 5, 6, 6]
    assert [k for k in range(8) if found[k][1]] == [0, 3, 4, 5, 6]


def test_near_duplicates_join_copies_edited_in_other_places(spark):
    """Made-up copies are near duplicates of their original but not of each other; all belong to its component."""
    rng = random.Random(8)
    original = [f"w{rng.randrange(10**6)}" for _ in range(900)]
    made = {1000: " ".join(original)}
    for k in range(300):
        copy = list(original)
        for at in rng.sample(range(5, 895), 11):
            copy[at] = f"edit{k}x{at}"
        made[k] = " ".join(copy)
    sets = {k: {tuple(t.split()[i : i + 5]) for i in range(896)} for k, t in made.items()}
    alike = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    assert all(alike(k, 1000) >= 0.85 for k in range(300)) and alike(0, 1) < 0.85
    rows = near_dedup.near_duplicates(spark.createDataFrame([(k, t, 7, "x") for k, t in made.items()], DOCS), percent=85)
    assert {r.component_id for r in rows.collect()} == {0}


def test_near_duplicates_among_filled_in_forms(spark):
    """Made-up forms are alike but no near duplicates; each has one nearly equal copy, which must be found."""
    rng = random.Random(6)
    form = [f"form{k}" for k in range(300)]
    made = []
    for k in range(150):
        filled = form + [f"own{k}x{i}" for i in range(60)]
        made += [filled, [*filled[:320], f"copy{k}", *filled[321:]]]
    order = list(range(300))
    rng.shuffle(order)
    rows = near_dedup.near_duplicates(
        spark.createDataFrame([(k, " ".join(made[at]), 7, "x") for k, at in enumerate(order)], DOCS), percent=85
    )
    pairs = {}
    for k, at in enumerate(order):
        pairs.setdefault(at // 2, []).append(k)
    assert {r.doc_id: r.component_id for r in rows.collect()} == {k: min(pair) for pair in pairs.values() for k in pair}


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.id, r.component) for r in components.connected_components(links).collect()} == {(k, 0) for k in range(1, 60)}


def test_benchmark_items_are_found_with_small_changes(spark):
    rng = random.Random(8)
    text = lambda n: [f"t{rng.randint(0, 9999)}" for _ in range(n)]
    item, filler = text(40), text(300)
    changed = [*item[:38], "new", item[39]]
    made = [filler + item + filler, filler[:50] + changed, item[:20] + filler, filler]
    docs = spark.createDataFrame([(k, " ".join(t).upper(), 7, "x") for k, t in enumerate(made)] + [(9, None, 1, ""), (10, "", 1, "")], DOCS)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "too short"), (3, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.start_word, r.similarity) for r in decontamination.contaminated(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1)}
    assert found[0, 1] == (300, 1.0)
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()} == {2, 3, 9, 10}


def test_tokens_match_the_library_and_decode(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_documents(docs, ranks).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_toxicity_generalises_to_held_out_texts(spark):
    # Invented texts: a rude word makes a text toxic.
    rng = random.Random(1)
    rows = []
    for k in range(900):
        words = rng.choices([f"plain{i}" for i in range(200)], k=30)
        if k % 3 == 0:
            words[rng.randint(0, 29)] = rng.choice(["rudeword", "nastyword"])
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    data = spark.createDataFrame(rows, "id long, text string, label int")
    weights = toxicity.fit(data.where("id < 700"))
    odd = spark.createDataFrame([(1000, "", 0), (1001, None, 0)], "id long, text string, label int")
    scores = {r.id: r.score for r in toxicity.score(data.union(odd), weights, id_column="id").collect()}
    right = [(scores[k] >= 0.5) == bool(label) for k, _, label in rows if k >= 700]
    assert sum(right) / len(right) > 0.97
    assert scores[1000] == scores[1001] < 0.5


def test_personal_data_and_revealed_spans(spark):
    # All addresses and numbers are made up for this test.
    made = [f"write to user{k}@mail{k}.example.org today" for k in range(30)]
    made += ["write to anna [at] example [dot] org now", "see anna [at] example [dot] org now", "host 10.0.0.300 or 10.0.0.3", None, ""]
    made += ["card 4111 1111 1111 1111, no 4111 1111 1111 1112", "call +1 (017) 555-7713 now"]
    docs = spark.createDataFrame([(k, t, 7, "x") for k, t in enumerate(made)], DOCS)
    rows = personal_data.find_personal_data(docs).select("doc_id", personal_data.listed(F.col("spans")).alias("spans")).collect()
    spans = {r.doc_id: r.spans for r in rows}
    assert spans[3] == "email:9:32"
    assert spans[30] == "email:9:36"
    assert spans[31] == "email:4:31"  # the same address, known from the text above
    assert [spans[k] for k in range(32, 37)] == ["ip:19:27", "", "", "card:5:24", "phone:5:22"]


def test_urls(spark):
    urls = ["https://a.example.com/en/1", "http://WWW.Example.com/en/?q", "x://b.net/fr/", "http://c.org?x=/es/", "plain", None]
    pages = spark.createDataFrame([(k, u, 1) for k, u in enumerate(urls)], "page_id long, url string, n int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in host_reputation.judge_urls(pages).collect()}
    assert found[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert found[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert found[2] == ("b.net", "/fr/", "net/fr/", "block")
    assert found[3] == ("c.org", "", None, "allow")
    assert found[4][:3] == found[5][:3] == ("", "", None)


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; B</h1><p><b>one\n two<br>three<p>four</p><div class=\"comments\"><p>me too</p></div>"
        "<script>var t='</p>';</script><p>five</article><footer>end</footer>"
    )
    rows = [(1, "http://h.org/1", page, "x"), (2, None, None, "x"), (3, "http://h.org/2", "", "x"), (4, "http://h.org/1", page, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in html_wrappers.extract_main_text(pages).collect()}
    assert found == {1: "A & B\none two three\nfour\nfive", 2: "", 3: "", 4: "A & B\none two three\nfour\nfive"}


def main_texts(spark, rows: list[tuple[str | None, str]]) -> list[str]:
    pages = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "page_id long, url string, html string")
    return [r.text for r in html_wrappers.extract_main_text(pages).orderBy("page_id").collect()]


def test_main_text_of_a_host_with_several_templates(spark):
    """An article element on some pages, or on pages without a URL, takes no text from the others."""
    article = "<body><article><p>First story</p></article><div>Other</div></body>"
    plain = "<body><div><p>A story in a plain division</p></div><ul><li>Link</li></ul></body>"
    listed = "<body><section><p>Short</p></section><ul><li>" + "Many links " * 30 + "</li></ul></body>"
    rows = [(url, page) for url in ("http://a.example/x", None) for page in (article, plain)]
    expected = ["First story", "A story in a plain division"]
    assert main_texts(spark, [*rows, ("http://a.example/y", listed), (None, listed)])[:4] == expected * 2


def test_main_text_container_by_the_text_of_all_pages(spark):
    """One page with a short text and a long list doesn't turn the list into the main text of its host."""
    page = lambda text, links: f"<body><div><p>{text}</p></div><ul><li>{links}</li></ul></body>"
    texts = ["s" * 90, *(c * 4000 for c in "abc")]
    rows = [("http://a.example/x", page(text, "l" * (300 if len(text) == 90 else 100))) for text in texts]
    assert main_texts(spark, rows) == texts


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert toxicity.fit(spark.createDataFrame([], "id long, text string, label int")).keys() <= {2**toxicity.BITS}
    for result in (
        exact_dedup.exact_duplicates(none), suffix_dedup.remove_repeated_strings(none), near_dedup.near_duplicates(none),
        recompression.remove_repeated_passages(none), decontamination.contaminated(none, items), toxicity.score(none, {}),
        personal_data.find_personal_data(none), host_reputation.judge_urls(pages), html_wrappers.extract_main_text(pages),
    ):
        assert result.count() == 0
