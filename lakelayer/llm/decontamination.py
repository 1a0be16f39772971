"""Finding benchmark items inside documents.

Each document is looked at through windows as long as an item. Only windows that
share a shingle with the item can be similar to it, so the shared shingles give
the places to look at. Windows and items then get a SimHash fingerprint, cut
into one block more than the radius: two fingerprints within the radius agree in
at least one block, so a join on blocks misses none of them. The weighted
similarity of the full shingle lists decides.

Everything is DataFrame expressions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At similarity 0.8 fingerprints differ in about 10 of 64 bits; 21 is four deviations more.
RADIUS = 21
# Shingles of all items that are sent to every task; beyond that both sides are shuffled.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of a text in lower case; NULL gives an empty list."""
    white = " \t\n\x0b\f\r"
    return F.coalesce(F.split(F.btrim(F.lower(text), F.lit(white)), f"[{white}]+"), F.array().cast("array<string>"))


def shingle_at(words: Column, place: Column) -> Column:
    """Hash of the five words from a place on, counted from 0."""
    return F.xxhash64(*(F.get(words, place + k) for k in range(SHINGLE_WORDS)))


def shingles_of(words: Column) -> Column:
    """Hashes of all runs of five words; none for fewer words."""
    last = F.size(words) - SHINGLE_WORDS
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda i: shingle_at(words, i))).otherwise(
        F.array().cast("array<bigint>")
    )


def simhash(shingles: Column) -> Column:
    """64-bit fingerprint: each bit is the majority of that bit over the shingles, by their count."""
    votes = lambda s, bit: F.aggregate(s, F.lit(0), lambda total, h: total + F.getbit(h, bit).cast("int") * 2 - 1)
    value = lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    majority = lambda s: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("long"),
        lambda bits, bit: bits.bitwiseOR(F.when(votes(s, bit) > 0, value(bit)).otherwise(0)),
    )
    # As the element of an outer array, the list of shingles is built once and not for every bit.
    return F.transform(F.array(shingles), majority)[0]


def blocks(fingerprint: Column) -> Column:
    """The fingerprint's RADIUS + 1 blocks, each told apart by its number."""
    edges = [round(64 * k / (RADIUS + 1)) for k in range(RADIUS + 2)]
    bits = lambda a, b: F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
    return F.array(*(bits(a, b) + 8 * k for k, (a, b) in enumerate(zip(edges, edges[1:]))))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Common shingles by count, as a share of the union."""
    count = lambda shingles, h: F.size(F.filter(shingles, lambda x: x == h))
    common = F.aggregate(F.array_distinct(a), F.lit(0), lambda total, h: total + F.least(count(a, h), count(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def contaminated(
    docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rows (document id, item_id, start_word, similarity): the best window for each item a document holds.

    ``items`` has ``item_id`` and ``text``. Texts and items with fewer than five
    words, and NULLs, match nothing. Repeated item ids give one row each time
    their text differs.
    """
    items = (
        items.select("item_id", words_of(F.col("text")).alias("words"))
        .select("item_id", shingles_of(F.col("words")).alias("item"))
        .where(F.size("item") > 0)
        .distinct()
    )
    places = items.select("item_id", F.size("item").alias("n"), F.posexplode("item").alias("at", "hash"))
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)
    texts = docs.select(F.col(id_column).alias("id"), words_of(F.col(text_column)).alias("words"))
    # Common shingles on one diagonal point to one window.
    starts = (
        texts.select("id", F.posexplode(shingles_of(F.col("words"))).alias("place", "hash"))
        .join(places, "hash")
        .select("id", "item_id", "n", F.greatest(F.col("place") - F.col("at"), F.lit(0)).alias("start"))
        .distinct()
        .groupBy("id")
        .agg(F.collect_list(F.struct("item_id", "n", "start")).alias("starts"))
    )
    cut = lambda s: F.struct(
        s["item_id"], s["start"].alias("start_word"), F.slice("words", s["start"] + 1, s["n"] + SHINGLE_WORDS - 1).alias("words")
    )
    windows = (
        texts.join(starts, "id")
        .select("id", F.inline(F.transform("starts", cut)))
        .select("id", "item_id", "start_word", shingles_of(F.col("words")).alias("window"))
        .withColumn("window_print", simhash(F.col("window")))
    )
    prints = items.withColumn("item_print", simhash(F.col("item")))
    found = windows.withColumn("block", F.explode(blocks(F.col("window_print")))).join(
        prints.withColumn("block", F.explode(blocks(F.col("item_print")))), ["item_id", "block"]
    )
    near = found.where(F.bit_count(F.col("window_print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    return (
        near.select("id", "item_id", "start_word", "window", "item")
        .distinct()
        .withColumn("similarity", weighted_similarity(F.col("window"), F.col("item")))
        .where(F.col("similarity") >= similarity)
        .groupBy("id", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start_word"))).alias("best"))
        .select(F.col("id").alias(id_column), "item_id", (-F.col("best.col2")).alias("start_word"), "best.similarity")
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their own columns."""
    return docs.join(contaminated(docs, items).select("doc_id").distinct(), "doc_id", "left_anti")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds an item of the benchmark, with the item and the similarity."""
    return contaminated(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
