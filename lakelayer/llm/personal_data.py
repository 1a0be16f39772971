"""Personal data in texts: fixed formats, and others that their surroundings give away.

E-mail addresses, IP addresses, card and phone numbers in the common formats are
found by pattern. They are also the seeds of a bootstrap: the word before a seed
becomes a lexical pattern of its kind. Spark scores patterns and instances in
turns on the graph between them. A pattern is as good as the instances it finds,
an instance as good as its best pattern. Spans in looser formats, such as
``name [at] host.org`` or a phone number without a plus sign, are accepted if a
pattern of high confidence stands before them at one place at least.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.session import workspace_root

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
MIN_SEEDS = 5  # different seeds that a pattern needs
CONFIDENCE = 0.8

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[^0-9]+")

# Looser formats, by kind, each with characters that any match has.
_LOOSE = (
    ("email", ("at]", "at)"), re.compile(r"[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,4}")),
    ("ip", ("[.]",), re.compile(r"(?<![\w:.])(?:[0-9]{1,3}\[\.\]){3}[0-9]{1,3}(?![\w.])")),
    ("ip", (":",), re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![\w:])")),
    ("card", (".", "/", "_"), re.compile(r"(?<![\w.])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![\w.])")),
    ("phone", ("-", ".", " "), re.compile(r"(?<![\w+.)-])(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")),
)
_WORD_BEFORE = re.compile(r"(\w+)\W*$")


def _digits(text: str) -> str:
    return _NUMBER.sub("", text)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        before = text[end:at]
        start = end + len(before.rstrip(_LOCAL))
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append((start, end := domain.end()))
        at = text.find("@", at + 1)
    return found


def standard_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans in the common formats by kind, in code points, end exclusive."""
    spans = {kind: [] for kind in KINDS}
    if "@" in text:
        spans["email"] = _emails(text)
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            spans["card"].append(m.span())
    spans["ip"] = [m.span() for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) < 256 for p in m[0].split("."))]
    if "+" in text:
        spans["phone"] = [m.span() for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


def loose_spans(text: str, taken: list[tuple[int, int]]) -> list[tuple[str, int, int]]:
    """Spans in looser formats that touch no span already taken."""
    found = []
    for kind, marks, pattern in _LOOSE:
        for m in pattern.finditer(text) if any(mark in text for mark in marks) else ():
            if all(m.end() <= a or b <= m.start() for a, b in taken):
                found.append((kind, *m.span()))
                taken = [*taken, m.span()]
    return found


_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("instance", pa.string()), ("seed", pa.bool_())])
_SPAN_SQL = "array<struct<kind:string,start:int,end:int,pattern:string,instance:string,seed:boolean>>"


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            part = batch.slice(at, 1024)
            rows = []
            for text in part.column(1).to_pylist():
                text = text or ""
                known = [(kind, *span) for kind, spans in standard_spans(text).items() for span in spans]
                spans = [(*s, True) for s in known] + [(*s, False) for s in loose_spans(text, [s[1:] for s in known])]
                rows.append(
                    [
                        {
                            "kind": kind, "start": a, "end": b, "seed": seed,
                            "pattern": w[1].lower() if (w := _WORD_BEFORE.search(text, max(0, a - 40), a)) else "",
                            "instance": re.sub(r"\W+", "", text[a:b]).lower(),
                        }
                        for kind, a, b, seed in spans
                    ]
                )
            yield pa.record_batch([part.column(0), pa.array(rows, pa.list_(_SPAN))], names=["id", "spans"])


def pattern_confidence(spans: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Rows (kind, pattern) of patterns whose instances are trusted.

    ``spans`` has kind, pattern, instance and seed. Seeds have trust 1. Another
    instance has the trust of its best pattern, and a pattern the mean trust of
    its instances, with one distrusted instance added against chance.
    """
    edges = spans.where("pattern != ''").groupBy("kind", "pattern", "instance").agg(F.max("seed").alias("seed")).checkpoint()
    trusted = edges.withColumn("trust", F.col("seed").cast("double"))
    for turn in range(rounds):
        patterns = trusted.groupBy("kind", "pattern").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("confidence"), F.sum(F.col("seed").cast("int")).alias("seeds")
        )
        if turn < rounds - 1:
            best = (
                edges.where("not seed")
                .join(patterns.where(F.col("seeds") >= MIN_SEEDS), ["kind", "pattern"])
                .groupBy("kind", "instance")
                .agg(F.max("confidence").alias("best"))
            )
            trusted = edges.join(best, ["kind", "instance"], "left").withColumn(
                "trust", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("best", F.lit(0.0)))
            )
    return patterns.where((F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= CONFIDENCE)).select("kind", "pattern")


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (kind, start, end, ..., seed).

    ``seed`` tells spans in common formats from those that a pattern revealed.
    NULL and empty texts have no spans. Ids must be unique.
    """
    workspace_root(docs.sparkSession)  # checkpoints need a shared folder
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(_find, f"id {kind}, spans {_SPAN_SQL}").checkpoint()
    flat = found.select("id", F.inline("spans"))
    loose = flat.where("not seed")
    trusted = loose.join(pattern_confidence(flat), ["kind", "pattern"]).select("kind", "instance").distinct()
    revealed = (
        loose.join(trusted, ["kind", "instance"])
        .groupBy("id")
        .agg(F.collect_list(F.struct("kind", "start", "end", "pattern", "instance", "seed")).alias("more"))
    )
    return found.join(revealed, "id", "left").select(
        F.col("id").alias(id_column),
        F.concat(F.filter("spans", lambda s: s["seed"]), F.coalesce("more", F.array().cast(_SPAN_SQL))).alias("spans"),
    )


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by kind and start, joined by commas."""
    order = F.array(*map(F.lit, KINDS))
    keyed = F.transform(spans, lambda s: F.struct(F.array_position(order, s["kind"]), s["start"], s["end"], s["kind"].alias("kind")))
    return F.array_join(F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and digest of the common formats, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    known = F.filter("spans", lambda s: s["seed"])
    counts = [
        F.size(F.filter("spans", lambda s: s["seed"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return found.select("doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
