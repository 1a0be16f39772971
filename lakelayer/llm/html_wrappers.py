"""Main text of web pages, by wrappers inferred from the pages of each host.

A page is a stream of text blocks, each in a slot that its open elements name.
Pages of one host come from few templates, so their streams are aligned into
wrappers, regular expressions without alternatives: neighbouring groups that
repeat become one repeated group, and tokens that only some pages have become
optional. Every page is read by the wrapper that fits it best. A slot whose text
differs among the pages of a wrapper is content. One that has the same text on most
of them belongs to the template, and its text is left out.

The main text is in the article or main element if a page has one. Otherwise it
is in the one of the page's own containers that holds most text on the pages of
the wrapper that fits the page best. Menus, adverts, comments and the like are
left out by their tags and by their names.

Wrappers grow up a tree: streams are reduced to distinct ones per host, aligned in
groups of bounded size, and the results are aligned again. Slots are counted with
ordinary aggregations. So no step gathers a host that has very many pages.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.host_reputation import url_parts
from lakelayer.llm.stored import stored

# Streams of a host that are aligned by one task at a time, about.
ALIGNED_TOGETHER = 256
TEXT = "#"
# Streams with a larger share of common slots belong to one template.
LEAST_FIT = 0.5
# Different pages that must share a slot's text before it counts as the template's.
LEAST_PAGES = 3

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_MAIN = ("article", "main")
# Elements whose end tag may be missing: an opening tag ends them, up to the element that limits its reach.
_ENDED_BY = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "option": ("option", "select datalist"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("tr", "table"),
    "tbody": ("thead tbody tfoot", "table"),
    "tfoot": ("thead tbody tfoot", "table"),
}
_ENDED_BY = {name: (frozenset(ended.split()), frozenset(limits.split())) for name, (ended, limits) in _ENDED_BY.items()}
_PARAGRAPH = frozenset(["p"]), frozenset("table td th caption button object".split())

_ASIDE_TAGS = frozenset("nav header footer aside form head button select dialog menu iframe svg".split())
# Words of a class, id or role for parts that are no main text.
_ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer header menu nav "
    "navbar navigation newsletter notice notices popup promo promoted related replies share sharing sidebar social sponsor sponsored subscribe widget".split()
)
# Words that such a name may hold besides; with any other word it names something else.
_PLACE_WORDS = frozenset("area bar block body bottom box button buttons container form left links list main page posts right section site top wrap wrapper".split())


def is_aside(name: str, attributes: str) -> bool:
    """Whether an element is a menu, header, footer, sidebar, notice, advert, form or comment."""
    if name in _ASIDE_TAGS or not attributes:
        return name in _ASIDE_TAGS
    for match in _NAMED.finditer(attributes):
        for full in "".join(filter(None, match.groups())).split():
            words = set(re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", full).lower()))
            if words & _ASIDE_WORDS and words <= _ASIDE_WORDS | _PLACE_WORDS:
                return True
    return False


def label_of(name: str, attributes: str) -> str:
    """The name of an element with its classes, id and role."""
    named = sorted("".join(filter(None, m.groups())) for m in _NAMED.finditer(attributes))
    return ".".join([name, *" ".join(named).split()])


class _Open:
    """An open element and what it means for the text inside.

    ``place`` is NULL where text is left out, else a rank and the labels of the open
    elements. The rank is 0 in a main element, 1 in one that an aside part holds, and
    2 elsewhere.
    """

    __slots__ = ("name", "inline", "in_main", "held", "path", "place")

    def __init__(self, name: str, label: str, aside: bool, inline: bool, outer: _Open | None):
        self.name, self.inline = name, inline
        self.path = (outer.path if outer else ()) + (() if inline else (label,))
        self.in_main, self.held = (outer.in_main, outer.held) if outer else (False, False)
        hidden = self.in_main and (aside or outer.place is None)
        if not self.in_main:
            self.in_main = name in _MAIN and not aside
            self.held = self.held or (aside and name not in ("html", "body"))
        rank = int(self.held) if self.in_main else 2
        self.place = None if hidden or (self.held and not self.in_main) else (rank, self.path)


def _end(elements: list[_Open], names: frozenset[str], limits: frozenset[str] = frozenset()) -> None:
    """End the innermost open element of these names and all inside it, within the limits."""
    for k in range(len(elements) - 1, -1, -1):
        if elements[k].name in names:
            del elements[k:]
            return
        if elements[k].name in limits:
            return


def blocks_of(page: str) -> list[tuple[int, tuple[str, ...], str]]:
    """(rank, open containers, text) of each block outside the aside parts, white space and references resolved."""
    elements: list[_Open] = []
    blocks, text = [], []
    at, place = 0, (2, ())

    def end_block() -> None:
        if block := " ".join(html.unescape("".join(text)).split()):
            blocks.append((*place, block))
        text.clear()

    for m in _TOKEN.finditer(page):
        start = m.start()
        if start > at and (elements[-1].place if elements else place):
            text.append(page[at:start])
        at = m.end()
        if not m[3]:
            continue
        name, closes, attributes = m[3].lower(), m[2], m[4]
        if name in _INLINE:
            # Inline elements part no blocks. Only those that hide their text matter.
            if name == "br":
                text.append(" ")
            elif closes:
                if any(e.inline and e.name == name for e in elements):
                    _end(elements, frozenset([name]))
            elif attributes and name not in _EMPTY and is_aside(name, attributes):
                inline = _Open(name, name, True, True, elements[-1] if elements else None)
                inline.place = None
                elements.append(inline)
            continue
        if text:
            end_block()
        if closes:
            _end(elements, frozenset([name]))
        else:
            _end(elements, *_PARAGRAPH)
            if name in _ENDED_BY:
                _end(elements, *_ENDED_BY[name])
            if name not in _EMPTY:
                label = label_of(name, attributes) if attributes else name
                elements.append(_Open(name, label, is_aside(name, attributes), False, elements[-1] if elements else None))
        place = elements[-1].place if elements else (2, ())
    if at < len(page) and (elements[-1].place if elements else place):
        text.append(page[at:])
    if text:
        end_block()
    return blocks


def main_blocks(page: str) -> tuple[bool, list[tuple[tuple[str, ...], str]]]:
    """Whether a page has a main element, and the blocks of its article, else main element, else of the whole page."""
    blocks = blocks_of(page)
    best = min((rank for rank, _, _ in blocks), default=2)
    chosen = [(path, text) for rank, path, text in blocks if rank == best]
    for name in _MAIN if best < 2 else ():
        inside = [(path, text) for path, text in chosen if any(label.split(".")[0] == name for label in path)]
        if inside:
            return True, inside
    return best < 2, chosen


def slot_of(path: Iterable[str]) -> str:
    """The slot that a path names by its elements alone."""
    return "/".join(label.split(".")[0] for label in path if label != "p") + TEXT


def named_slot(path: tuple[str, ...]) -> str | None:
    """The path down to its innermost element with a class, id or role; NULL if none has one."""
    last = max((k for k, label in enumerate(path) if "." in label and label.split(".")[0] not in ("html", "body", *_MAIN)), default=None)
    return None if last is None else "/".join(path[: last + 1])


def folded(stream: list[str]) -> list[str]:
    """The stream with neighbouring repeats of a group, of any length, reduced to one."""
    out: list[str] = []
    places: dict[str, list[int]] = defaultdict(list)
    for token in stream:
        out.append(token)
        end = len(out)
        for at in reversed(places[token]):  # a repeat ends with the token that its group ended with
            n = end - 1 - at
            if n > at + 1:
                break
            if out[-n:] == out[-2 * n : -n]:
                for gone in out[-n:-1]:
                    places[gone].pop()
                del out[-n:]
                break
        if len(out) == end:
            places[token].append(end - 1)
    return out


def aligned(wrapper: list[list], stream: list[list]) -> list[list]:
    """Both as one wrapper of [token, optional] items: what only one side has becomes optional."""
    merged = []
    match = SequenceMatcher(None, [t for t, _ in wrapper], [t for t, _ in stream], autojunk=False)
    for what, a, b, c, d in match.get_opcodes():
        if what == "equal":
            merged += [[t, o or p] for (t, o), (_, p) in zip(wrapper[a:b], stream[c:d])]
        else:
            merged += [[t, True] for t, _ in wrapper[a:b] + stream[c:d]]
    return merged


def fit(wrapper: list[list], slots: set[str]) -> float:
    """Share of slots that a wrapper and a page have in common; optional ones may be missing."""
    tokens, needed = {t for t, _ in wrapper}, {t for t, optional in wrapper if not optional}
    return len(tokens & slots) / max(len(needed | slots), 1)


def merged(templates: list[list]) -> list[list]:
    """[wrapper, sizes] items with those that are alike made one."""
    out: list[list] = []
    for wrapper, sizes in templates:
        slots = {t for t, _ in wrapper}
        best = max(out, key=lambda t: fit(t[0], slots), default=None)
        if best and fit(best[0], slots) > LEAST_FIT:
            best[0] = aligned(best[0], wrapper)
            best[1] = dict(Counter(best[1]) + Counter(sizes))
        else:
            out.append([wrapper, sizes])
    return out


def template_of(blocks: list[tuple[tuple[str, ...], str]], templates: list[list]) -> int:
    """The number of the wrapper that fits a page's blocks best; -1 without wrappers."""
    slots = {slot_of(path) for path, _ in blocks}
    return max(range(len(templates)), key=lambda k: fit(templates[k][0], slots), default=-1)


def main_text(page: str, templates: list[list], constant: set[tuple[int, str]]) -> str:
    """Text blocks of a page's main container without those of the template, joined by line feeds.

    ``constant`` holds the number of a wrapper with each slot that has the same text on most of its pages.
    """
    found, blocks = main_blocks(page)
    template = template_of(blocks, templates) if constant or not found else -1
    if not found and blocks:
        own: Counter = Counter()
        for path, text in blocks:
            own[slot_of(path)] += len(text)
        sizes = templates[template][1] if templates else {}
        slot = max(own, key=lambda k: (sizes.get(k, 0), own[k], k))[: -len(TEXT)]
        blocks = [(path, text) for path, text in blocks if f"{slot_of(path)[: -len(TEXT)]}/".startswith(f"{slot}/") or not slot]
    return "\n".join(text for path, text in blocks if not constant or (template, named_slot(path)) not in constant)


def _digest(*texts: str) -> int:
    return int.from_bytes(blake2b("\0".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _record_batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    return pa.record_batch([pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots of every page's stream with their sizes, added up over the pages of a batch that have the same stream."""
    for batch in batches:
        streams: dict[tuple[str, str], Counter] = defaultdict(Counter)
        for host, page in zip(*(c.to_pylist() for c in batch.columns)):
            _, blocks = main_blocks(page or "")
            if blocks:
                slots = [slot_of(path) for path, _ in blocks]
                sizes = streams[host, json.dumps([[t, False] for t in folded(slots)])]
                for slot, (_, text) in zip(slots, blocks):
                    sizes[slot] += len(text)
        rows = [(*stream, *size) for stream, sizes in streams.items() for size in sizes.items()]
        yield _record_batch(rows, host=pa.string(), wrapper=pa.string(), slot=pa.string(), size=pa.int64())


def _named_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The slots with a name of every page, under the page's wrapper, with digests of their text and of the rest."""
    for batch in batches:
        rows = []
        known = {t: json.loads(t) for t in set(batch.column(2).to_pylist())}
        for host, page, templates in zip(*(c.to_pylist() for c in batch.columns)):
            _, blocks = main_blocks(page or "")
            named = defaultdict(list)
            for path, text in blocks:
                named[named_slot(path)].append(text)
            named.pop(None, None)
            template = template_of(blocks, known[templates]) if named else -1
            for slot, texts in named.items():
                if 2 * sum(map(len, texts)) < sum(len(text) for _, text in blocks):
                    rest = [text for path, text in blocks if named_slot(path) != slot]
                    rows.append((host, template, slot, _digest(*texts), _digest(*rest)))
        yield _record_batch(rows, host=pa.string(), template=pa.int32(), slot=pa.string(), text=pa.int64(), rest=pa.int64())


def _aligned_group(rows: pd.DataFrame) -> pd.DataFrame:
    templates = [t for part in sorted(rows["templates"]) for t in json.loads(part)]
    return pd.DataFrame({"host": rows["host"].iloc[:1], "templates": json.dumps(merged(templates))})


def host_templates(slots: DataFrame) -> DataFrame:
    """One row (host, templates) per host with pages that have text."""
    sums = slots.groupBy("host", "wrapper", "slot").agg(F.sum("size").alias("size"))
    sizes = F.to_json(F.map_from_entries(F.collect_list(F.struct("slot", "size"))))
    streams = sums.groupBy("host", "wrapper").agg(F.concat(F.lit("[["), F.col("wrapper"), F.lit(","), sizes, F.lit("]]")).alias("templates"))
    streams = streams.select("host", "templates")
    largest = streams.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    while largest > 1:
        groups = -(-largest // ALIGNED_TOGETHER)
        group = F.pmod(F.xxhash64("templates"), F.lit(groups))
        streams = stored(streams.groupBy("host", group).applyInPandas(_aligned_group, "host string, templates string"), "page-templates")
        largest = groups
    return streams


def constant_slots(texts: DataFrame) -> DataFrame:
    """One row (host, constant) per host with slots that hold the same text on most pages of a wrapper that differ in the rest."""
    slot = ["host", "template", "slot"]
    same = texts.distinct().groupBy(*slot, "text").agg(F.count("*").alias("n"))
    most = same.groupBy(*slot).agg(F.max("n").alias("most"), F.sum("n").alias("n"))
    most = most.where((F.col("most") >= LEAST_PAGES) & (2 * F.col("most") > F.col("n")))
    return most.groupBy("host").agg(F.collect_list(F.struct("template", "slot")).alias("constant"))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, pages, templates, constant = (batch.column(k) for k in range(4))
        known = {t: json.loads(t) for t in set(templates.to_pylist()) if t}
        texts = [
            main_text(p or "", known.get(t, []), {(x["template"], x["slot"]) for x in c or ()}) for p, t, c in zip(*(x.to_pylist() for x in (pages, templates, constant)))
        ]
        yield pa.record_batch([keys, pa.array(texts, pa.string())], names=["id", "text"])


def extract_main_text(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Id, URL and main text of every page; the text is empty if there is none.

    Pages with a NULL or malformed URL have no host in common, so each is read by
    its own text alone. NULL counts as an empty page. Unclosed elements end where
    HTML lets them, at the latest with the page.
    """
    host, _ = url_parts(F.col(url_column))
    source = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), host.alias("host"), F.col(html_column).alias("html"))
    hosted = source.where("host != ''").select("host", "html")
    slots = stored(hosted.mapInArrow(_slots, "host string, wrapper string, slot string, size long"), "page-slots")
    # Their size is known once they are stored, so Spark broadcasts them only if they are small.
    templates = stored(host_templates(slots), "page-templates")
    texts = hosted.join(templates, "host").select("host", "html", "templates").mapInArrow(
        _named_texts, "host string, template int, slot string, text long, rest long"
    )
    wrappers = stored(templates.join(constant_slots(texts), "host", "left"), "page-wrappers")
    kind, url_kind = (source.schema[c].dataType.simpleString() for c in ("id", "url"))
    read = source.join(wrappers, "host", "left").select(F.struct("id", "url").alias("key"), "html", "templates", "constant")
    texts = read.mapInArrow(_read, f"id struct<id:{kind},url:{url_kind}>, text string")
    return texts.select(F.col("id.id").alias(id_column), F.col("id.url").alias(url_column), "text")


def main_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length in characters."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
