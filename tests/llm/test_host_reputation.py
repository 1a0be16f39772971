"""URL verdicts on invented hosts against a plain version of the same model."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lakelayer.llm import host_reputation as hosts


def plain_bounds(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Lower bounds of block rates per host, level by level, from {host: (pages, blocked)}."""
    n_all, k_all = (sum(c[i] for c in counts.values()) for i in (0, 1))
    parents = {"": (k_all + 0.5) / (n_all + 1)}
    weights = {}
    for labels in (1, 2, None):
        groups = defaultdict(lambda: [0, 0])
        for host, (n, k) in counts.items():
            name = host if labels is None else ".".join(host.split(".")[-labels:])
            groups[name][0] += n
            groups[name][1] += k
        above = lambda name: "" if labels == 1 else ".".join(name.split(".")[-(1 if labels == 2 else 2) :])
        mean = {name: parents[above(name)] for name in groups}
        squares = sum((k - n * mean[g]) ** 2 for g, (n, k) in groups.items())
        noise = {g: mean[g] * (1 - mean[g]) for g in groups}
        expected = sum(n * noise[g] for g, (n, _) in groups.items())
        between = sum(n * (n - 1) * noise[g] for g, (n, _) in groups.items())
        rho = (squares - expected) / between if between > 0 else 0
        prior = min(10_000.0, max(1.0, 1 / rho - 1)) if rho > 0 else 10_000.0
        parents = {g: (k + prior * mean[g]) / (n + prior) for g, (n, k) in groups.items()}
        weights = {g: n + prior for g, (n, _) in groups.items()}
    return {h: r - 1.645 * (r * (1 - r) / (weights[h] + 1)) ** 0.5 for h, r in parents.items()}


def test_bounds_equal_those_of_a_plain_version(spark):
    rng = random.Random(3)
    counts = {}
    for name in ["a.net", "b.net", "x.b.net", "y.b.net", "c.org", "www.c.org", "", "lonely"]:
        n = rng.randint(1, 60)
        counts[name] = (n, rng.randint(0, n) if "b.net" in name else 0)
    rows = spark.createDataFrame([(h, *c) for h, c in counts.items()], "host string, n long, k long")
    found = {r.host: r.block_bound for r in hosts.host_block_bounds(rows).collect()}
    assert found == pytest.approx(plain_bounds(counts), abs=1e-9)


def test_sites_under_a_public_suffix_are_apart(spark):
    made = ["www.shop.co.uk", "shop.co.uk", "co.uk", "a.b.c.example.org", "org", "", "x.y.kobe.jp"]
    domain, suffix = hosts.registered_domain(F.col("host"), ["co.uk", "y.kobe.jp"])
    rows = spark.createDataFrame([(h,) for h in made], "host string").select("host", domain, suffix).collect()
    assert [tuple(r)[1:] for r in rows] == [
        ("shop.co.uk", "co.uk"), ("shop.co.uk", "co.uk"), ("co.uk", "co.uk"), ("example.org", "org"), ("org", "org"), ("", ""), ("x.y.kobe.jp", "y.kobe.jp"),
    ]


def test_rules_match_a_plain_version(spark):
    rng = random.Random(5)
    names = ["example.com", "www.example.com", "notexample.com", "EXAMPLE.com", "es.net", "net", "x.net", "com", ""]
    urls = [f"http{rng.choice(['', 's'])}://{rng.choice(names)}{rng.choice(['', '/', '/en/', '/en', '/es/a?b', '/fr/#x', '?/es/', '#/es/'])}" for _ in range(300)]
    urls += [None, "", "example.com/en/", "x://", "://net/es/"]
    found = hosts.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    for row in found:
        _, mark, rest = (urls[row.page_id] or "").partition("://")
        end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
        host, tail = (rest[:end].lower(), rest[end:]) if mark else ("", "")
        path = tail.split("#")[0].split("?")[0]
        fits = []
        for rule, verdict in hosts.RULES:
            name, _, start = rule.partition("/")
            if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
                fits.append((len(rule), rule, verdict))
        best = max(fits, default=(0, None, None))
        assert (row.host, row.path, row.rule) == (host, path, best[1])
        assert best[2] in (None, row.verdict)
    assert len(found) == len(urls)
