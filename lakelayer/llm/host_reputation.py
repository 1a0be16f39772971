"""URL filtering by rules and, where no rule speaks, by the reputation of the host.

A page's outcome is 1 if a rule blocks it and 0 otherwise. Hosts with few pages
borrow from the sites around them: the block rate of a host is shrunk towards
that of its registered domain, that one towards its suffix, and the suffix
towards the rate of all pages. Each level is a beta-binomial model whose prior
strength comes from the spread between the level's own groups (method of
moments). A page without a rule is blocked only if the lower bound of its host's
posterior block rate is above the threshold, so thin evidence blocks nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.stored import stored

# (host and path prefix, verdict). A rule holds for its host and all subdomains.
RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)

BLOCK_ABOVE = 0.5
BOUND_DEVIATIONS = 1.645  # one-sided 95 % bound
# Pseudo-counts a prior may have: from one page to as good as fixed.
PRIOR_STRENGTH = (1.0, 10_000.0)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty for NULL or text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(F.lit(""))
    host = F.translate(
        F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> tuple[Column, Column]:
    """The longest rule that fits host and path, and its verdict; NULL if none fits."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):  # longer rules are tested first
        rule_host, _, rule_path = text.partition("/")
        fits = F.concat(F.lit("."), host).endswith(f".{rule_host}") & path.startswith(f"/{rule_path}")
        rule = F.when(fits, text).otherwise(rule)
        verdict = F.when(fits, says).otherwise(verdict)
    return rule, verdict


def _posterior(groups: DataFrame, level: str, parent: DataFrame, parent_level: str | None) -> DataFrame:
    """Add ``<level>_rate`` and ``<level>_weight``: the group's posterior mean and pseudo-counts.

    ``groups`` has one row per group with n pages and k blocked ones. It is stored, since
    both the spread between the groups and the groups themselves need it.
    """
    joined = stored(groups.join(parent, parent_level) if parent_level else groups.crossJoin(F.broadcast(parent)), level)
    mean = F.col(f"{parent_level or 'all'}_rate")
    # Moments: how much more the groups' rates vary than binomial noise does.
    noise = mean * (1 - mean)
    spread = joined.agg(
        F.sum((F.col("k") - F.col("n") * mean) ** 2).alias("squares"),
        F.sum(F.col("n") * noise).alias("expected"),
        F.sum(F.col("n") * (F.col("n") - 1) * noise).alias("between"),
    ).select(
        F.when(F.col("between") > 0, (F.col("squares") - F.col("expected")) / F.col("between")).alias("rho")
    )
    low, high = PRIOR_STRENGTH
    strength = F.when(F.col("rho") > 0, F.least(F.lit(high), F.greatest(F.lit(low), 1 / F.col("rho") - 1)))
    return joined.crossJoin(F.broadcast(spread)).withColumn("prior", F.coalesce(strength, F.lit(high))).withColumns(
        {
            f"{level}_rate": (F.col("k") + F.col("prior") * mean) / (F.col("n") + F.col("prior")),
            f"{level}_weight": F.col("n") + F.col("prior"),
        }
    )


def registered_domain(host: Column, suffixes: Sequence[str] = ()) -> tuple[Column, Column]:
    """The part of a host that its owner registered, and the suffix it was registered under.

    ``suffixes`` are public suffixes of two or three labels, such as ``co.uk``. Under any
    other host the last label is the suffix.
    """
    last = lambda labels: F.substring_index(host, ".", -labels)
    known = [s.lower() for s in suffixes]
    labels = F.when(last(3).isin(known), 3).when(last(2).isin(known), 2) if known else F.lit(None)
    labels = F.coalesce(labels, F.lit(1))
    pick = lambda more: F.when(labels == 3, last(3 + more)).when(labels == 2, last(2 + more)).otherwise(last(1 + more))
    return pick(1), pick(0)


def host_block_bounds(hosts: DataFrame, suffixes: Sequence[str] = ()) -> DataFrame:
    """Host and the lower bound of its posterior block rate, from rows (host, n, k)."""
    domain, suffix = registered_domain(F.col("host"), suffixes)
    hosts = stored(hosts.withColumns({"domain": domain, "suffix": suffix}), "hosts")
    sums = (F.sum("n").alias("n"), F.sum("k").alias("k"))
    rate_of_all = hosts.agg(((F.sum("k") + 0.5) / (F.sum("n") + 1)).alias("all_rate"))
    suffixes = _posterior(hosts.groupBy("suffix").agg(*sums), "suffix", rate_of_all, None).select("suffix", "suffix_rate")
    domains = _posterior(hosts.groupBy("suffix", "domain").agg(*sums), "domain", suffixes, "suffix").select("domain", "domain_rate")
    posterior = _posterior(hosts, "host", domains, "domain")
    rate = F.col("host_rate")
    deviation = F.sqrt(rate * (1 - rate) / (F.col("host_weight") + 1))
    return posterior.select("host", (rate - BOUND_DEVIATIONS * deviation).alias("block_bound"))


def judge_urls(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", rules=RULES, suffixes: Sequence[str] = ()
) -> DataFrame:
    """One row per page: its id, host, path, rule, verdict and the bound of its host's block rate.

    A NULL or malformed URL has an empty host and path and is judged like any
    other host. Repeated rows count once each. An empty table gives no rows.
    ``suffixes`` are public suffixes of several labels, under which sites are apart.
    """
    host, path = url_parts(F.col(url_column))
    parts = pages.select(F.col(id_column), host.alias("host"), path.alias("path"))
    rule, says = matching_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "says": says})
    hosts = parts.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.when(F.col("says") == "block", 1).otherwise(0)).alias("k")
    )
    judged = parts.join(host_block_bounds(hosts, suffixes), "host")
    method = F.when(F.col("block_bound") > BLOCK_ABOVE, "block").otherwise("allow")
    return judged.select(
        id_column, "host", "path", "rule", F.coalesce("says", method).alias("verdict"), "block_bound"
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict for the URL of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
