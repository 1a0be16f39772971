"""Keyed upsert of one batch into a table, as pure DataFrame operations.

Semantics follow a MERGE with "update all when matched, insert all when not
matched" and no delete clause:

* keys match by plain equality, so a NULL key part never matches and a
  NULL-key source row is inserted again on every run (``null_safe`` opts out);
* a matched target row is replaced by every column of the source row, NULLs
  included; unmatched source rows are inserted; nothing is deleted.

Target rows with a NULL key part can never match, so they bypass the join
instead of all hashing to one reducer.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_map(keys: Sequence[str] | Mapping[str, str]) -> dict[str, str]:
    pairs = dict(keys) if isinstance(keys, Mapping) else {k: k for k in keys}
    if not pairs:
        raise ValueError("an upsert needs at least one key column")
    return pairs


def _any_null(cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _source_keys(source: DataFrame, pairs: dict[str, str]) -> DataFrame:
    return source.select(*[F.col(s).alias(f"_k_{t}") for t, s in pairs.items()])


def _match(target: DataFrame, keys: DataFrame, pairs: dict[str, str], null_safe: bool) -> Column:
    conds = [
        target[t].eqNullSafe(keys[f"_k_{t}"]) if null_safe else target[t] == keys[f"_k_{t}"]
        for t in pairs
    ]
    return reduce(lambda a, b: a & b, conds)


def unmatched_target(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """Target rows whose key matches no source row."""
    pairs = _key_map(keys)
    skeys = _source_keys(source, pairs).distinct()
    if null_safe:
        return target.join(skeys, _match(target, skeys, pairs, True), "left_anti")
    tcols = list(pairs)
    never = target.where(_any_null(tcols))
    maybe = target.where(~_any_null(tcols))
    skeys = skeys.where(~_any_null([f"_k_{t}" for t in pairs]))
    return never.unionByName(maybe.join(skeys, _match(maybe, skeys, pairs, False), "left_anti"))


def matched_target(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """Target rows that some source row matches (each counted once)."""
    pairs = _key_map(keys)
    skeys = _source_keys(source, pairs).distinct()
    if not null_safe:
        target = target.where(~_any_null(list(pairs)))
    return target.join(skeys, _match(target, skeys, pairs, null_safe), "left_semi")


def upsert_frames(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """The table after upserting ``source`` into ``target`` on ``keys``.

    ``keys`` is a list of shared column names or a {target column: source
    column} map.  The result has the target's columns in the target's order.
    """
    pairs = _key_map(keys)
    renamed = source
    for t, s in pairs.items():
        if t != s:
            renamed = renamed.withColumnRenamed(s, t)
    kept = unmatched_target(target, source, pairs, null_safe)
    return kept.unionByName(renamed.select(*target.columns))


def match_summary(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    null_safe: bool = False,
    places: Sequence[str] = (),
) -> DataFrame:
    """One row about the matches of a batch, from a single join over the target.

    ``updated_rows`` counts target rows that a source row matches,
    ``matched_rows`` source rows that match a target row, ``most_for_one`` is the
    largest number of source rows with one matching key, and ``places`` holds the
    distinct values that the matched target rows have in the columns ``places``.
    """
    pairs = _key_map(keys)
    names = [f"_k_{t}" for t in pairs]
    skeys = _source_keys(source, pairs)
    if not null_safe:
        skeys = skeys.where(~_any_null(names))
    skeys = skeys.groupBy(*names).agg(F.count(F.lit(1)).alias("_copies"))
    columns = target.select(*dict.fromkeys([*pairs, *places]))
    per_key = (
        columns.join(skeys, _match(columns, skeys, pairs, null_safe))
        .groupBy(*names)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.first("_copies").alias("copies"),
            F.collect_set(F.struct(*places) if places else F.struct(F.lit(True))).alias("places"),
        )
    )
    return per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("updated_rows"),
        F.coalesce(F.sum("copies"), F.lit(0)).alias("matched_rows"),
        F.coalesce(F.max("copies"), F.lit(0)).alias("most_for_one"),
        F.array_distinct(F.flatten(F.collect_set("places"))).alias("places"),
    )


def duplicate_source_matches(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
) -> DataFrame:
    """Source keys that occur more than once and match a target row.

    A MERGE rejects such a batch because the update would be ambiguous.
    """
    pairs = _key_map(keys)
    src_cols = list(pairs.values())
    dup = (
        source.where(~_any_null(src_cols))
        .groupBy(*src_cols)
        .count()
        .where(F.col("count") > 1)
        .drop("count")
    )
    dkeys = _source_keys(dup, pairs)
    tk = target.select(*pairs.keys())
    return dkeys.join(tk, _match(tk, dkeys, pairs, False), "left_semi")


def upsert_metrics(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] | Mapping[str, str],
    null_safe: bool = False,
) -> DataFrame:
    """One row of merge metrics: source, inserted, updated and output rows.

    ``updated_rows`` counts target rows matched by a source row (several equal
    target rows each count); ``inserted_rows`` counts source rows that match no
    target row.
    """
    found = match_summary(target, source, keys, null_safe)
    sizes = source.agg(F.count(F.lit(1)).alias("source_rows")).join(target.agg(F.count(F.lit(1)).alias("target_rows")))
    return sizes.join(found).select(
        "source_rows",
        (F.col("source_rows") - F.col("matched_rows")).alias("inserted_rows"),
        "updated_rows",
        (F.col("target_rows") - F.col("updated_rows") + F.col("source_rows")).alias("output_rows"),
    )
