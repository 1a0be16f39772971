"""Choosing one copy per reading key, and the silver keep rule.

The silver rule ranks first and filters second: within each
(device, detailed_timestamp) group the first row by humidity (NULL first),
then arrival day, CO2 and temperature is chosen, and only then is it tested
for lateness.  A key whose chosen copy is late therefore disappears even when
another copy arrived on time.  Filtering first is a different rule; callers
who want it apply ``on_time`` before ``keep_first``.

``row_number() = 1`` over the key lets Catalyst plan a group limit on both
sides of the shuffle, so repeated copies of a hot key are cut map-side
before they are exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayer.functions.calendar import arrival_delay
from lakelayer.schemas import READING_KEY

# Order in which copies of one reading compete: lowest humidity wins, NULL
# humidity first; ties go to the earliest arrival, then lowest CO2 and
# temperature.  Remaining ties are exact copies.
COPY_ORDER = ("humidity", "received", "CO2_level", "temperature")

RANK_COL = "_copy_rank"

_ALL_BEFORE = (Window.unboundedPreceding, Window.currentRow)
_STRETCH = 10_000
_KEY_GROUPS = 16_384
_ROWS_TO_SORT = 1_000_000


def copy_order(columns: Sequence[str] = COPY_ORDER) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in columns]


def ordered_copy() -> list[Column]:
    """The copy order as fields of a struct, whose minimum is the first copy."""
    return [part for c in COPY_ORDER for part in (F.col(c).isNotNull().alias(f"{c}_set"), F.col(c).alias(c))]


def rank_rows(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[str] = COPY_ORDER,
    rank_col: str = RANK_COL,
) -> DataFrame:
    """Number the rows of each key 1, 2, ... in copy order (NULL keys group together)."""
    window = Window.partitionBy(*keys).orderBy(*copy_order(order))
    return df.withColumn(rank_col, F.row_number().over(window))


def number_rows(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[str] = COPY_ORDER,
    rank_col: str = RANK_COL,
) -> DataFrame:
    """``rank_rows`` for keys with any number of rows: no task sorts all rows of a key.

    Equal rows are counted first. The counts are summed per value of the first two
    order columns, and running sums over those tell how many rows of the key lie
    before each. Numbers within a value then come from a second running sum.
    """
    outer = [*keys, *order[:2]]
    equal = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_value = equal.groupBy(*outer).agg(F.sum("_n").alias("_size"))
    over_key = Window.partitionBy(*keys).orderBy(*copy_order(order[:2])).rowsBetween(*_ALL_BEFORE)
    before = per_value.select(
        *[F.col(c).alias(f"_{i}") for i, c in enumerate(outer)],
        (F.sum("_size").over(over_key) - F.col("_size")).alias("_before"),
    )
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{i}")) for i, c in enumerate(outer)])
    within = Window.partitionBy(*outer).orderBy(*copy_order(order[2:])).rowsBetween(*_ALL_BEFORE)
    last = F.col("_before") + F.sum("_n").over(within)
    placed = equal.join(before, same).select(*df.columns, (last - F.col("_n")).alias("_first"), last.alias("_last"))
    # Long runs of equal rows are numbered in stretches, so that no array grows with them.
    stretches = F.explode(F.sequence("_first", F.col("_last") - 1, F.lit(_STRETCH)))
    placed = placed.select(*df.columns, "_last", stretches.alias("_first"))
    end = F.least("_last", F.col("_first") + _STRETCH)
    return placed.select(*df.columns, F.explode(F.sequence((F.col("_first") + 1).cast("int"), end.cast("int"))).alias(rank_col))


def rank_all_rows(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[str] = COPY_ORDER,
    rank_col: str = RANK_COL,
) -> DataFrame:
    """``rank_rows`` with one shuffle for most rows, though a key may have any number of them.

    Keys are dealt into groups by their hash, and the groups are counted. Only groups with
    more rows than one task should sort go through the sums of ``number_rows``.
    """
    grouped = df.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(_KEY_GROUPS)))
    large = F.broadcast(grouped.groupBy("_group").count().where(F.col("count") > _ROWS_TO_SORT).select("_group"))
    usual, crowded = (grouped.join(large, "_group", how).select(*df.columns) for how in ("left_anti", "left_semi"))
    return rank_rows(usual, keys, order, rank_col).unionByName(number_rows(crowded, keys, order, rank_col))


def keep_first(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[str] = COPY_ORDER,
) -> DataFrame:
    """The whole first-ranked row of each key; unlike dropDuplicates it is deterministic."""
    ranked = rank_rows(df, keys, order)
    return ranked.where(F.col(RANK_COL) == 1).drop(RANK_COL)


def keep_first_after_shuffle(
    df: DataFrame,
    keys: Sequence[str] = READING_KEY,
    order: Sequence[str] = COPY_ORDER,
) -> DataFrame:
    """``keep_first`` for large batches with few copies: rows are sorted after the shuffle only.

    A group limit would sort every part of the input before the shuffle too. Parts of
    well compressed files hold too many rows for that, and the sort spills to disk.
    """
    earlier = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(*copy_order(order)))
    return df.withColumn(RANK_COL, earlier).where(F.col(RANK_COL).isNull()).drop(RANK_COL)


def on_time(df: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """Rows that arrived at most ``max_delay_days`` calendar days after their event date.

    A negative delay stays; a NULL delay (no event date) is dropped.
    """
    return df.where(arrival_delay("received", "timestamp") <= F.lit(max_delay_days))


def not_on_time(df: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """The rows that ``on_time`` leaves out, those without a delay included."""
    return df.where(~F.coalesce(arrival_delay("received", "timestamp") <= F.lit(max_delay_days), F.lit(False)))


def late_rows(df: DataFrame, min_delay_days: int = 2) -> DataFrame:
    """Rows that arrived ``min_delay_days`` or more calendar days after their event date.

    Negative and NULL delays are not late, so this is not the complement of ``on_time``.
    """
    return df.where(arrival_delay("received", "timestamp") >= F.lit(min_delay_days))


def silver_keep(typed: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """Deduplicate typed readings, then drop chosen copies that arrived late."""
    ranked = rank_rows(typed)
    kept = ranked.where(
        (F.col(RANK_COL) == 1)
        & (arrival_delay("received", "timestamp") <= F.lit(max_delay_days))
    )
    return kept.drop(RANK_COL)


def silver_rejects(typed: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """Typed readings that the silver rule does not keep, with the reason.

    ``duplicate`` for rows after the first of their key, ``no_date`` for a first
    row without an event date and ``late`` for a first row that arrived late.

    No window numbers every row: a key can hold a large share of all rows
    (a busy device's unparsable times all share one key).  The first copy of a key
    is the minimum of an ordering struct.  Equal rows are counted for keys with
    several copies only, and what the first copies leave of the counts are the
    duplicates.
    """
    others = [c for c in typed.columns if c not in READING_KEY and c not in COPY_ORDER]
    first = typed.groupBy(*READING_KEY).agg(F.min(F.struct(*ordered_copy(), *others)).alias("_first"), F.count(F.lit(1)).alias("_copies"))
    # All uses of the first copies read both columns, so that Spark shuffles them once.
    first = first.where("_first is not null and _copies > 0")
    first = first.select(*READING_KEY, *[f"_first.{c}" for c in (*COPY_ORDER, *others)], "_copies").select(*typed.columns, "_copies")
    repeated = first.where("_copies > 1").select(*typed.columns)
    # Structs are equal when their fields are, NULLs included.
    key = F.struct(*READING_KEY).alias("_key")
    copies = typed.select("*", key).join(repeated.select(key), "_key", "left_semi").select(*typed.columns)
    counted = copies.withColumn("_n", F.lit(1)).unionByName(repeated.withColumn("_n", F.lit(-1)))
    left = counted.groupBy(*typed.columns).agg(F.sum("_n").alias("_n"))
    duplicates = left.where("_n > 0").withColumn("_n", F.explode(F.sequence(F.lit(1).cast("bigint"), "_n"))).drop("_n")
    delay = arrival_delay("received", "timestamp")
    unkept = first.drop("_copies").withColumn(
        "reason",
        F.when(F.col("timestamp").isNull(), F.lit("no_date")).when(delay > F.lit(max_delay_days), F.lit("late")),
    ).where(F.col("reason").isNotNull())
    return duplicates.withColumn("reason", F.lit("duplicate")).unionByName(unkept)


def rank_first_losses(typed: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """Keys whose chosen copy is late (or undated) while another copy is on time.

    One aggregation over the key: the chosen copy is the minimum of an
    ordering struct (NULL humidity first), so no window is needed and hot keys
    are combined map-side.
    """
    ontime = (arrival_delay("received", "timestamp") <= F.lit(max_delay_days))
    ontime = F.coalesce(ontime, F.lit(False))
    order = F.struct(
        *ordered_copy(),
        (~ontime).alias("late_or_undated"),
    )
    grouped = typed.groupBy(*READING_KEY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(ontime).alias("n_on_time"),
        F.min(order).alias("chosen"),
    )
    # Among exact ties in the copy order the rows are identical, so the
    # chosen row's lateness is the lateness of every tied copy.
    return grouped.where(
        F.col("chosen.late_or_undated") & (F.col("n_on_time") > 0)
    ).select(*READING_KEY, "n_rows", "n_on_time")
