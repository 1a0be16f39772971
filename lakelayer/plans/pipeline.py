"""The sensor pipeline: landing -> bronze -> silver -> gold -> report.

``LayerPaths`` names the folders of one environment.  Each job reads only
what it needs (chosen arrival-day folders, chosen event-date partitions),
writes partitioned Parquet and returns a small outcome; callers read the
tables back lazily.

==============  ==========================================  ==================
table           content                                     partitioned by
==============  ==========================================  ==================
device master   one current row per device code             (none)
bronze          typed landing readings, repeats kept        received
silver          one kept reading per (device, instant)      timestamp (date)
gold            silver plus month and device attributes     month, area
==============  ==========================================  ==================
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayer.functions.calendar import calendar_year
from lakelayer.functions.json_lines import READING_LINE_FIELDS, decode_lines
from lakelayer.operators.aggregates import group_means
from lakelayer.operators.dedup import COPY_ORDER, copy_order, on_time, silver_keep, silver_rejects
from lakelayer.operators.devices import conflicting_rows, device_master, latest_states, state_periods
from lakelayer.operators.enrich import enrich_as_of, enrich_readings
from lakelayer.operators.readings import type_readings
from lakelayer.plans.landing_ingest import write_line_quarantine
from lakelayer.schemas import (
    BRONZE,
    DEVICE_MASTER,
    DEVICE_STATES,
    GOLD,
    GOLD_AS_OF,
    LANDING_READINGS_DDL,
    READING_KEY,
    SILVER,
    TableSpec,
)
from lakelayer.session import configure_session
from lakelayer.sinks.columns import add_columns
from lakelayer.sinks.compaction import compact_partitions
from lakelayer.sinks.reports import write_csv_report
from lakelayer.sinks.tables import (
    UpsertOutcome,
    append_rows,
    create_table,
    delete_missing,
    finish_publishes,
    overwrite_partitions,
    overwrite_table,
    stage,
    undo_load,
    upsert_table,
)
from lakelayer.sources.files import scan_json, scan_partitions
from lakelayer.sources.paths import has_data_files, join_path
from lakelayer.sources.tables import partition_filter, read_table, read_table_partitions

DEVICE_CONFLICTS = TableSpec(
    "device_conflicts",
    "code string, type string, area string, customer string, landed date",
    partition_by=("landed",),
)
LANDED_KEYS = TableSpec("landed_keys", "device string, detailed_timestamp timestamp")
SILVER_REJECTS = TableSpec(
    "silver_rejects",
    "device string, CO2_level bigint, humidity bigint, temperature bigint, "
    "timestamp date, detailed_timestamp timestamp, received date, reason string",
    partition_by=("received",),
)


@dataclass(frozen=True)
class LayerPaths:
    """Folders of one environment's landing zone and layer tables."""

    root: str
    landing: str | None = None

    @property
    def landing_readings(self) -> str:
        """Arrival-day folders of NDJSON readings; shared landing zones may live elsewhere."""
        return self.landing or join_path(self.root, "landing_zone", "data")

    @property
    def landing_devices(self) -> str:
        return join_path(self.root, "landing_zone", "devices")

    @property
    def device_master(self) -> str:
        return join_path(self.root, "bronze", "devices")

    @property
    def device_states(self) -> str:
        return join_path(self.root, "bronze", "device_states")

    @property
    def device_conflicts(self) -> str:
        return join_path(self.root, "quarantine", "device_conflicts")

    @property
    def bronze(self) -> str:
        return join_path(self.root, "bronze", "samples")

    @property
    def silver(self) -> str:
        return join_path(self.root, "silver", "samples")

    @property
    def silver_rejects(self) -> str:
        return join_path(self.root, "quarantine", "silver_rejects")

    @property
    def gold(self) -> str:
        return join_path(self.root, "gold", "samples_devices")

    @property
    def reports(self) -> str:
        return join_path(self.root, "report", "month_area_avg_report")

    @property
    def report_sums(self) -> str:
        return join_path(self.root, "report", "month_area_sums")

    @property
    def silver_history(self) -> str:
        return join_path(self.root, "silver", "history")

    @property
    def held_lines(self) -> str:
        return join_path(self.root, "quarantine", "held_files")

    @property
    def line_quarantine(self) -> str:
        return join_path(self.root, "quarantine", "landing_lines")

    def staging(self, label: str, run_id: str) -> str:
        return join_path(self.root, "_staging", f"{label}-{run_id}")


def _run_id() -> str:
    return uuid.uuid4().hex[:12]


# ---------------------------------------------------------------- devices


def upsert_device_master(
    spark: SparkSession, feed: DataFrame, paths: LayerPaths, run_id: str | None = None
) -> UpsertOutcome:
    """Fold landed device rows into the stored device master, one state per code.

    Code-days with conflicting rows go to the conflict folder (by landed
    day) and do not change the master.  The master is created if missing.
    """
    configure_session(spark)
    run_id = run_id or _run_id()
    conflicts = conflicting_rows(feed)
    overwrite_partitions(conflicts, DEVICE_CONFLICTS, paths.device_conflicts)
    states = latest_states(feed).select(*DEVICE_MASTER.columns)
    return upsert_table(spark, DEVICE_MASTER, paths.device_master, states, paths.staging("devices", run_id))


def read_device_master(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    return read_table(spark, DEVICE_MASTER, paths.device_master)


# ----------------------------------------------------------------- bronze


def landing_batch(
    spark: SparkSession, paths: LayerPaths, days: Iterable[dt.date] | None = None, strict: bool = False
) -> DataFrame:
    """Landing readings of the chosen arrival-day folders (all folders when ``days`` is None)."""
    if days is None:
        return scan_json(spark, paths.landing_readings, LANDING_READINGS_DDL, basePath=paths.landing_readings)
    return scan_partitions(
        spark, paths.landing_readings, "received", days, "json", LANDING_READINGS_DDL, strict=strict
    )


def load_bronze(
    spark: SparkSession, paths: LayerPaths, days: Iterable[dt.date], strict: bool = False
) -> DataFrame:
    """Type the chosen arrival days and replace exactly those bronze partitions.

    Returns the typed batch as written.  Days without a landing folder leave
    their bronze partitions untouched.
    """
    configure_session(spark)
    typed = type_readings(landing_batch(spark, paths, list(days), strict))
    overwrite_partitions(typed, BRONZE, paths.bronze)
    return typed


def rebuild_bronze(spark: SparkSession, paths: LayerPaths, days: Iterable[dt.date], run_id: str | None = None) -> None:
    """Replace the whole bronze table with the typed readings of the chosen days."""
    configure_session(spark)
    run_id = run_id or _run_id()
    typed = type_readings(landing_batch(spark, paths, list(days)))
    overwrite_table(typed, BRONZE, paths.bronze, paths.staging("bronze", run_id))


def add_landing_lines(
    spark: SparkSession, paths: LayerPaths, lines: DataFrame, new_fields: Sequence[tuple[str, str]] = ()
) -> TableSpec:
    """Add the readings in raw landing lines to bronze, which gains the columns of ``new_fields``.

    ``new_fields`` are names and types of record fields beside the declared ones.
    Readings stored before have NULL in them. Lines that are not one JSON object go
    to the quarantine. Returns the spec to read bronze with.
    """
    configure_session(spark)
    table = add_columns(spark, BRONZE, paths.bronze, ", ".join(f"`{name}` {kind}" for name, kind in new_fields)) if new_fields else BRONZE
    write_line_quarantine(lines, paths.line_quarantine)
    decoded = decode_lines(lines, [*READING_LINE_FIELDS, *new_fields])
    typed = type_readings(decoded, keep=[name for name, _ in new_fields])
    append_rows(typed, replace(table, ddl=typed.schema.toDDL()), paths.bronze)
    return table


# ----------------------------------------------------------------- silver


def silver_batch(spark: SparkSession, paths: LayerPaths, days: Iterable[dt.date]) -> DataFrame:
    """Kept rows of the chosen arrival days: deduplicated, then lateness-filtered."""
    bronze = read_table_partitions(spark, BRONZE, paths.bronze, "received", list(days))
    return silver_keep(bronze)


def upsert_silver(
    spark: SparkSession,
    paths: LayerPaths,
    days: Iterable[dt.date],
    run_id: str | None = None,
    with_metrics: bool = False,
    publish_step: bool = True,
    undoable: bool = False,
) -> UpsertOutcome:
    """Upsert the kept rows of the chosen arrival days into silver by (device, instant).

    An ``undoable`` load can be taken back with ``undo_silver_load``.
    """
    configure_session(spark)
    run_id = run_id or _run_id()
    kept = silver_batch(spark, paths, days)
    return upsert_table(
        spark,
        SILVER,
        paths.silver,
        kept,
        paths.staging("silver", run_id),
        with_metrics=with_metrics,
        publish_step=publish_step,
        undoable=undoable,
    )


def undo_silver_load(spark: SparkSession, paths: LayerPaths, run_id: str | None = None) -> UpsertOutcome:
    """Take back the latest load of silver: the rows it replaced return and those it added go."""
    configure_session(spark)
    return undo_load(spark, SILVER, paths.silver, paths.staging("undo", run_id or _run_id()))


def compact_layers(spark: SparkSession, paths: LayerPaths, before: dt.date, run_id: str | None = None) -> dict[str, list[tuple]]:
    """Rewrite bronze and silver partitions of days before ``before`` that hold many small files.

    Silver files are sorted by device, so that a one-device lookup skips most of them.
    """
    configure_session(spark)
    run_id = run_id or _run_id()
    return {
        name: compact_partitions(spark, table, path, before, paths.staging(f"compact-{name}", run_id))
        for name, table, path in (("bronze", BRONZE, paths.bronze), ("silver", SILVER, paths.silver))
    }


def first_load_silver(spark: SparkSession, typed: DataFrame, paths: LayerPaths) -> None:
    """Create silver from every typed reading, with no prior table."""
    configure_session(spark)
    create_table(silver_keep(typed), SILVER, paths.silver)


def write_silver_rejects(spark: SparkSession, typed: DataFrame, paths: LayerPaths) -> None:
    """Quarantine the typed readings silver does not keep, by arrival day, with the reason."""
    overwrite_partitions(silver_rejects(typed), SILVER_REJECTS, paths.silver_rejects)


def silver_event_dates(outcome: UpsertOutcome) -> list[dt.date]:
    """Event dates the silver upsert wrote: the gold job's dates."""
    return sorted({t[0] for t in outcome.touched if t[0] is not None})


# ------------------------------------------------------------------- gold


def upsert_gold(
    spark: SparkSession,
    paths: LayerPaths,
    event_dates: Iterable[dt.date] | None,
    master: DataFrame | None = None,
    run_id: str | None = None,
    table: TableSpec = GOLD,
) -> UpsertOutcome:
    """Enrich silver rows of the chosen event dates and upsert them into gold.

    ``event_dates=None`` restates every dated silver row.  Rows whose device
    changed area move partitions; partitions left empty are cleared.  Silver can
    hold a key more than once, and gold then holds all of its rows too.  ``table``
    is gold's layout, ``GOLD`` or ``GOLD_BY_YEAR``.
    """
    configure_session(spark)
    run_id = run_id or _run_id()
    finish_publishes(spark, SILVER, paths.silver)
    silver = read_table(spark, SILVER, paths.silver)
    if event_dates is None:
        source = silver.where(F.col("timestamp").isNotNull())
    else:
        source = read_table_partitions(spark, SILVER, paths.silver, "timestamp", list(event_dates))
    master = master if master is not None else read_device_master(spark, paths)
    enriched = enrich_readings(source, master).withColumn("year", calendar_year("timestamp"))
    return upsert_table(spark, table, paths.gold, enriched, paths.staging("gold", run_id), repeated_keys=True)


def first_load_gold(spark: SparkSession, paths: LayerPaths, master: DataFrame) -> None:
    silver = read_table(spark, SILVER, paths.silver)
    create_table(enrich_readings(silver, master), GOLD, paths.gold)


def build_gold_as_of(spark: SparkSession, silver: DataFrame, feed: DataFrame, paths: LayerPaths) -> None:
    """Build gold with the attributes each device had on the reading's event day.

    Device files that land later then change only readings from their landed day on.
    """
    configure_session(spark)
    create_table(state_periods(feed), DEVICE_STATES, paths.device_states)
    create_table(enrich_as_of(silver, read_table(spark, DEVICE_STATES, paths.device_states)), GOLD_AS_OF, paths.gold)


def purge_withdrawn(
    spark: SparkSession, paths: LayerPaths, typed: DataFrame, run_id: str | None = None
) -> dict[str, UpsertOutcome]:
    """Delete from silver and gold the readings that the typed landing readings no longer contain.

    The landing readings are read once, for the keys that a stored row has too.
    """
    configure_session(spark)
    run_id = run_id or _run_id()
    layers = (("silver", SILVER, paths.silver), ("gold", GOLD, paths.gold))
    # Rows of a publish that was cut off are missing from the tables, and their keys count too.
    for _, table, path in layers:
        finish_publishes(spark, table, path)
    silver, gold = (read_table(spark, table, path).select(*READING_KEY) for _, table, path in layers)
    stored = silver.unionByName(gold).distinct()
    landed = paths.staging("purge-keys", run_id)
    present = stage(typed.select(*READING_KEY).join(stored, [*READING_KEY], "left_semi").distinct(), LANDED_KEYS, landed)
    return {
        name: delete_missing(spark, table, path, present, paths.staging(f"purge-{name}", run_id))
        for name, table, path in layers
    }


# ----------------------------------------------------------------- report


def month_area_means(gold: DataFrame) -> DataFrame:
    """Means of the three measures per calendar month (no year) and area."""
    return group_means(gold, ["month", "area"])


def write_month_area_report(
    spark: SparkSession, paths: LayerPaths, run_date: dt.date | str | None = None, labeled: bool = True
) -> str:
    """Average the measures over all of gold and save the dated CSV report."""
    configure_session(spark)
    report = month_area_means(read_table(spark, GOLD, paths.gold))
    if not labeled:
        report = report.drop("month", "area")
    return write_csv_report(report, paths.reports, run_date)


# ------------------------------------------------------------ whole flows


def incremental_refresh(
    spark: SparkSession, paths: LayerPaths, days: Iterable[dt.date], run_id: str | None = None
) -> dict[str, object]:
    """Carry chosen arrival days through bronze, silver and gold.

    Gold receives the event dates that silver wrote in this run, not the
    arrival dates, so a reading that arrived a day after its event still
    reaches gold.
    """
    run_id = run_id or _run_id()
    days = list(days)
    load_bronze(spark, paths, days)
    silver_out = upsert_silver(spark, paths, days, run_id=run_id)
    event_dates = silver_event_dates(silver_out)
    gold_out = upsert_gold(spark, paths, event_dates, run_id=run_id)
    return {"silver": silver_out, "gold": gold_out, "event_dates": event_dates}


def full_refresh(spark: SparkSession, readings: DataFrame, feed: DataFrame, paths: LayerPaths) -> None:
    """Build device master, bronze, silver and gold from all landing data, with no prior tables."""
    configure_session(spark)
    upsert_device_master(spark, feed, paths)
    create_table(type_readings(readings), BRONZE, paths.bronze)
    bronze = read_table(spark, BRONZE, paths.bronze)
    first_load_silver(spark, bronze, paths)
    first_load_gold(spark, paths, read_device_master(spark, paths))


def replay_kept_rows(typed: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """The silver rows a day-by-day replay of ``typed`` ends with, from an empty table.

    Each arrival day is its own batch: copies compete only within their key
    and day, and the chosen copy must be on time.  Upserting the days in order
    leaves, for a non-NULL key, the kept row of the latest day that kept one;
    kept rows with a NULL key part never match and all remain.  Catching up
    several days in one run therefore equals running them one by one.
    """
    # Both choices follow one order of a key's rows, so that they are shuffled and sorted once.
    by_day = Window.partitionBy(*READING_KEY).orderBy(*copy_order(("received", *COPY_ORDER)))
    marked = typed.withColumns({"_earlier": F.lag(F.lit(True)).over(by_day), "_day_before": F.lag("received").over(by_day)})
    first_of_day = F.col("_earlier").isNull() | ~F.col("_day_before").eqNullSafe(F.col("received"))
    kept = on_time(marked.where(first_of_day), max_delay_days).select(*typed.columns)
    null_key = F.col("device").isNull() | F.col("detailed_timestamp").isNull()
    kept = kept.withColumn("_later", F.lead(F.lit(True)).over(by_day))
    return kept.where(null_key | F.col("_later").isNull()).drop("_later")


def unmatched_days(silver: DataFrame, days: list[dt.date], max_delay_days: int = 1) -> list[tuple[dt.date, dt.date]]:
    """Arrival and event dates of the stored rows without a device that arrived on ``days``."""
    # Rows on time are at most so many days older than their arrival, which prunes partitions.
    oldest = min(days) - dt.timedelta(days=max_delay_days)
    rows = silver.where((F.col("timestamp") >= F.lit(oldest)) & F.col("device").isNull() & F.col("received").isin(days))
    return [tuple(r) for r in rows.select("received", "timestamp").distinct().collect()]


def replay_arrival_days(
    spark: SparkSession,
    paths: LayerPaths,
    days: Iterable[dt.date],
    master: DataFrame,
    days_per_run: int | None = None,
) -> list[dt.date]:
    """Replay arrival days in order through bronze, silver and gold, as a daily scheduler would.

    Runs resume after the last day recorded as finished.  Each run writes the
    bronze partition of every day it covers, upserts silver with per-day
    semantics (``replay_kept_rows``) and refreshes gold for the event dates
    silver wrote.  ``days_per_run`` bounds how many pending days one run
    catches up; the result equals one run per day.  Returns the days replayed.

    A run that stopped after silver and before its days were recorded is
    repeated.  Rows with a NULL device match no stored row, so those that silver
    already holds from a day are not inserted again.
    """
    configure_session(spark)
    pending = sorted(set(days) - set(finished_days(spark, paths)))
    step = days_per_run or max(len(pending), 1)
    done: list[dt.date] = []
    for start in range(0, len(pending), step):
        chunk = pending[start:start + step]
        run_id = _run_id()
        load_bronze(spark, paths, chunk)
        bronze = read_table_partitions(spark, BRONZE, paths.bronze, "received", chunk)
        finish_publishes(spark, SILVER, paths.silver)
        held = unmatched_days(read_table(spark, SILVER, paths.silver), chunk)
        known = F.col("device").isNotNull() | ~partition_filter("received", {day for day, _ in held})
        kept = replay_kept_rows(bronze).where(known)
        silver_out = upsert_table(spark, SILVER, paths.silver, kept, paths.staging("silver", run_id))
        event_dates = {*silver_event_dates(silver_out), *(date for _, date in held)}
        upsert_gold(spark, paths, sorted(event_dates), master=master, run_id=run_id)
        record_finished(spark, paths, chunk)
        done.extend(chunk)
    return done


def _progress_path(paths: LayerPaths) -> str:
    return join_path(paths.root, "_progress", "finished_days")


def finished_days(spark: SparkSession, paths: LayerPaths) -> list[dt.date]:
    path = _progress_path(paths)
    if not has_data_files(spark, path):
        return []
    return [r[0] for r in spark.read.schema("day date").parquet(path).collect()]


def record_finished(spark: SparkSession, paths: LayerPaths, days: list[dt.date]) -> None:
    spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("append").parquet(
        _progress_path(paths)
    )


def monthly_area_means(readings: DataFrame, feed: DataFrame) -> DataFrame:
    """The whole pipeline as one lazy plan with no writes.

    Type every reading, keep each key's first copy, drop it if late, enrich
    with the device master and average per calendar month and area.
    """
    gold = enrich_readings(silver_keep(type_readings(readings)), device_master(feed))
    return month_area_means(gold)
