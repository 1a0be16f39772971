"""Writes to stored, partitioned Parquet tables.

Plain Parquet has no transaction log, so a keyed upsert is an ordinary Spark
job that rewrites only the partitions it touches:

1. the batch is written once to the run's staging folder, so it is read from
   reliable storage however often the plan needs it;
2. the touched partitions are those of the batch plus those of target rows
   whose key matches a batch row (only partition values reach the Spark driver);
3. the rows of the touched partitions that stay are written to staging beside the
   batch, never straight over the table being read;
4. staging is published with a dynamic partition overwrite, and touched
   partitions that ended up empty are removed with a static
   ``INSERT OVERWRITE ... PARTITION`` so a moved row cannot appear twice.

Publishing is idempotent. A note beside the table names the staging folder while
a publish runs, and the next upsert first finishes a publish that was cut off.
Untouched partitions keep their files.  The design assumes one writer per table;
a reader may see a half-published table.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.operators.merge import (
    duplicate_source_matches,
    match_summary,
    matched_target,
    unmatched_target,
)
from lakelayer.schemas import TableSpec
from lakelayer.sinks.loads import keep_replaced, latest_load, log_other_change, log_undone
from lakelayer.sources.files import empty_frame
from lakelayer.sources.paths import (
    child_names,
    has_data_files,
    join_path,
    marked_text,
    marked_value,
    partition_path,
    path_exists,
    read_text,
    remove_empty_folder,
    remove_run_folder,
    write_text,
)
from lakelayer.sources.tables import partition_filter, read_partition_dirs, read_table


def _ordered(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*spec.columns)


def _writer(df: DataFrame, spec: TableSpec):
    data = _ordered(df, spec)
    # Rebalance lets adaptive execution size output files and split a hot
    # partition value over several tasks instead of one.
    data = data.hint("rebalance", *spec.partition_by) if spec.partition_by else data.hint("rebalance")
    data = data.withColumns({c: marked_text(F.col(c)) for c in spec.text_partitions})
    if spec.sort_by:
        data = data.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
    writer = data.write.format("parquet").options(**dict(spec.write_options))
    if spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    return writer


def create_table(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Write a new table from the batch; fails if the table already holds data."""
    spark = df.sparkSession
    if has_data_files(spark, path):
        raise FileExistsError(f"table already exists: {path}")
    _writer(df, spec).mode("overwrite").save(path)


def append_rows(df: DataFrame, spec: TableSpec, path: str) -> None:
    _writer(df, spec).mode("append").save(path)


def overwrite_partitions(df: DataFrame, spec: TableSpec, path: str) -> None:
    """Replace only the partitions present in the batch; an empty batch replaces nothing."""
    if not spec.partition_by:
        raise ValueError(f"{spec.name} is not partitioned; use overwrite_table")
    (
        _writer(df, spec)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .save(path)
    )


def stage(df: DataFrame, spec: TableSpec, staging: str) -> DataFrame:
    """Write the rows to a staging folder and return them read back from it.

    Staged rows are not split into partition folders: only the final publish
    needs the table's layout, and a staged batch that spans many partitions
    would otherwise cost one small file per partition and task.  Reading
    back from reliable storage cuts the lineage, so a lost executor recomputes
    from the staged files, not from the sources.  Rows go to the files of the
    tasks that made them, since another shuffle would only even out their sizes.
    """
    _ordered(df, spec).write.format("parquet").mode("errorifexists").save(staging)
    spark = df.sparkSession
    if not has_data_files(spark, staging):
        return empty_frame(spark, spec.schema)
    return spark.read.schema(spec.schema).parquet(staging).select(*spec.columns)


def stage_contents(spark: SparkSession, spec: TableSpec, staging: str) -> DataFrame:
    """Rows previously written by ``stage``."""
    if not has_data_files(spark, staging):
        return empty_frame(spark, spec.schema)
    return spark.read.schema(spec.schema).parquet(staging).select(*spec.columns)


def overwrite_table(df: DataFrame, spec: TableSpec, path: str, staging: str) -> None:
    """Replace the whole table with the batch, staged first.

    Staging makes it safe when the batch reads the table it replaces: a static
    overwrite of a path being read would empty the table before reading it.
    An empty batch leaves an empty table that still reads under its schema.
    """
    staged = stage(df, spec, staging)
    (
        _writer(staged, spec)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .save(path)
    )
    remove_run_folder(df.sparkSession, staging)


def _sql_text(value: object) -> str:
    if value is None:
        return "NULL"
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def clear_partitions(spark: SparkSession, spec: TableSpec, path: str, partitions: Sequence[tuple]) -> None:
    """Remove the named partitions of a table.

    Spark's own ``INSERT OVERWRITE`` replaces each partition with an empty
    result, through a short-lived external catalog entry over the table's
    folder (dropping the entry keeps the data). The entry takes every partition
    value as the text of its folder, since only text can be NULL there.
    """
    if not partitions:
        return
    fields = [(f.name, "string" if f.name in spec.partition_by else f.dataType.simpleString()) for f in spec.schema.fields]
    columns = ", ".join(f"`{name}` {kind}" for name, kind in fields)
    nothing = ", ".join(f"CAST(NULL AS {kind})" for name, kind in fields if name not in spec.partition_by)
    name = f"lakelayer_clear_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(f'`{c}`' for c in spec.partition_by)}) "
        f"LOCATION {_sql_text(path)}"
    )
    try:
        for values in partitions:
            where = ", ".join(f"`{c}` = {_sql_text(marked_value(v))}" for c, v in zip(spec.partition_by, values))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({where}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    for values in partitions:
        # The catalog entry made an empty folder in the place of the one that was replaced.
        remove_empty_folder(spark, partition_path(path, spec.partition_by, values))


def _leading_derived(spec: TableSpec) -> list[str]:
    """The leading partition columns that are functions of the key (or NULL when unknown)."""
    out = []
    for c in spec.partition_by:
        if c not in spec.derived_partitions:
            break
        out.append(c)
    return out


def _manifest_path(staging: str) -> str:
    return join_path(staging, "_touched.json")


def _partition_rows(partitions: list[tuple]) -> list[list]:
    """Partition values in a form that JSON holds."""
    return [[v.isoformat() if isinstance(v, dt.date) else v for v in t] for t in partitions]


def _partitions_of(spec: TableSpec, rows: list[list]) -> list[tuple]:
    kinds = [spec.schema[c].dataType.simpleString() for c in spec.partition_by]
    return [
        tuple(dt.date.fromisoformat(v) if kind == "date" and v is not None else v for kind, v in zip(kinds, row))
        for row in rows
    ]


def _write_manifest(spark: SparkSession, staging: str, touched: list[tuple]) -> None:
    write_text(spark, _manifest_path(staging), json.dumps(_partition_rows(touched)))


def _read_manifest(spark: SparkSession, spec: TableSpec, staging: str) -> list[tuple]:
    return _partitions_of(spec, json.loads(read_text(spark, _manifest_path(staging))))


@dataclass
class UpsertOutcome:
    """What an upsert did: partitions rewritten and emptied, and where it staged."""

    created: bool
    touched: list[tuple] = field(default_factory=list)
    emptied: list[tuple] = field(default_factory=list)
    staging: str = ""
    metrics: dict[str, int] = field(default_factory=dict)


def publish(spark: SparkSession, spec: TableSpec, staging: str, path: str, touched: list[tuple]) -> list[tuple]:
    """Copy staged partitions over the table and clear touched partitions left empty."""
    staged = stage_contents(spark, spec, join_path(staging, "data"))
    if path_exists(spark, join_path(staging, "batch")):
        staged = staged.unionByName(stage_contents(spark, spec, join_path(staging, "batch")))
    if not spec.partition_by:
        (
            _writer(staged, spec)
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
            .save(path)
        )
        return []
    parts = list(spec.partition_by)
    present = {tuple(r) for r in staged.select(*parts).distinct().collect()}
    overwrite_partitions(staged, spec, path)
    emptied = [t for t in touched if t not in present]
    clear_partitions(spark, spec, path, emptied)
    return emptied


def resume_publish(spark: SparkSession, spec: TableSpec, staging: str, path: str) -> list[tuple]:
    """Finish an upsert whose publish step failed, from its staging folder."""
    touched = _read_manifest(spark, spec, staging) if spec.partition_by else []
    emptied = publish(spark, spec, staging, path, touched)
    if path_exists(spark, _note(path, staging, "begun")) and not path_exists(spark, _note(path, staging, "done")):
        write_text(spark, _note(path, staging, "done"), "")
    return emptied


def _notes(path: str) -> str:
    """The folder beside a table that holds a note for each publish not known to have ended."""
    return f"{path.rstrip('/')}.publishes"


def _note(path: str, staging: str, state: str) -> str:
    return join_path(_notes(path), f"{hashlib.sha256(staging.encode()).hexdigest()[:16]}.{state}")


def finish_publishes(spark: SparkSession, spec: TableSpec, path: str) -> int:
    """Finish what earlier runs began to publish and did not end; return how many there were."""
    names = child_names(spark, _notes(path)) if path_exists(spark, _notes(path)) else set()
    left = [n for n in names if n.endswith(".begun") and n.replace(".begun", ".done") not in names]
    for name in left:
        resume_publish(spark, spec, read_text(spark, join_path(_notes(path), name)), path)
    return len(left)


def upsert_table(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    source: DataFrame,
    staging: str,
    keys: Sequence[str] | Mapping[str, str] | None = None,
    null_safe: bool = False,
    with_metrics: bool = False,
    publish_step: bool = True,
    undoable: bool = False,
    delete: DataFrame | None = None,
    repeated_keys: bool = False,
    source_staged: bool = False,
) -> UpsertOutcome:
    """Upsert ``source`` into the stored table at ``path`` on ``keys``.

    Creates the table when it holds no data.  Otherwise rewrites only the
    touched partitions through ``staging`` (a fresh folder of this run).
    ``publish_step=False`` stops after staging, as a failed publish would.
    ``undoable`` keeps a copy of the touched partitions for ``undo_load``.
    Stored rows with a key of ``delete``, rows in the table's own columns, go away;
    metrics can't be had together with it.
    Several rows of the batch that match one stored row are an error, unless
    ``repeated_keys`` says that all of them take its place.
    ``source_staged`` says that ``stage`` returned the batch, which then isn't
    written a second time.

    A single join with the stored keys finds the touched partitions, the counts
    for the metrics, and stored rows that several rows of the batch match.
    """
    keys = keys or spec.keys
    if not keys:
        raise ValueError(f"{spec.name} has no key to upsert on")
    if with_metrics and delete is not None:
        raise ValueError("metrics count upserted rows only, so they exclude 'delete'")
    finish_publishes(spark, spec, path)
    src = source if source_staged else stage(source, spec, join_path(staging, "batch"))
    keyed = src if delete is None else src.unionByName(stage(delete, spec, join_path(staging, "delete")))
    if not has_data_files(spark, path):
        written = [tuple(r) for r in src.select(*spec.partition_by).distinct().collect()] if spec.partition_by else []
        if undoable:
            keep_replaced(spark, path, src.limit(0), _partition_rows(written))
        create_table(src, spec, path)
        outcome = UpsertOutcome(created=True, touched=written, staging=staging)
        if with_metrics:
            n = src.count()
            outcome.metrics = {"source_rows": n, "inserted_rows": n, "updated_rows": 0, "output_rows": n}
        remove_run_folder(spark, staging)
        return outcome

    parts = list(spec.partition_by)
    candidates = _possible_matches(spark, spec, path, keyed) if parts else read_table(spark, spec, path)
    if parts or with_metrics or not null_safe:
        found = match_summary(candidates, keyed, keys, null_safe, parts).first()
        if not null_safe and not repeated_keys and found.most_for_one > 1:
            example = duplicate_source_matches(candidates, keyed, keys).first()
            raise ValueError(f"{spec.name}: several rows of the batch match one stored row, such as {tuple(example)}")
    touched, matched = [], []
    if parts:
        matched = [tuple(r) for r in found.places or []]
        written = [tuple(r) for r in src.select(*parts).distinct().collect()]
        touched = list(dict.fromkeys([*written, *matched]))
    scope = read_partition_dirs(spark, spec, path, touched) if parts else candidates

    outcome = UpsertOutcome(created=False, touched=touched, staging=staging)
    if with_metrics:
        # Row counts of stored files come from their footers.
        n_source, n_target = src.count(), read_table(spark, spec, path).count()
        outcome.metrics = {
            "source_rows": n_source,
            "inserted_rows": n_source - found.matched_rows,
            "updated_rows": found.updated_rows,
            "output_rows": n_target - found.updated_rows + n_source,
        }
    if parts:
        # Partitions without a match keep all their rows, so they need no comparison with the batch.
        merged = read_partition_dirs(spark, spec, path, [t for t in touched if t not in set(matched)])
        if matched:
            hit = read_partition_dirs(spark, spec, path, matched)
            merged = merged.unionByName(unmatched_target(hit, _possible_sources(spec, keyed, matched), keys, null_safe))
    else:
        merged = unmatched_target(scope, keyed, keys, null_safe)
    if source_staged:
        merged = merged.unionByName(src)
    outcome.emptied = _replace_touched(spark, spec, path, merged, touched, staging, publish_step, scope if undoable else None)
    return outcome


def _possible_matches(spark: SparkSession, spec: TableSpec, path: str, src: DataFrame) -> DataFrame:
    """The stored rows that can have a key of the batch, by the partition columns that follow from the key."""
    derived = _leading_derived(spec)
    if not derived:
        return read_table(spark, spec, path)
    # A row written without a derived partition value (NULL) can hold
    # any key, so those partitions are always searched for matches too.
    known = {tuple(r) for r in src.select(*derived).distinct().collect()}
    prefixes = {p for values in known for p in product(*[(v, None) for v in values])}
    prefixes.add(tuple(None for _ in derived))
    return read_partition_dirs(spark, spec, path, prefixes)


def _possible_sources(spec: TableSpec, batch: DataFrame, partitions: list[tuple]) -> DataFrame:
    """The rows of a batch that can have a key of these partitions, by the columns that follow from the key."""
    for i, c in enumerate(_leading_derived(spec)):
        values = {t[i] for t in partitions}
        # NULL stands for an unknown value, which any key can have.
        if None not in values:
            batch = batch.where(partition_filter(c, [*values, None]))
    return batch


def _replace_touched(
    spark: SparkSession,
    spec: TableSpec,
    path: str,
    rows: DataFrame,
    touched: list[tuple],
    staging: str,
    publish_step: bool = True,
    replaced: DataFrame | None = None,
) -> list[tuple]:
    """Put ``rows`` in the place of the touched partitions; return those left empty.

    ``replaced`` are the rows to keep for an undo: all of the touched partitions.
    """
    _stage_partitions(spark, spec, rows, touched, staging)
    if replaced is not None:
        keep_replaced(spark, path, replaced, _partition_rows(touched))
    else:
        log_other_change(spark, path)
    return _publish_staged(spark, spec, path, touched, staging, publish_step)


def replace_with_same_rows(
    spark: SparkSession, spec: TableSpec, path: str, rows: DataFrame, partitions: list[tuple], staging: str
) -> list[tuple]:
    """Replace partitions without a new entry in the log of loads: their rows are, or were before, the same."""
    _stage_partitions(spark, spec, rows, partitions, staging)
    return _publish_staged(spark, spec, path, partitions, staging)


def replace_partitions(
    spark: SparkSession, spec: TableSpec, path: str, rows: DataFrame, partitions: list[tuple], staging: str
) -> list[tuple]:
    """Put ``rows``, which may be computed from the partitions themselves, in their place; return those left empty.

    A run that was cut off is finished by the next job on the table.
    """
    return _replace_touched(spark, spec, path, rows, partitions, staging)


def drop_partitions(spark: SparkSession, spec: TableSpec, path: str, partitions: list[tuple], staging: str) -> None:
    """Remove whole partitions; a run that was cut off is finished by the next job on the table."""
    _replace_touched(spark, spec, path, empty_frame(spark, spec.schema), partitions, staging)


def _stage_partitions(spark: SparkSession, spec: TableSpec, rows: DataFrame, partitions: list[tuple], staging: str) -> None:
    stage(rows, spec, join_path(staging, "data"))
    if spec.partition_by:
        _write_manifest(spark, staging, partitions)


def _publish_staged(
    spark: SparkSession, spec: TableSpec, path: str, touched: list[tuple], staging: str, publish_step: bool = True
) -> list[tuple]:
    # From here on a later run can finish this one, whatever is left of the table.
    note = _note(path, staging, "begun")
    write_text(spark, note, staging)
    if not publish_step:
        return []
    emptied = publish(spark, spec, staging, path, touched)
    remove_run_folder(spark, note)
    # Published: the staged copy made by this run is no longer needed.
    remove_run_folder(spark, staging)
    return emptied


def undo_load(spark: SparkSession, spec: TableSpec, path: str, staging: str) -> UpsertOutcome:
    """Take back the latest undoable upsert: its partitions get back exactly the rows that it replaced.

    Called again, it takes back the load before, as long as a copy is kept.
    Raises ``ValueError`` if none is, or if an upsert or deletion that can't be undone
    came later. Rows that were appended or overwritten since in these partitions go.
    """
    finish_publishes(spark, spec, path)
    number, rows, partitions = latest_load(spark, spec, path)
    outcome = UpsertOutcome(created=False, touched=_partitions_of(spec, partitions), staging=staging)
    outcome.emptied = replace_with_same_rows(spark, spec, path, rows, outcome.touched, staging)
    log_undone(spark, path, number)
    return outcome


def delete_missing(spark: SparkSession, spec: TableSpec, path: str, present: DataFrame, staging: str) -> UpsertOutcome:
    """Delete the stored rows whose key no row of ``present`` has.

    Rows with a NULL in their key can't be traced and stay. Only partitions that
    lose rows are rewritten, and a run that was cut off is finished by the next
    job on the table.
    """
    finish_publishes(spark, spec, path)
    parts, keys = list(spec.partition_by), list(spec.keys)
    incomplete = " or ".join(f"`{k}` is null" for k in keys)
    stored = read_table(spark, spec, path)
    gone = unmatched_target(stored.where(f"not ({incomplete})"), present, keys)
    outcome = UpsertOutcome(created=False, staging=staging)
    if gone.isEmpty():
        return outcome
    if parts:
        outcome.touched = [tuple(r) for r in gone.select(*parts).distinct().collect()]
        stored = read_partition_dirs(spark, spec, path, outcome.touched)
    kept = matched_target(stored, present, keys).unionByName(stored.where(incomplete))
    outcome.emptied = _replace_touched(spark, spec, path, kept, outcome.touched, staging)
    return outcome
