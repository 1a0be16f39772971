"""Declarative jobs: extract, optional SQL transform, load, in a named environment.

A job spec is a dict (or JSON file) such as::

    {
      "env": "nonprod",
      "extract": {"format": "json", "load": "{ROOT}/{ENV}/landing_zone/data",
                  "source_partition": "received", "schema": "<DDL>"},
      "transform": {"sql": "path/to/query.sql",
                    "inputs": {"devices": {"format": "parquet", "load": "..."}}},
      "load": {"format": "table", "mode": "merge", "load_path": "...",
               "merge_conditions": {"device": "device"}, "partitions": ["timestamp"],
               "derived_partitions": ["timestamp"], "options": {"compression": "zstd"}}
    }

``derived_partitions`` names the partition columns that follow from the merge
key: a merge then reads only the partitions that the batch has values for.
``options`` go to the writer.  A CSV load writes one file per task unless it says
``"single_file": true``.

``{ENV}`` and ``{ROOT}`` are replaced in every path.  The SQL names the
extracted batch ``{batch}`` and each named input by its name; every call
binds its own inputs, so jobs sharing a session cannot see each other's
data.  Specs are validated before any data is read.

Subclass ``JobRunner`` and override ``extract``, ``transform`` or ``load`` to
supply custom code for a step.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakelayer.schemas import TableSpec
from lakelayer.session import configure_session, workspace_root
from lakelayer.sinks.reports import write_csv_report
from lakelayer.sinks.tables import (
    append_rows,
    overwrite_partitions,
    overwrite_table,
    upsert_table,
)
from lakelayer.sources.files import scan, scan_partitions
from lakelayer.sources.paths import join_path
from lakelayer.sources.tables import read_table, read_table_partitions

TABLE_FORMATS = ("table", "parquet")
TABLE_MODES = ("merge", "overwrite", "append")
SINK_FORMATS = TABLE_FORMATS + ("csv",)


class SpecError(ValueError):
    """A job spec that cannot run."""


@dataclass(frozen=True)
class ExtractSpec:
    format: str
    load: str
    options: dict[str, str] = field(default_factory=dict)
    source_partition: str | None = None
    schema: str | None = None
    partitions: tuple[str, ...] = ()


@dataclass(frozen=True)
class TransformSpec:
    sql: str
    inputs: dict[str, ExtractSpec] = field(default_factory=dict)


@dataclass(frozen=True)
class LoadSpec:
    format: str
    load_path: str
    mode: str = "overwrite"
    merge_conditions: dict[str, str] = field(default_factory=dict)
    partitions: tuple[str, ...] = ()
    options: dict[str, str] = field(default_factory=dict)
    schema: str | None = None
    derived_partitions: tuple[str, ...] = ()
    single_file: bool = False


@dataclass(frozen=True)
class JobSpec:
    env: str
    extract: ExtractSpec
    load: LoadSpec
    transform: TransformSpec | None = None
    root: str = ""

    def resolve(self, path: str) -> str:
        return path.replace("{ENV}", self.env).replace("{ROOT}", self.root)


def _extract_spec(d: Mapping[str, Any], where: str) -> ExtractSpec:
    if "format" not in d or "load" not in d:
        raise SpecError(f"{where} needs 'format' and 'load'")
    return ExtractSpec(
        format=d["format"],
        load=d["load"],
        options=dict(d.get("options", {})),
        source_partition=d.get("source_partition"),
        schema=d.get("schema"),
        partitions=tuple(d.get("partitions", ())),
    )


def parse_spec(
    spec: Mapping[str, Any] | str | Path, dates: Sequence[dt.date] | None = None, root: str = ""
) -> JobSpec:
    """Validate a spec dict or JSON file and return it typed; raises ``SpecError``.

    Errors raised before any data is read: dates without a source partition,
    a transform without SQL, an unknown table mode and an unknown sink format.
    """
    if isinstance(spec, (str, Path)):
        spec = json.loads(Path(spec).read_text())
    if "env" not in spec:
        raise SpecError("spec needs 'env'")
    if "extract" not in spec or "load" not in spec:
        raise SpecError("spec needs 'extract' and 'load'")
    extract = _extract_spec(spec["extract"], "extract")
    if dates and not extract.source_partition:
        raise SpecError("dates were given but extract has no 'source_partition'")
    transform = None
    if "transform" in spec and spec["transform"] is not None:
        t = spec["transform"]
        if not t.get("sql"):
            raise SpecError("transform needs 'sql'")
        inputs = {k: _extract_spec(v, f"transform input {k}") for k, v in t.get("inputs", {}).items()}
        transform = TransformSpec(sql=t["sql"], inputs=inputs)
    ld = spec["load"]
    fmt = ld.get("format")
    if fmt not in SINK_FORMATS:
        raise SpecError(f"unknown sink format {fmt!r}; expected one of {SINK_FORMATS}")
    mode = ld.get("mode", "overwrite")
    if fmt in TABLE_FORMATS and mode not in TABLE_MODES:
        raise SpecError(f"unknown table mode {mode!r}; expected one of {TABLE_MODES}")
    if fmt in TABLE_FORMATS and mode == "merge" and not ld.get("merge_conditions"):
        raise SpecError("merge needs non-empty 'merge_conditions'")
    if "load_path" not in ld:
        raise SpecError("load needs 'load_path'")
    load = LoadSpec(
        format=fmt,
        load_path=ld["load_path"],
        mode=mode,
        merge_conditions=dict(ld.get("merge_conditions", {})),
        partitions=tuple(ld.get("partitions", ())),
        options=dict(ld.get("options", {})),
        schema=ld.get("schema"),
        derived_partitions=tuple(ld.get("derived_partitions", ())),
        single_file=bool(ld.get("single_file", False)),
    )
    if not set(load.derived_partitions) <= set(load.partitions):
        raise SpecError("'derived_partitions' must be among 'partitions'")
    return JobSpec(env=spec["env"], extract=extract, load=load, transform=transform, root=root)


class JobRunner:
    """Runs one job spec; override a step to supply custom code for it."""

    def __init__(self, spec: JobSpec | Mapping[str, Any] | str | Path, dates: Sequence[dt.date] | None = None,
                 root: str = "", run_date: dt.date | None = None):
        self.dates = list(dates) if dates else []
        self.spec = spec if isinstance(spec, JobSpec) else parse_spec(spec, self.dates, root)
        if self.dates and not self.spec.extract.source_partition:
            raise SpecError("dates were given but extract has no 'source_partition'")
        self.run_date = run_date

    # -- steps -----------------------------------------------------------
    def _read(self, spark: SparkSession, ex: ExtractSpec, dates: Sequence[dt.date]) -> DataFrame:
        path = self.spec.resolve(ex.load)
        options = {k: self.spec.resolve(v) for k, v in ex.options.items()}
        if ex.format in TABLE_FORMATS and ex.schema and ex.partitions:
            table = TableSpec("source", ex.schema, partition_by=ex.partitions)
            if dates:
                return read_table_partitions(spark, table, path, ex.source_partition, dates)
            return read_table(spark, table, path)
        if dates:
            root = options.pop("basePath", path)
            return scan_partitions(spark, root, ex.source_partition, dates, ex.format, ex.schema, options)
        return scan(spark, path, ex.format, ex.schema, options)

    def extract(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, self.spec.extract, self.dates)

    def transform(self, spark: SparkSession, batch: DataFrame) -> DataFrame:
        t = self.spec.transform
        if t is None:
            return batch
        text = Path(self.spec.resolve(t.sql)).read_text()
        inputs = {name: self._read(spark, ex, []) for name, ex in t.inputs.items()}
        return spark.sql(text, batch=batch, **inputs)

    def load(self, spark: SparkSession, df: DataFrame) -> str:
        ld = self.spec.load
        path = self.spec.resolve(ld.load_path)
        if ld.format == "csv":
            return write_csv_report(df, path, self.run_date, ld.mode, ld.options, ld.single_file)
        if ld.mode == "merge":
            df = df.withColumnsRenamed({source: target for target, source in ld.merge_conditions.items()})
        schema = ld.schema or ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields
        )
        table = TableSpec(
            "target",
            schema,
            partition_by=ld.partitions,
            keys=tuple(ld.merge_conditions),
            derived_partitions=ld.derived_partitions,
            write_options=tuple((k, v) for k, v in ld.options.items() if k != "partitionOverwriteMode"),
        )
        staging = join_path(workspace_root(spark), f"job-staging-{uuid.uuid4().hex[:12]}")
        if ld.mode == "merge":
            upsert_table(spark, table, path, df, staging)
        elif ld.mode == "append":
            append_rows(df, table, path)
        elif ld.options.get("partitionOverwriteMode") == "dynamic" and ld.partitions:
            overwrite_partitions(df, table, path)
        else:
            overwrite_table(df, table, path, staging)
        return path

    def run(self, spark: SparkSession) -> str:
        configure_session(spark)
        return self.load(spark, self.transform(spark, self.extract(spark)))
