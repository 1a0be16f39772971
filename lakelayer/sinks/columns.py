"""Stored tables that gain columns.

The columns that a table has gained are noted beside it, one note for each time.
Files written before read as NULL in them.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession

from lakelayer.schemas import TableSpec, struct_of
from lakelayer.sources.paths import child_names, join_path, read_text, write_text


def _notes(path: str) -> str:
    return f"{path.rstrip('/')}.columns"


def stored_spec(spark: SparkSession, spec: TableSpec, path: str) -> TableSpec:
    """The table's spec with the columns that the stored table has gained."""
    gained = [read_text(spark, join_path(_notes(path), name)) for name in sorted(child_names(spark, _notes(path)))]
    return replace(spec, ddl=", ".join([spec.ddl, *gained]))


def add_columns(spark: SparkSession, spec: TableSpec, path: str, ddl: str) -> TableSpec:
    """Add the columns of ``ddl`` that the stored table lacks, and return its new spec.

    A column that is there already must have the same type.
    """
    stored = stored_spec(spark, spec, path)
    held = {f.name.lower(): f.dataType for f in stored.schema.fields}
    new = []
    for field in struct_of(ddl).fields:
        kind = held.get(field.name.lower())
        if kind is None:
            new.append(f"`{field.name}` {field.dataType.simpleString()}")
        elif kind != field.dataType:
            raise ValueError(f"{spec.name}: column {field.name} is {kind.simpleString()}, not {field.dataType.simpleString()}")
    if new:
        number = len(child_names(spark, _notes(path)))
        write_text(spark, join_path(_notes(path), f"{number:06d}"), ", ".join(new))
    return stored_spec(spark, spec, path)
