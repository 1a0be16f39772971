"""Strict decoding of NDJSON landing lines under a declared schema.

A line is read when, ignoring surrounding white space, it is exactly one
JSON object.  Fields are taken by exact, case-sensitive name and undeclared
fields are dropped.  A declared string field takes only a JSON string; a
declared integer field takes only a JSON integer literal within 64 bits
(quoted numbers, fractions such as ``20.5`` or ``1150.0`` and booleans give
NULL).  Nothing is inferred.

Lines are parsed once into Spark's VARIANT binary form, JVM-side, and each
field is checked against the JSON type it must have.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Declared fields of a landing reading line: name and Spark type.
READING_LINE_FIELDS = (
    ("device", "string"),
    ("timestamp", "string"),
    ("CO2_level", "bigint"),
    ("humidity", "bigint"),
    ("temperature", "bigint"),
)

# JSON value kinds, as Spark names the type of a parsed value, that each
# declared type accepts.
_ACCEPTED_KIND = {"string": "STRING", "bigint": "BIGINT"}

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def stripped(line: Column) -> Column:
    return F.regexp_replace(line, _EDGE_SPACE, "")


def parsed_line(line: Column) -> Column:
    """The line as a VARIANT, or NULL when it is not exactly one JSON value.

    The parser ignores what follows a first value. So the line is parsed as the
    first element of an array that an end mark closes: text after the value
    moves the mark from its place or breaks the array. The mark is a digest of the
    line, so no line can hold its own.
    """
    text = stripped(line)
    mark = F.sha2(F.encode(text, "UTF-8"), 256)
    marked = F.struct(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))).alias("parsed"), mark.alias("mark"))
    whole = lambda v: F.when(
        (F.try_variant_get(v["parsed"], "$[1]", "string") == v["mark"])
        & F.try_variant_get(v["parsed"], "$[2]", "variant").isNull(),
        F.try_variant_get(v["parsed"], "$[0]", "variant"),
    )
    return F.transform(F.array(marked), whole)[0]


def line_reason(line: Column, parsed: Column) -> Column:
    """Why a line cannot be read: ``empty``, ``malformed`` or ``not_object``; NULL if readable."""
    return (
        F.when(stripped(line) == "", F.lit("empty"))
        .when(parsed.isNull(), F.lit("malformed"))
        .when(~F.schema_of_variant(parsed).startswith("OBJECT<"), F.lit("not_object"))
    )


def declared_field(parsed: Column, name: str, kind: str) -> Column:
    """One declared field: its value when the JSON value has the accepted kind, else NULL."""
    path = f"$.{name}" if name.isidentifier() else f"$['{name}']"
    raw = F.variant_get(parsed, path, "variant")
    accepted = F.schema_of_variant(raw) == F.lit(_ACCEPTED_KIND[kind])
    return F.when(accepted, F.variant_get(raw, "$", kind))


def decode_lines(
    lines: DataFrame,
    fields: Sequence[tuple[str, str]] = READING_LINE_FIELDS,
    line_col: str = "line",
    keep: Sequence[str] = ("received", "file_name", "line_no"),
) -> DataFrame:
    """Readable lines decoded into the declared fields, beside the ``keep`` columns."""
    # Parsed as the element of an array, a line is parsed once for its check and all its fields.
    objects = F.filter(F.array(parsed_line(F.col(line_col))), lambda v: F.schema_of_variant(v).startswith("OBJECT<"))
    decoded = F.transform(objects, lambda v: F.struct(*(declared_field(v, name, kind).alias(name) for name, kind in fields)))
    return lines.select(*keep, F.inline(decoded))


def quarantine_lines(
    lines: DataFrame,
    line_col: str = "line",
    keep: Sequence[str] = ("received", "file_name", "line_no"),
) -> DataFrame:
    """Lines that are not one JSON object, unchanged, with the reason."""
    reasons = F.transform(F.array(parsed_line(F.col(line_col))), lambda v: line_reason(F.col(line_col), v))
    return lines.select(*keep, F.col(line_col), F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
