"""Path helpers that go through Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Characters Hive-style partition folders percent-encode in a value: the
# control characters 0x01-0x1F and these.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^')
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Spark would write these texts as NULL, so stored tables put a mark before them,
# and before texts that begin with the mark.
_AS_NULL = ("", DEFAULT_PARTITION)
_MARK = "~"


def join_path(root: str, *parts: str) -> str:
    out = root.rstrip("/")
    for part in parts:
        out = f"{out}/{part.strip('/')}"
    return out


def partition_value_text(value: object) -> str:
    """The folder text of a partition value, as Spark writes it."""
    if value is None:
        return DEFAULT_PARTITION
    if isinstance(value, dt.date):
        return value.isoformat()
    text = str(value)
    if text == "":
        return DEFAULT_PARTITION
    return "".join(
        f"%{ord(ch):02X}" if ch in _ESCAPED or 0 < ord(ch) < 0x20 else ch for ch in text
    )


def partition_folder(root: str, column: str, value: object) -> str:
    return join_path(root, f"{column}={partition_value_text(value)}")


def marked_value(value: object) -> object:
    """A partition value as stored tables write it: text that Spark would take for NULL is marked."""
    if isinstance(value, str) and (value in _AS_NULL or value.startswith(_MARK)):
        return _MARK + value
    return value


def marked_text(text: Column) -> Column:
    """``marked_value`` of a text column."""
    return F.when(text.isin(*_AS_NULL) | text.startswith(_MARK), F.concat(F.lit(_MARK), text)).otherwise(text)


def unmarked_text(text: Column) -> Column:
    """The text that ``marked_text`` was given."""
    return F.when(text.startswith(_MARK), F.substr(text, F.lit(len(_MARK) + 1))).otherwise(text)


def partition_path(root: str, columns: list[str] | tuple[str, ...], values: tuple) -> str:
    """The folder of a stored table's partition (or of a prefix of its columns)."""
    return join_path(root, *[f"{c}={partition_value_text(marked_value(v))}" for c, v in zip(columns, values)])


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds at least one visible file below it."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return False
    files = fs.listFiles(hpath, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a manifest), replacing nothing: the path must be new."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _unescape(text: str) -> str:
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        hexa = text[i + 1:i + 3]
        if ch == "%" and len(hexa) == 2 and all(c in "0123456789abcdefABCDEF" for c in hexa):
            out.append(chr(int(text[i + 1:i + 3], 16)))
            i += 3
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def _typed(text: str, kind: str) -> object:
    if text == DEFAULT_PARTITION:
        return None
    value = _unescape(text)
    if kind == "date":
        return dt.date.fromisoformat(value)
    if kind in ("int", "bigint", "smallint", "tinyint"):
        return int(value)
    return value.removeprefix(_MARK)


def listed_partitions(spark, spec, path: str) -> dict[tuple, list[tuple[str, int]]]:
    """The partitions that have data files under a table folder, each with its files' names and sizes."""
    fs, hpath = _fs_and_path(spark, path)
    kinds = [spec.schema[c].dataType.simpleString() for c in spec.partition_by]
    found: dict[tuple, list[tuple[str, int]]] = {}
    if not fs.exists(hpath):
        return found
    files = fs.listFiles(hpath, True)
    base = hpath.toUri().getPath().rstrip("/")
    while files.hasNext():
        status = files.next()
        p = status.getPath()
        if p.getName().startswith(("_", ".")):
            continue
        rel = p.toUri().getPath()[len(base):].strip("/").split("/")[:-1]
        if len(rel) != len(spec.partition_by):
            continue
        values = []
        for part, col, kind in zip(rel, spec.partition_by, kinds):
            name, _, text = part.partition("=")
            if name != col:
                break
            values.append(_typed(text, kind))
        else:
            found.setdefault(tuple(values), []).append((p.getName(), status.getLen()))
    return dict(sorted(found.items(), key=lambda item: tuple((v is None, str(v)) for v in item[0])))


def child_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the entries directly under a folder (empty if it does not exist)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return set()
    return {st.getPath().getName() for st in fs.listStatus(hpath)}


def remove_empty_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that this same run created, if nothing is in it."""
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath) and not fs.listStatus(hpath):
        fs.delete(hpath, False)


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Remove a staging folder that this same run created and no longer needs.

    Only ever called with folders a job made for itself earlier in the same
    run (unique run ids), never with a table, a setting or a user path.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)
