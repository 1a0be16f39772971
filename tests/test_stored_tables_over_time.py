"""Undoing loads, compaction, gained columns, partition text and stored report sums (made-up rows)."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakelayer.plans import report_sums
from lakelayer.plans.pipeline import LayerPaths, add_landing_lines, compact_layers, month_area_means
from lakelayer.schemas import BRONZE, GOLD, LANDING_LINES_DDL, SILVER, TableSpec
from lakelayer.sinks import tables
from lakelayer.sinks.columns import add_columns, stored_spec
from lakelayer.sinks.tables import append_rows, create_table, delete_missing, undo_load, upsert_table
from lakelayer.sources.tables import read_table, read_table_partitions

T = TableSpec("t", "k string, v bigint, area string, month int", ("month", "area"), ("k",), ("month",))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is not None, v) for v in r))


def made(spark, *values):
    return spark.createDataFrame(values, T.ddl)


BEFORE = [("a", 1, "north", 1), ("a2", 1, None, 1), ("b", None, "south", 1), ("c", 3, "", 2), ("c", 3, "", 2), (None, 4, "east", None)]


@pytest.mark.parametrize("spec", [T, TableSpec("flat", T.ddl, keys=("k",))])
def test_undo_brings_back_replaced_rows_and_removes_added_ones(spark, tmp_folder, spec):
    path = f"{tmp_folder}/t"
    create_table(made(spark, *BEFORE), spec, path)
    first = made(spark, ("a", 10, "west", 1), ("new", 5, "new", 7))
    second = made(spark, ("a", 11, "north", 1), ("c", None, "south", 2), (None, 9, "east", 3), ("new", 6, "", 7))
    upsert_table(spark, spec, path, first, f"{tmp_folder}/1", undoable=True)
    between = rows(read_table(spark, spec, path))
    upsert_table(spark, spec, path, second, f"{tmp_folder}/2", undoable=True)
    after = rows(read_table(spark, spec, path))
    undo_load(spark, spec, path, f"{tmp_folder}/3")
    assert rows(read_table(spark, spec, path)) == between
    upsert_table(spark, spec, path, second, f"{tmp_folder}/4", undoable=True)
    assert rows(read_table(spark, spec, path)) == after
    undo_load(spark, spec, path, f"{tmp_folder}/5")
    assert rows(read_table(spark, spec, path)) == between
    with pytest.raises(ValueError, match="no copy is kept"):
        undo_load(spark, spec, path, f"{tmp_folder}/6")


def test_undo_of_two_loads_and_of_a_created_table(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    upsert_table(spark, T, path, made(spark, *BEFORE[:3]), f"{tmp_folder}/1", undoable=True)
    upsert_table(spark, T, path, made(spark, ("a", 7, "x", 1)), f"{tmp_folder}/2", undoable=True)
    undo_load(spark, T, path, f"{tmp_folder}/3")
    assert rows(read_table(spark, T, path)) == rows(made(spark, *BEFORE[:3]))
    undo_load(spark, T, path, f"{tmp_folder}/4")
    assert rows(read_table(spark, T, path)) == []


def test_no_load_is_undone_over_another_change(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    create_table(made(spark, *BEFORE[:3]), T, path)
    upsert_table(spark, T, path, made(spark, ("a", 7, "x", 1)), f"{tmp_folder}/1", undoable=True)
    delete_missing(spark, T, path, made(spark, ("a", 0, "", 0)), f"{tmp_folder}/2")
    with pytest.raises(ValueError, match="no copy is kept"):
        undo_load(spark, T, path, f"{tmp_folder}/3")


def test_partition_text_comes_back_as_stored(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    areas = [None, "", " ", "~", "~x", "__HIVE_DEFAULT_PARTITION__", "a/b=c", "Ä%20"]
    stored = [(f"k{n}", n, area, 1) for n, area in enumerate(areas)]
    create_table(made(spark, *stored), T, path)
    assert rows(read_table(spark, T, path)) == rows(made(spark, *stored))
    for area in areas:
        found = read_table_partitions(spark, T, path, "area", [area]).collect()
        assert [r.area for r in found] == [area]
    moved = [(k, v + 1, "all", 1) for k, v, _, _ in stored]
    upsert_table(spark, T, path, made(spark, *moved), f"{tmp_folder}/1")
    assert rows(read_table(spark, T, path)) == rows(made(spark, *moved))
    assert os.listdir(f"{path}/month=1") == ["area=all"]


def test_emptied_partitions_without_a_month_leave_no_folder(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    create_table(made(spark, ("a", 1, "n", None), ("b", 1, None, None), ("c", 1, "n", 2)), T, path)
    upsert_table(spark, T, path, made(spark, ("a", 2, "n", 1), ("b", 2, "n", 1)), f"{tmp_folder}/1")
    assert rows(read_table(spark, T, path)) == [("a", 2, "n", 1), ("b", 2, "n", 1), ("c", 1, "n", 2)]
    assert not [p for p in Path(path).rglob("*.parquet") if "month=__" in str(p)]


def test_delete_with_an_upsert(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    create_table(made(spark, ("a", 1, "n", 1), ("b", 1, "s", 1), (None, 1, "s", 2)), T, path)
    gone = made(spark, ("b", 9, None, 1), (None, 0, None, 2))
    upsert_table(spark, T, path, made(spark, ("a", 2, "n", 1)), f"{tmp_folder}/1", null_safe=True, delete=gone)
    assert rows(read_table(spark, T, path)) == [("a", 2, "n", 1)]


def silver_rows(day, devices):
    return [(d, k, 40, 20, day, dt.datetime.combine(day, dt.time(k // 60, k % 60)), day) for k in range(120) for d in devices]


def data_files(path):
    return {str(p.relative_to(path)): p.stat().st_mtime_ns for p in Path(path).rglob("*.parquet")}


def row_groups_with(path, day, device):
    """Row groups of a day that a lookup of this device has to read, by their smallest and largest device."""
    found = 0
    for file in Path(path, f"timestamp={day}").glob("*.parquet"):
        footer = pq.read_metadata(file)
        for k in range(footer.num_row_groups):
            columns = [footer.row_group(k).column(c) for c in range(footer.num_columns)]
            (stats,) = [c.statistics for c in columns if c.path_in_schema == "device"]
            found += stats.min <= device <= stats.max
    return found


def test_compaction_after_a_stop_keeps_rows_and_new_files(spark, tmp_folder, monkeypatch):
    paths = LayerPaths(tmp_folder)
    old, new = dt.date(2025, 12, 31), dt.date(2026, 1, 1)
    devices = [f"d{k:02d}" for k in range(30)]
    for k in range(4):
        part = [r for day in (old, new, None) for r in silver_rows(day or old, devices[k::4])]
        part = [(*r[:4], None if n >= len(part) * 2 // 3 else r[4], *r[5:]) for n, r in enumerate(part)]
        frame = spark.createDataFrame(part, SILVER.ddl).coalesce(1)
        append_rows(frame, SILVER, paths.silver)
        append_rows(frame, BRONZE, paths.bronze)
    before = rows(read_table(spark, SILVER, paths.silver)), rows(read_table(spark, BRONZE, paths.bronze))
    files = data_files(paths.silver)
    scattered = row_groups_with(paths.silver, old, "d10")
    with monkeypatch.context() as stopped:
        stopped.setattr(tables, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            compact_layers(spark, paths, new)
    done = compact_layers(spark, paths, new)
    assert done["silver"] == [(old,)]
    assert (rows(read_table(spark, SILVER, paths.silver)), rows(read_table(spark, BRONZE, paths.bronze))) == before
    now = data_files(paths.silver)
    assert {f: t for f, t in files.items() if f"={old}" not in f} == {f: t for f, t in now.items() if f"={old}" not in f}
    (whole,) = [f for f in now if f"={old}" in f]
    stored = pq.read_table(Path(paths.silver, whole), partitioning=None).column("device").to_pylist()
    assert stored == sorted(stored)
    assert row_groups_with(paths.silver, old, "d10") == 1 < scattered
    assert compact_layers(spark, paths, new) == {"bronze": [], "silver": []}


def test_bronze_gains_columns(spark, tmp_folder):
    paths = LayerPaths(tmp_folder)
    day = dt.date(2026, 1, 1)
    old = spark.createDataFrame([(1, "a", 2, 3, day, dt.datetime(2026, 1, 1), day)], BRONZE.ddl)
    create_table(old, BRONZE, paths.bronze)
    lines = ['{"device":"b","battery":80,"note":" x ","timestamp":"2026-01-01T00:00:00Z"}', '{"device":"c","battery":"80","fw":7}', "[1]"]
    landed = spark.createDataFrame([(day, "f", n, line) for n, line in enumerate(lines)], LANDING_LINES_DDL)
    table = add_landing_lines(spark, paths, landed, [("battery", "bigint"), ("note", "string")])
    found = {r.device: (r.battery, r.note, r.timestamp) for r in read_table(spark, table, paths.bronze).collect()}
    assert found == {"a": (None, None, day), "b": (80, " x ", day), "c": (None, None, None)}
    assert add_landing_lines(spark, paths, landed, [("fw", "string")]).columns == [*table.columns, "fw"]
    assert stored_spec(spark, BRONZE, paths.bronze).columns == [*table.columns, "fw"]
    with pytest.raises(ValueError, match="battery is bigint"):
        add_columns(spark, BRONZE, paths.bronze, "battery string")


def test_report_reads_only_partitions_that_a_load_rewrote(spark, tmp_folder):
    paths = LayerPaths(tmp_folder)
    row = lambda device, month, area, co2: (device, 40, co2, None, dt.date(2025, month, 1), month, dt.datetime(2025, month, 1), "t", area, "c", dt.date(2025, month, 1))
    made_gold = lambda *values: spark.createDataFrame(list(values), GOLD.ddl)
    create_table(made_gold(row("a", 1, "n", 900), row("b", 1, "", 800), row("c", 2, None, None), row("d", 2, "s", 5)), GOLD, paths.gold)
    same = lambda: rows(report_sums.report_from_sums(spark, paths)) == rows(month_area_means(read_table(spark, GOLD, paths.gold)))
    assert len(report_sums.renew_sums(spark, paths)) == 4 and same()
    upsert_table(spark, GOLD, paths.gold, made_gold(row("b", 1, "n", 100)), f"{tmp_folder}/1")
    assert not same()
    assert report_sums.renew_sums(spark, paths) == [(1, "n")] and same()
    assert report_sums.renew_sums(spark, paths) == []
    assert os.path.isdir(report_sums.renew_report(spark, paths, "2025-03-01"))
