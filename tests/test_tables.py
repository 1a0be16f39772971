"""Stored tables: staged, partition-scoped upserts and overwrites (hand-built rows)."""

import datetime as dt
import os

import pytest

from lakelayer.schemas import GOLD, TableSpec
from lakelayer.sinks.tables import (
    create_table,
    overwrite_partitions,
    overwrite_table,
    resume_publish,
    upsert_table,
)
from lakelayer.sources.files import MissingPartitionError, scan_partitions
from lakelayer.sources.tables import read_table, read_table_partitions

T = TableSpec("t", "k string, v bigint, area string, month int", partition_by=("month", "area"), keys=("k",),
              derived_partitions=("month",))


def _order(r):
    return tuple((v is None, v if v is not None else 0) for v in r)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=_order)


def files_under(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_moved_row_leaves_its_old_partition(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    create_table(spark.createDataFrame([("a", 1, "north", 1), ("b", 2, "south", 1), ("c", 3, "east", 2)], T.ddl), T, path)
    before = {p: m for p, m in files_under(path).items() if "month=2" in p}
    source = spark.createDataFrame([("a", 10, "south", 1)], T.ddl)
    out = upsert_table(spark, T, path, source, f"{tmp_folder}/stage")
    assert rows(read_table(spark, T, path)) == [("a", 10, "south", 1), ("b", 2, "south", 1), ("c", 3, "east", 2)]
    assert (1, "north") in out.emptied
    # the partition that was not touched keeps its files
    assert {p: m for p, m in files_under(path).items() if "month=2" in p} == before


def test_null_and_odd_partition_values_round_trip(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    data = [("a", 1, None, 1), ("b", 2, "007", 1), ("c", 3, " Résidentiel ", 2), ("d", 4, "a/b=c", 3)]
    create_table(spark.createDataFrame(data, T.ddl), T, path)
    assert rows(read_table(spark, T, path)) == sorted(data, key=_order)
    source = spark.createDataFrame([("a", 5, "007", 1)], T.ddl)
    upsert_table(spark, T, path, source, f"{tmp_folder}/stage")
    assert rows(read_table(spark, T, path)) == [
        ("a", 5, "007", 1), ("b", 2, "007", 1), ("c", 3, " Résidentiel ", 2), ("d", 4, "a/b=c", 3)
    ]


def test_failed_publish_resumes_from_staging(spark, tmp_folder):
    path, stage = f"{tmp_folder}/t", f"{tmp_folder}/stage"
    create_table(spark.createDataFrame([("a", 1, "north", 1)], T.ddl), T, path)
    source = spark.createDataFrame([("a", 2, "south", 1), ("b", 3, "north", 1)], T.ddl)
    upsert_table(spark, T, path, source, stage, publish_step=False)
    assert rows(read_table(spark, T, path)) == [("a", 1, "north", 1)]
    resume_publish(spark, T, stage, path)
    assert rows(read_table(spark, T, path)) == [("a", 2, "south", 1), ("b", 3, "north", 1)]


def test_upsert_creates_a_missing_table(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    out = upsert_table(spark, T, path, spark.createDataFrame([("a", 1, "x", 1)], T.ddl), f"{tmp_folder}/s")
    assert out.created and rows(read_table(spark, T, path)) == [("a", 1, "x", 1)]


def test_partition_scoped_equals_whole_table_upsert(spark, tmp_folder):
    from lakelayer.operators.merge import upsert_frames

    base = [(f"k{i}", i, ["n", "s", None][i % 3], i % 4 + 1) for i in range(40)]
    src = [(f"k{i}", 100 + i, ["s", "e"][i % 2], i % 4 + 1) for i in range(0, 60, 7)] + [(None, 0, "n", 1)]
    path = f"{tmp_folder}/t"
    create_table(spark.createDataFrame(base, T.ddl), T, path)
    expected = rows(upsert_frames(spark.createDataFrame(base, T.ddl), spark.createDataFrame(src, T.ddl), ["k"]))
    upsert_table(spark, T, path, spark.createDataFrame(src, T.ddl), f"{tmp_folder}/s")
    assert rows(read_table(spark, T, path)) == expected


def test_dynamic_overwrite_replaces_only_batch_partitions(spark, tmp_folder):
    spec = TableSpec("b", "v bigint, received date", partition_by=("received",))
    d1, d2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    path = f"{tmp_folder}/b"
    create_table(spark.createDataFrame([(1, d1), (2, d2)], spec.ddl), spec, path)
    overwrite_partitions(spark.createDataFrame([(3, d2)], spec.ddl), spec, path)
    assert rows(read_table(spark, spec, path)) == [(1, d1), (3, d2)]
    overwrite_partitions(spark.createDataFrame([], spec.ddl), spec, path)
    assert rows(read_table(spark, spec, path)) == [(1, d1), (3, d2)]


def test_full_overwrite_of_the_table_being_read(spark, tmp_folder):
    spec = TableSpec("b", "v bigint, received date", partition_by=("received",))
    d1 = dt.date(2025, 1, 1)
    path = f"{tmp_folder}/b"
    create_table(spark.createDataFrame([(1, d1), (2, d1)], spec.ddl), spec, path)
    current = read_table(spark, spec, path)
    overwrite_table(current.where("v = 2"), spec, path, f"{tmp_folder}/s1")
    assert rows(read_table(spark, spec, path)) == [(2, d1)]
    overwrite_table(spark.createDataFrame([], spec.ddl), spec, path, f"{tmp_folder}/s2")
    empty = read_table(spark, spec, path)
    assert empty.count() == 0 and empty.schema == spec.schema


def test_partition_reads_tolerate_missing_days(spark, tmp_folder):
    spec = TableSpec("b", "v bigint, received date", partition_by=("received",))
    d1 = dt.date(2025, 1, 1)
    path = f"{tmp_folder}/landing"
    spark.createDataFrame([(1, d1)], spec.ddl).write.partitionBy("received").json(path)
    got = scan_partitions(spark, path, "received", [d1, dt.date(2030, 1, 1)], "json", spec.ddl)
    assert rows(got) == [(1, d1)]
    with pytest.raises(MissingPartitionError):
        scan_partitions(spark, path, "received", [dt.date(2030, 1, 1)], "json", spec.ddl, strict=True)
    assert scan_partitions(spark, path, "received", [dt.date(2030, 1, 1)], "json", spec.ddl).count() == 0


def test_partition_filter_prunes_folders(spark, tmp_folder):
    path = f"{tmp_folder}/g"
    create_table(spark.createDataFrame([("a", 1, "x", 1), ("b", 2, "y", 2)], T.ddl), T, path)
    df = read_table_partitions(spark, T, path, "month", [2])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "month" in plan
    assert rows(df) == [("b", 2, "y", 2)]


def test_gold_spec_keys():
    assert GOLD.partition_by == ("month", "area") and GOLD.keys == ("device", "detailed_timestamp")


def test_listed_partitions_read_back_odd_values(spark, tmp_folder):
    from lakelayer.sources.paths import listed_partitions

    path = f"{tmp_folder}/t"
    data = [("a", 1, None, 1), ("b", 2, "007", 1), ("c", 3, " Résidentiel ", 2), ("d", 4, "a/b=c%d", 3), ("e", 5, "x:y", 3)]
    create_table(spark.createDataFrame(data, T.ddl), T, path)
    got = set(listed_partitions(spark, T, path))
    assert got == {(1, None), (1, "007"), (2, " Résidentiel "), (3, "a/b=c%d"), (3, "x:y")}


def test_upsert_metrics_count_only_touched_partitions(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    create_table(spark.createDataFrame([("a", 1, "n", 1), ("b", 2, "s", 2), (None, 3, "s", 2)], T.ddl), T, path)
    source = spark.createDataFrame([("a", 5, "n", 1), ("z", 6, "n", 1), (None, 7, "n", 1)], T.ddl)
    out = upsert_table(spark, T, path, source, f"{tmp_folder}/s", with_metrics=True)
    assert out.metrics == {"source_rows": 3, "inserted_rows": 2, "updated_rows": 1, "output_rows": 5}
    assert read_table(spark, T, path).count() == 5


def test_rows_stored_without_their_derived_partition_are_still_matched(spark, tmp_folder):
    # month follows from the key, but one stored row lacks it (NULL partition)
    path = f"{tmp_folder}/t"
    create_table(spark.createDataFrame([("a", 1, "n", None), ("b", 2, "n", 1)], T.ddl), T, path)
    source = spark.createDataFrame([("a", 9, "n", 1)], T.ddl)
    out = upsert_table(spark, T, path, source, f"{tmp_folder}/s")
    assert rows(read_table(spark, T, path)) == [("a", 9, "n", 1), ("b", 2, "n", 1)]
    assert (None, "n") in out.emptied


def test_staging_is_kept_only_until_published(spark, tmp_folder):
    path = f"{tmp_folder}/t"
    create_table(spark.createDataFrame([("a", 1, "n", 1)], T.ddl), T, path)
    source = spark.createDataFrame([("a", 2, "n", 1)], T.ddl)
    upsert_table(spark, T, path, source, f"{tmp_folder}/stopped", publish_step=False)
    assert os.path.isdir(f"{tmp_folder}/stopped")
    upsert_table(spark, T, path, source, f"{tmp_folder}/done")
    assert not os.path.exists(f"{tmp_folder}/done")
