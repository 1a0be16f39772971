"""Job specs: up-front validation, SQL transforms with named inputs, custom steps."""

import datetime as dt
import json

import pytest

from lakelayer.plans.jobs import JobRunner, SpecError, parse_spec
from lakelayer.schemas import TableSpec
from lakelayer.sources.tables import read_table


def base_spec(src: str, out: str) -> dict:
    return {
        "env": "test",
        "extract": {"format": "parquet", "load": src, "schema": "k string, v bigint"},
        "load": {"format": "table", "mode": "overwrite", "load_path": out + "/{ENV}/t", "schema": "k string, v bigint"},
    }


def test_the_four_spec_errors_are_raised_before_reading(tmp_folder):
    good = base_spec("/nonexistent", tmp_folder)
    with pytest.raises(SpecError, match="source_partition"):
        parse_spec(good, dates=[dt.date(2025, 1, 1)])
    with pytest.raises(SpecError, match="sql"):
        parse_spec(dict(good, transform={}))
    with pytest.raises(SpecError, match="table mode"):
        parse_spec(dict(good, load=dict(good["load"], mode="replace")))
    with pytest.raises(SpecError, match="sink format"):
        parse_spec(dict(good, load=dict(good["load"], format="xlsx")))
    with pytest.raises(SpecError, match="merge_conditions"):
        parse_spec(dict(good, load=dict(good["load"], mode="merge")))


def test_spec_from_json_file(tmp_folder):
    path = f"{tmp_folder}/job.json"
    with open(path, "w") as fh:
        json.dump(base_spec("/x", tmp_folder), fh)
    assert parse_spec(path).env == "test"


def test_sql_jobs_see_only_their_own_inputs(spark, tmp_folder):
    a, b = f"{tmp_folder}/a", f"{tmp_folder}/b"
    spark.createDataFrame([("x", 1)], "k string, v bigint").write.parquet(a)
    spark.createDataFrame([("y", 2), ("z", 3)], "k string, v bigint").write.parquet(b)
    sql = f"{tmp_folder}/q.sql"
    with open(sql, "w") as fh:
        fh.write("SELECT k, v * 10 AS v FROM {batch} WHERE k NOT IN (SELECT k FROM {skip})")
    specs = []
    for src, other, out in ((a, b, "oa"), (b, a, "ob")):
        s = base_spec(src, f"{tmp_folder}/{out}")
        s["transform"] = {"sql": sql, "inputs": {"skip": {"format": "parquet", "load": other, "schema": "k string, v bigint"}}}
        specs.append(s)
    paths = [JobRunner(s).run(spark) for s in specs]
    got = [sorted(tuple(r) for r in read_table(spark, TableSpec("t", "k string, v bigint"), p).collect()) for p in paths]
    assert got == [[("x", 10)], [("y", 20), ("z", 30)]]
    assert not [t for t in spark.catalog.listTables() if t.isTemporary]


def test_custom_transform_and_merge(spark, tmp_folder):
    src = f"{tmp_folder}/src"
    spark.createDataFrame([("x", 1), ("y", 2)], "k string, v bigint").write.parquet(src)

    class Doubler(JobRunner):
        def transform(self, spark, batch):
            return batch.selectExpr("k", "v * 2 AS v")

    spec = base_spec(src, tmp_folder)
    spec["load"] = dict(spec["load"], mode="merge", merge_conditions={"k": "k"})
    path = Doubler(spec).run(spark)
    Doubler(spec).run(spark)
    got = sorted(tuple(r) for r in read_table(spark, TableSpec("t", "k string, v bigint"), path).collect())
    assert got == [("x", 2), ("y", 4)]


def test_csv_report_with_run_date_replaces_its_folder(spark, tmp_folder):
    import os

    from lakelayer.sinks.reports import write_csv_report

    df = spark.createDataFrame([(1, "a"), (2, None)], "m int, area string")
    for _ in range(2):
        folder = write_csv_report(df, f"{tmp_folder}/report", dt.date(2026, 3, 10))
    assert folder.endswith("2026-03-10")
    assert len([f for f in os.listdir(folder) if f.endswith(".csv")]) == 1
    back = spark.read.schema("m int, area string").option("header", "true").csv(folder)
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a"), (2, None)]


def test_dated_table_extract_reads_only_those_partitions(spark, tmp_folder):
    src = f"{tmp_folder}/src"
    spark.createDataFrame(
        [("x", 1, dt.date(2025, 1, 1)), ("y", 2, dt.date(2025, 1, 2))], "k string, v bigint, day date"
    ).write.partitionBy("day").parquet(src)
    spec = {
        "env": "test",
        "extract": {"format": "table", "load": src, "schema": "k string, v bigint, day date",
                    "partitions": ["day"], "source_partition": "day"},
        "load": {"format": "table", "mode": "overwrite", "load_path": f"{tmp_folder}/out",
                 "schema": "k string, v bigint, day date"},
    }
    runner = JobRunner(spec, [dt.date(2025, 1, 2), dt.date(2030, 1, 1)])
    assert [tuple(r) for r in runner.extract(spark).collect()] == [("y", 2, dt.date(2025, 1, 2))]
