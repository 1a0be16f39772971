"""Interrupted publishes, ambiguous batches, strict lines and CSV text (all rows made up for the test)."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakelayer.functions.json_lines import decode_lines, quarantine_lines
from lakelayer.functions.timeparse import utc_date
from lakelayer.plans import pipeline
from lakelayer.plans.jobs import JobRunner
from lakelayer.plans.models import co2_forecast
from lakelayer.schemas import DEVICE_MASTER, GOLD, LANDING_READINGS_DDL, SILVER, TableSpec
from lakelayer.sinks.tables import create_table, resume_publish, stage, upsert_table
from lakelayer.sources.csv_landing import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS
from lakelayer.sources.tables import read_table

SPEC = TableSpec("rows", "k int, v string, day int", partition_by=("day",), keys=("k",))


def rows(spark, *values):
    return spark.createDataFrame(values, SPEC.schema)


def contents(spark, path):
    return sorted(tuple(r) for r in read_table(spark, SPEC, path).collect())


def test_plain_rerun_finishes_a_publish_that_was_cut_off(spark, tmp_folder):
    path = f"{tmp_folder}/table"
    create_table(rows(spark, (1, "a", 1), (2, "b", 1), (3, "c", 2)), SPEC, path)
    upsert_table(spark, SPEC, path, rows(spark, (1, "new", 1)), f"{tmp_folder}/first", publish_step=False)
    shutil.rmtree(f"{path}/day=1")  # deleted and not yet replaced, as a stopped overwrite leaves it
    for attempt in ("second", "third"):
        upsert_table(spark, SPEC, path, rows(spark, (1, "new", 1)), f"{tmp_folder}/{attempt}")
        assert contents(spark, path) == [(1, "new", 1), (2, "b", 1), (3, "c", 2)]


def test_batch_with_two_rows_for_one_stored_row_is_rejected(spark, tmp_folder):
    path = f"{tmp_folder}/table"
    create_table(rows(spark, (1, "a", 1)), SPEC, path)
    with pytest.raises(ValueError, match="several rows"):
        upsert_table(spark, SPEC, path, rows(spark, (1, "x", 1), (1, "y", 1)), f"{tmp_folder}/run")
    assert contents(spark, path) == [(1, "a", 1)]


def test_a_staged_batch_is_not_staged_again(spark, tmp_folder):
    path = f"{tmp_folder}/table"
    create_table(rows(spark, (1, "a", 1), (2, "b", 1)), SPEC, path)
    batch = stage(rows(spark, (1, "new", 2)), SPEC, f"{tmp_folder}/batch")
    stopped = upsert_table(spark, SPEC, path, batch, f"{tmp_folder}/run", publish_step=False, source_staged=True)
    assert Path(stopped.staging, "data").exists() and not Path(stopped.staging, "batch").exists()
    resume_publish(spark, SPEC, stopped.staging, path)
    assert contents(spark, path) == [(1, "new", 2), (2, "b", 1)]


def test_an_upsert_stages_each_row_once(spark, tmp_folder):
    path = f"{tmp_folder}/table"
    create_table(rows(spark, (1, "a", 1), (2, "b", 1)), SPEC, path)
    stopped = upsert_table(spark, SPEC, path, rows(spark, (1, "new", 1)), f"{tmp_folder}/run", publish_step=False)
    # Both the batch and the stored row that stays are there, each in one place.
    staged = [spark.read.parquet(f"{stopped.staging}/{part}").count() for part in ("batch", "data")]
    assert staged == [1, 1]
    resume_publish(spark, SPEC, stopped.staging, path)
    assert contents(spark, path) == [(1, "new", 1), (2, "b", 1)]


def test_a_line_is_exactly_one_object(spark):
    bad = ['{"device":"a"} junk', '{"device":"a"}{"device":"b"}', '{"device":"a"}}', '{"device":"a"},', '{"device":"a"},{"device":"b"}', "[1] x"]
    lines = spark.createDataFrame([(1, "f", n, line) for n, line in enumerate([*bad, "[1]", '{"device":"a"} '])], "received int, file_name string, line_no int, line string")
    reasons = {r.line_no: r.reason for r in quarantine_lines(lines).collect()}
    assert reasons == {**dict.fromkeys(range(6), "malformed"), 6: "not_object"}
    assert [(r.line_no, r.device) for r in decode_lines(lines).collect()] == [(7, "a")]


def test_csv_keeps_null_and_empty_text_apart(spark, tmp_folder):
    texts = [None, "", " ", 'a "b", c', "two\nlines"]
    data = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    data.write.options(**CSV_WRITE_OPTIONS).csv(f"{tmp_folder}/csv")
    back = spark.read.schema("n int, t string").options(**CSV_READ_OPTIONS).csv(f"{tmp_folder}/csv")
    assert [r.t for r in back.orderBy("n").collect()] == texts


def test_dates_hold_to_the_last_microsecond(spark):
    days = ("1969-12-31", "2024-02-29", "2300-12-31", "9999-12-31")
    data = spark.createDataFrame([(d,) for d in days], "d string")
    found = data.select("d", utc_date(F.to_timestamp(F.concat("d", F.lit("T23:59:59.999999Z")))).alias("u")).collect()
    assert all(r.u == dt.date.fromisoformat(r.d) for r in found)


def test_forecast_uses_the_whole_history(spark):
    start = dt.date(2025, 1, 1)
    made = lambda first: spark.createDataFrame(
        [("home", start + dt.timedelta(days=k), first if k == 0 else 500 + k) for k in range(120)], "area string, timestamp date, CO2_level long"
    )
    forecasts = [[r.forecast_CO2_level for r in co2_forecast(made(v)).orderBy("forecast_date").collect()] for v in (500, 5000)]
    assert len(forecasts[0]) == 7
    assert forecasts[0] != forecasts[1]


def test_replay_stopped_between_silver_and_gold_doubles_nothing(spark, tmp_folder, monkeypatch):
    paths = pipeline.LayerPaths(tmp_folder)
    days = [dt.date(2025, 1, d) for d in (1, 2)]
    made = [(device, f"{d} 10:00:00", 900, 40, 20, d) for d in days for device in ("a", None)]
    spark.createDataFrame(made, LANDING_READINGS_DDL).write.partitionBy("received").json(paths.landing_readings)
    master = spark.createDataFrame([("a", "t", "north", "X")], DEVICE_MASTER.schema)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped:
        stopped.setattr(pipeline, "upsert_gold", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            pipeline.replay_arrival_days(spark, paths, days, master)
    assert pipeline.replay_arrival_days(spark, paths, days, master) == days
    for spec, path in ((SILVER, paths.silver), (GOLD, paths.gold)):
        found = sorted((r.received, r.device or "") for r in read_table(spark, spec, path).collect())
        assert found == [(d, device) for d in days for device in ("", "a")]


def test_merge_job_renames_keys_and_reads_only_the_partitions_of_its_batch(spark, tmp_folder):
    target, source = f"{tmp_folder}/target", f"{tmp_folder}/source"
    create_table(rows(spark, (1, "a", 1), (2, "b", 2)), SPEC, target)
    spark.createDataFrame([(1, "new", 1)], "id int, v string, day int").write.parquet(source)
    # Unreadable on purpose: the job fails if it opens this partition.
    (broken,) = Path(target, "day=2").glob("*.parquet")
    whole = broken.read_bytes()
    broken.write_bytes(b"broken")
    Path(target, "day=2", f".{broken.name}.crc").unlink()
    load = {"format": "table", "mode": "merge", "load_path": target, "merge_conditions": {"k": "id"}, "partitions": ["day"]}
    load |= {"derived_partitions": ["day"], "options": {"compression": "gzip"}}
    JobRunner({"env": "test", "extract": {"format": "parquet", "load": source}, "load": load}).run(spark)
    broken.write_bytes(whole)
    assert contents(spark, target) == [(1, "new", 1), (2, "b", 2)]
    assert [f.name.endswith(".gz.parquet") for f in Path(target, "day=1").glob("*.parquet")] == [True]
