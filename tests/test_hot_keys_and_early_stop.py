"""Numbering of keys of any size, scans that stop early, and the end of a landing line (made-up rows)."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from lakelayer.functions.json_lines import decode_lines
from lakelayer.operators import dedup
from lakelayer.operators.aggregates import exists_any
from lakelayer.operators.readings import type_readings
from lakelayer.schemas import LANDING_READINGS_DDL
from tests.test_streaming import made_up_landing


def test_numbers_equal_those_of_one_window(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_STRETCH", 3)
    made = made_up_landing(n=300, seed=2)
    typed = type_readings(spark.createDataFrame(made + made[:40] * 7, LANDING_READINGS_DDL))
    plain, split = (sorted(map(str, f(typed).collect())) for f in (dedup.rank_rows, dedup.number_rows))
    assert plain == split


def test_no_task_sorts_all_rows_of_a_key(spark):
    """The only window over a whole key runs over sums per value, not over rows."""
    typed = type_readings(spark.createDataFrame(made_up_landing(n=20), LANDING_READINGS_DDL))
    plan = dedup.number_rows(typed)._jdf.queryExecution().optimizedPlan().toString()
    over_key, within = (line for line in plan.splitlines() if "Window [" in line)
    if "CO2_level" in over_key:
        over_key, within = within, over_key
    assert "_size" in over_key and "received" in within.split("], [")[1]


def test_rows_of_usual_and_of_crowded_keys_are_numbered_alike(spark, monkeypatch):
    monkeypatch.setattr(dedup, "_ROWS_TO_SORT", 5)
    made = made_up_landing(n=300, seed=4)
    typed = type_readings(spark.createDataFrame(made + made[:40] * 7, LANDING_READINGS_DDL))
    plain, dealt = (sorted(map(str, f(typed).collect())) for f in (dedup.rank_rows, dedup.rank_all_rows))
    assert plain == dealt


def test_rows_of_usual_keys_are_shuffled_once_for_their_numbers(spark):
    typed = type_readings(spark.createDataFrame(made_up_landing(n=50), LANDING_READINGS_DDL))
    ranked = dedup.rank_all_rows(typed)
    ranked.collect()
    plan = ranked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning(device") == 1


def test_scan_ends_with_the_first_match(spark, tmp_folder):
    spark.range(0, 40_000, 1, 40).write.parquet(f"{tmp_folder}/t")
    table = spark.read.option("maxPartitionBytes", "1").parquet(f"{tmp_folder}/t")
    context = spark.sparkContext

    def tasks(condition):
        group = uuid.uuid4().hex
        context.setJobGroup(group, "early stop")
        found = exists_any(table, condition).first()[0]
        tracker = context.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
        context.setLocalProperty("spark.jobGroup.id", None)
        return found, sum(tracker.getStageInfo(s).numCompletedTasks for s in stages if tracker.getStageInfo(s))

    everywhere, one = tasks(F.col("id") >= 0)
    nowhere, every = tasks(F.col("id") < 0)
    assert (everywhere, nowhere) == (True, False)
    assert one < every


def test_a_line_cannot_imitate_the_end_mark(spark):
    lines = ['{"device":"a"},"end of landing line"] junk', '{"device":"b","note":"end of landing line"}']
    landed = spark.createDataFrame([(1, "f", n, line) for n, line in enumerate(lines)], "received int, file_name string, line_no int, line string")
    assert [r.device for r in decode_lines(landed).collect()] == ["b"]
