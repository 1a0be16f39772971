"""Physical plans: no Python in the hot path, one shuffle for dedup, pruned scans."""

from __future__ import annotations

from lakelayer.plans import layer_jobs, layer_reports


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_stays_in_the_jvm_and_prunes_columns(spark, data_dir):
    plan = plan_of(layer_jobs.monthly_area_means_query(spark, f"{data_dir}/sf0.001"))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "WindowGroupLimit" in plan
    # the device rows are read for the four master columns and the landed day only
    assert "ReadSchema: struct<code:string,type:string,area:string,customer:string,landed:date>" in plan


def test_range_lookup_pushes_filters_to_the_scan(spark, data_dir):
    df = layer_reports.device_range_lookup(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert "PushedFilters" in plan and "EqualTo(device,Hq7ZmX2vLk)" in plan


def test_dedup_shuffles_the_readings_once(spark, data_dir):
    from lakelayer.operators.dedup import silver_keep
    from lakelayer.operators.readings import type_readings
    from lakelayer.sources.lake import Lake

    readings = spark.read.parquet(Lake(spark, f"{data_dir}/sf0.001").path("readings"))
    plan = plan_of(silver_keep(type_readings(readings)))
    assert plan.count("Exchange hashpartitioning(device") == 1
    # the group limit runs before the exchange too, so repeated copies are cut map-side
    assert plan.count("WindowGroupLimit") == 2


def test_small_device_master_is_broadcast(spark, data_dir):
    df = layer_jobs.monthly_area_means_query(spark, f"{data_dir}/sf0.001")
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final
