"""The layered pipeline end to end on made-up landing files."""

from __future__ import annotations

import datetime as dt

from lakelayer.operators.devices import device_master
from lakelayer.plans.pipeline import LayerPaths, incremental_refresh, load_bronze, upsert_device_master, upsert_gold
from lakelayer.schemas import BRONZE, DEVICE_FEED_DDL, GOLD, LANDING_READINGS_DDL, SILVER
from lakelayer.sinks.tables import create_table
from lakelayer.sources.tables import read_table

D1, D2 = dt.date(2025, 3, 1), dt.date(2025, 3, 2)


def land(spark, paths, rows):
    spark.createDataFrame(rows, LANDING_READINGS_DDL).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("received").json(paths.landing_readings)


def test_late_arrival_reaches_gold_and_reloads_never_delete(spark, tmp_folder):
    paths = LayerPaths(f"{tmp_folder}/env")
    # invented readings and devices
    feed = spark.createDataFrame([("dev1", "optical", "residential", "Acme", D1)], DEVICE_FEED_DDL)
    upsert_device_master(spark, feed, paths)
    land(
        spark,
        paths,
        [
            ("dev1", "2025-03-01T10:00:00.000Z", 900, 40, 20, D1),
            ("dev1", "2025-03-01T23:30:00.000Z", 950, 41, 21, D2),  # event day 1, arrives day 2
            ("dev2", "2025-03-02T08:00:00.000Z", 990, 42, 22, D2),  # unknown device
        ],
    )
    out = incremental_refresh(spark, paths, [D2])
    assert out["event_dates"] == [D1, D2]
    gold = {(r["device"], r["detailed_timestamp"].hour): r for r in read_table(spark, GOLD, paths.gold).collect()}
    assert set(gold) == {("dev1", 23), ("dev2", 8)}
    assert gold[("dev1", 23)]["area"] == "residential" and gold[("dev2", 8)]["area"] is None
    assert gold[("dev1", 23)]["month"] == 3

    # day 2 is delivered again without the unknown device's reading
    land(spark, paths, [("dev1", "2025-03-01T23:30:00.000Z", 950, 41, 21, D2)])
    load_bronze(spark, paths, [D2])
    incremental_refresh(spark, paths, [D2])
    bronze_devices = {r["device"] for r in read_table(spark, BRONZE, paths.bronze).collect()}
    silver_devices = {r["device"] for r in read_table(spark, SILVER, paths.silver).collect()}
    assert bronze_devices == {"dev1"}
    assert silver_devices == {"dev1", "dev2"}


def test_missing_arrival_day_loads_nothing(spark, tmp_folder):
    paths = LayerPaths(f"{tmp_folder}/env")
    land(spark, paths, [("dev1", "2025-03-01T10:00:00.000Z", 900, 40, 20, D1)])
    typed = load_bronze(spark, paths, [dt.date(2030, 1, 1)])
    assert typed.count() == 0


def test_gold_takes_every_silver_row_of_a_repeated_key(spark, tmp_folder):
    paths = LayerPaths(f"{tmp_folder}/env")
    # invented readings: one key is stored twice
    at = dt.datetime(2025, 3, 1, 10)
    silver = [("dev1", 900, 40, 20, D1, at, D1), ("dev1", 910, 41, 21, D1, at, D1), ("dev2", 920, 42, 22, D1, at, D1)]
    create_table(spark.createDataFrame(silver, SILVER.schema), SILVER, paths.silver)
    for area in ("residential", "office"):
        feed = spark.createDataFrame([("dev1", "optical", area, "Acme", D1)], DEVICE_FEED_DDL)
        upsert_gold(spark, paths, None, master=device_master(feed))
        gold = read_table(spark, GOLD, paths.gold).select("device", "humidity", "area").collect()
        assert sorted(map(tuple, gold)) == [("dev1", 40, area), ("dev1", 41, area), ("dev2", 42, None)]
