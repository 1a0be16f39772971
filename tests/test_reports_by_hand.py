"""Reports over stored layers against results worked out by hand."""

import datetime as dt

import pytest

from lakelayer.plans import layer_reports
from lakelayer.schemas import DEVICE_FEED_DDL, GOLD_DDL, SILVER_DDL


def at(month: int, day: int, hour: int = 1) -> dt.datetime:
    return dt.datetime(2025, month, day, hour)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory) -> str:
    root = str(tmp_path_factory.mktemp("lake"))
    silver = [("a", 500, 40, at(1, 1)), ("a", 700, 50, at(1, 1, 2)), ("a", 600, None, at(1, 7)), ("a", 600, 80, at(1, 8)), ("b", 900, None, at(1, 8)), (None, 1, 10, at(1, 8))]
    gold = [("a", 500, 40, at(1, 1), "north"), ("b", 700, 60, at(1, 1), "north"), ("A", 700, 20, at(1, 1), "north"),
            ("c", None, 50, at(2, 1), "north"), ("c", 10, 70, at(4, 1), "north"), ("d", 5, 30, at(2, 1), None)]
    feed = [(code, "optical", "north", "x", dt.date(2025, 1, 1)) for code in ("a", "b", "never")]
    spark.createDataFrame([(d, c, h, 20, t.date(), t, t.date()) for d, c, h, t in silver], SILVER_DDL).write.parquet(f"{root}/silver_prior.parquet")
    spark.createDataFrame([(d, h, c, 20, t.date(), t.month, t, "optical", area, "x", t.date()) for d, c, h, t, area in gold], GOLD_DDL).write.parquet(f"{root}/gold_prior.parquet")
    spark.createDataFrame(feed, DEVICE_FEED_DDL).write.parquet(f"{root}/device_feed.parquet")
    return root


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_rolling_humidity_covers_seven_days(spark, lake):
    day = lambda n: dt.date(2025, 1, n)
    assert rows(layer_reports.rolling_7day_device_humidity(spark, lake)) == {
        ("a", day(1), 2, 45.0), ("a", day(7), 3, 45.0), ("a", day(8), 2, 80.0), ("b", day(8), 1, None),
    }


def test_trend_compares_neighbouring_months_only(spark, lake):
    assert rows(layer_reports.area_month_trend(spark, lake)) == {
        ("north", 2025, 1, 40.0, None, None), ("north", 2025, 2, 50.0, 40.0, 10.0), ("north", 2025, 4, 70.0, None, None),
        (None, 2025, 2, 30.0, None, None),
    }


def test_highest_co2_names_the_smallest_device_that_reached_it(spark, lake):
    assert rows(layer_reports.daily_area_max_co2(spark, lake)) == {
        (dt.date(2025, 1, 1), "north", 700, "A"), (dt.date(2025, 2, 1), "north", None, None),
        (dt.date(2025, 4, 1), "north", 10, "c"), (dt.date(2025, 2, 1), None, 5, "d"),
    }


def test_silent_devices_include_those_that_never_reported(spark, lake):
    found = layer_reports.silent_devices(spark, lake, as_of=dt.datetime(2025, 1, 15, 1), quiet_days=7)
    assert rows(found) == {("never", "north", "x", None)}
    later = layer_reports.silent_devices(spark, lake, as_of=dt.datetime(2025, 1, 15, 2), quiet_days=7)
    assert {r[0] for r in rows(later)} == {"a", "b", "never"}


def test_reconciliation_lists_keys_of_one_side(spark, lake):
    found = rows(layer_reports.silver_gold_reconciliation(spark, lake).select("side", "device", "detailed_timestamp", "n_rows"))
    assert found == {
        *(("silver_only", d, t, 1) for d, t in [("a", at(1, 1, 2)), ("a", at(1, 7)), ("a", at(1, 8)), ("b", at(1, 8)), (None, at(1, 8))]),
        *(("gold_only", d, t, 1) for d, t in [("b", at(1, 1)), ("A", at(1, 1)), ("c", at(2, 1)), ("c", at(4, 1)), ("d", at(2, 1))]),
    }
