"""Device master folding over landed days (hand-built device rows)."""

import datetime as dt

from lakelayer.operators.devices import attribute_history, device_master, feed_conflicts
from lakelayer.schemas import DEVICE_FEED_DDL

D1, D2, D3 = dt.date(2024, 10, 26), dt.date(2024, 10, 27), dt.date(2024, 10, 28)


def feed(spark, rows):
    return spark.createDataFrame(rows, DEVICE_FEED_DDL)


def test_later_day_replaces_everything_including_nulls(spark):
    f = feed(spark, [("a", "capacitive", "residential", "X", D1), ("a", None, "commercial", "X", D2)])
    assert [tuple(r) for r in device_master(f).collect()] == [("a", None, "commercial", "X")]


def test_conflicting_day_is_rejected_and_earlier_state_kept(spark):
    f = feed(
        spark,
        [
            ("a", "t", "residential", "X", D1),
            ("a", "t", "commercial", "X", D2),
            ("a", "t", "industrial", "X", D2),
            ("b", "t", "x", "Y", D1),
            ("b", "t", "x", "Y", D1),
            (None, "t", "x", "Y", D3),
        ],
    )
    assert sorted(tuple(r) for r in device_master(f).collect()) == [("a", "t", "residential", "X"), ("b", "t", "x", "Y")]
    assert [tuple(r) for r in feed_conflicts(f).collect()] == [("a", D2, 2)]


def test_code_with_only_conflicting_days_is_absent(spark):
    f = feed(spark, [("a", "t", "r", "X", D1), ("a", "t", "c", "X", D1)])
    assert device_master(f).count() == 0


def test_text_is_kept_as_landed(spark):
    f = feed(spark, [("a", "t", " Residential", "X  ", D1)])
    assert device_master(f).first()["area"] == " Residential"


def test_attribute_history_counts_null_equal_versions(spark):
    f = feed(spark, [("a", None, "r", "X", D1), ("a", None, "r", "X", D2), ("a", "t", "r", "X", D3)])
    r = attribute_history(f).first()
    assert (r["n_days"], r["n_versions"], r["first_landed"], r["last_landed"]) == (3, 2, D1, D3)
