import datetime as dt

import pytest

from lakelayer.functions.timeparse import event_instant, has_utc_offset, local_date_of, utc_date

CASES = [
    ("2025-04-01T23:54:05.396Z", dt.datetime(2025, 4, 1, 23, 54, 5, 396000)),
    ("2025-04-01T23:54:05Z", dt.datetime(2025, 4, 1, 23, 54, 5)),
    ("2025-04-01T23:54:05.123456Z", dt.datetime(2025, 4, 1, 23, 54, 5, 123456)),
    ("2025-04-01T23:54:05.1Z", dt.datetime(2025, 4, 1, 23, 54, 5, 100000)),
    ("2025-04-01T23:54:05.12+01:00", dt.datetime(2025, 4, 1, 22, 54, 5, 120000)),
    ("2025-04-01 23:54:05", dt.datetime(2025, 4, 1, 23, 54, 5)),
    ("2025-13-01T00:00:00Z", None),
    ("2025-04-01T23:54:05+25:00", None),
    ("2025-04-01 23:54:05.396", dt.datetime(2025, 4, 1, 23, 54, 5, 396000)),
    ("2024-01-02T01:00:00.000+02:00", dt.datetime(2024, 1, 1, 23, 0)),
    ("2025-04-01T20:00:00-05:00", dt.datetime(2025, 4, 2, 1, 0)),
    ("2025-04-01T05:00:00+05:30", dt.datetime(2025, 3, 31, 23, 30)),
    ("2025-04-01T23:54:05.1234567Z", None),
    ("2025-02-30T01:00:00Z", None),
    ("2025-04-01T24:00:00Z", None),
    (" 2025-04-01T23:54:05Z", None),
    ("2025/06/01 10:00", None),
    ("1717171717", None),
    ("junk", None),
    ("NaN", None),
    ("", None),
    (" ", None),
    ("\u00a0", None),
    (" ", None),
    (None, None),
]


def test_event_instant_accepts_only_the_documented_shape(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r["i"] for r in df.select(event_instant("t").alias("i")).collect()]
    want = [w for _, w in CASES]
    assert got == want


def test_utc_date_ignores_the_session_zone(spark):
    df = spark.createDataFrame([("2024-01-02T01:00:00.000+02:00",)], "t string")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date(event_instant("t")).alias("d"), local_date_of("t").alias("l")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row["d"] == dt.date(2024, 1, 1)
    assert row["l"] == dt.date(2024, 1, 2)


@pytest.mark.parametrize(
    "text,expected",
    [("2025-04-01T05:00:00+05:30", True), ("2025-04-01T05:00:00Z", False), ("2025-04-01 05:00:00", False)],
)
def test_offset_detection(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(has_utc_offset("t").alias("o")).first()
    assert row["o"] is expected
