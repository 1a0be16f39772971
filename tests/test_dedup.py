"""The silver keep rule: rank first, then test lateness (hand-built readings)."""

import datetime as dt

from lakelayer.operators.dedup import keep_first, late_rows, not_on_time, on_time, rank_first_losses, silver_keep, silver_rejects
from lakelayer.schemas import BRONZE_DDL

D = dt.date(2025, 4, 1)
T = dt.datetime(2025, 4, 1, 10, 0)


def row(device="d1", hum=50, received=D, co2=900, temp=20, ts=T, date=D):
    return (co2, device, hum, temp, date, ts, received)


def kept(spark, rows):
    df = spark.createDataFrame(rows, BRONZE_DDL)
    return sorted(silver_keep(df).collect(), key=lambda r: (r["device"] or "", r["humidity"] or -1))


def test_lowest_humidity_wins(spark):
    got = kept(spark, [row(hum=40), row(hum=30)])
    assert [r["humidity"] for r in got] == [30]


def test_late_chosen_copy_removes_the_key(spark):
    got = kept(spark, [row(hum=40), row(hum=30, received=D + dt.timedelta(days=2))])
    assert got == []


def test_null_humidity_ranks_first(spark):
    got = kept(spark, [row(hum=None), row(hum=30)])
    assert [r["humidity"] for r in got] == [None]


def test_identical_copies_prefer_the_earlier_arrival(spark):
    got = kept(spark, [row(received=D + dt.timedelta(days=3)), row(received=D)])
    assert [r["received"] for r in got] == [D]


def test_each_row_is_either_on_time_or_not(spark):
    rows = [row(device=f"d{k}", received=D + dt.timedelta(days=k)) for k in (-1, 1, 2)] + [row(device="dn", ts=None, date=None)]
    df = spark.createDataFrame(rows, BRONZE_DDL)
    assert sorted(r["device"] for r in not_on_time(df).collect()) == ["d2", "dn"]
    assert sorted(r["device"] for r in on_time(df).collect()) == ["d-1", "d1"]


def test_delays(spark):
    rows = [
        row(device=f"d{k}", received=D + dt.timedelta(days=k)) for k in (-1, 0, 1, 2)
    ] + [row(device="dn", ts=None, date=None)]
    got = sorted(r["device"] for r in kept(spark, rows))
    assert got == ["d-1", "d0", "d1"]
    df = spark.createDataFrame(rows, BRONZE_DDL)
    assert sorted(r["device"] for r in late_rows(df).collect()) == ["d2"]
    assert on_time(df).count() + late_rows(df).count() == 4


def test_null_keys_collapse_per_device(spark):
    rows = [row(ts=None, date=None, hum=h) for h in (10, 20)] + [row(device=None, hum=5), row(device=None, hum=6)]
    df = spark.createDataFrame(rows, BRONZE_DDL)
    firsts = keep_first(df).collect()
    assert sorted((r["device"] or "", r["humidity"]) for r in firsts) == [("", 5), ("d1", 10)]


def test_rejects_have_reasons(spark):
    rows = [row(hum=30), row(hum=40), row(device="late", received=D + dt.timedelta(days=5)), row(device="nodate", ts=None, date=None)]
    df = spark.createDataFrame(rows, BRONZE_DDL)
    got = sorted((r["device"], r["reason"]) for r in silver_rejects(df).collect())
    assert got == [("d1", "duplicate"), ("late", "late"), ("nodate", "no_date")]
    assert silver_keep(df).count() + silver_rejects(df).count() == df.count()


def test_rank_first_losses(spark):
    rows = [row(hum=40), row(hum=30, received=D + dt.timedelta(days=2)), row(device="fine", hum=1)]
    got = rank_first_losses(spark.createDataFrame(rows, BRONZE_DDL)).collect()
    assert [(r["device"], r["n_rows"], r["n_on_time"]) for r in got] == [("d1", 2, 1)]


def test_dedup_ignores_input_order(spark):
    rows = [row(hum=h, co2=c) for h in (3, 1, 2) for c in (5, 4)]
    a = spark.createDataFrame(rows, BRONZE_DDL)
    b = spark.createDataFrame(list(reversed(rows)), BRONZE_DDL).repartition(3)
    assert keep_first(a).collect() == keep_first(b).collect()


def test_rejects_shuffle_whole_rows_by_all_columns_once(spark):
    """Only copies of repeated keys are counted, so no count of all rows comes before."""
    made = spark.createDataFrame([row(), row(), row(device=None)], BRONZE_DDL)
    plan = silver_rejects(made)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(CO2_level") == 1
