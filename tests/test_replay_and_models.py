"""Day-by-day replay, the anomaly model and the forecast against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd

from lakelayer.operators.dedup import silver_keep
from lakelayer.operators.merge import upsert_frames
from lakelayer.plans.models import co2_forecast, humidity_anomalies
from lakelayer.plans.pipeline import replay_kept_rows
from lakelayer.schemas import BRONZE_DDL, GOLD_DDL, SILVER, SILVER_DDL


def made_up_readings(n=300, seed=7):
    """Invented readings with repeated keys, NULL keys, late and early arrivals."""
    rnd = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for _ in range(n):
        ts = base + dt.timedelta(hours=rnd.randint(0, 20 * 24))
        if rnd.random() < 0.05:
            ts = None
        device = rnd.choice(["a", "b", "c", None])
        received = (ts or base).date() + dt.timedelta(days=rnd.choice([-1, 0, 0, 1, 1, 2, 3]))
        rows.append(
            (rnd.choice([None, 800, 900]), device, rnd.choice([None, 40, 50, 60]), rnd.randint(10, 12),
             ts.date() if ts else None, ts, received)
        )
    for _ in range(n // 3):
        rows.append(rnd.choice(rows))
    return rows


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, v if v is not None else 0) for v in r))


def test_one_run_equals_day_by_day_upserts(spark):
    df = spark.createDataFrame(made_up_readings(), BRONZE_DDL).cache()
    days = sorted(r[0] for r in df.select("received").distinct().collect())
    table = spark.createDataFrame([], SILVER_DDL)
    for day in days:
        kept = silver_keep(df.where(df.received == day)).select(*SILVER.columns)
        merged = upsert_frames(table, kept, ["device", "detailed_timestamp"]).collect()
        table = spark.createDataFrame(merged, SILVER_DDL)
    want = _sorted(tuple(r) for r in table.collect())
    got = _sorted(tuple(r) for r in replay_kept_rows(df).select(*SILVER.columns).collect())
    assert got == want


def test_replay_shuffles_once_and_sorts_after_it(spark):
    plan = replay_kept_rows(spark.createDataFrame(made_up_readings(n=20), BRONZE_DDL))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == plan.count("Sort [") == 1
    assert "WindowGroupLimit" not in plan


def test_anomalies_match_a_pandas_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=37 * i)
        h = 50 + rnd.randint(-3, 3)
        if i % 97 == 0:
            h = 95  # an invented spike
        rows.append(("dev", 900, h, 20, ts.date(), ts, ts.date()))
    silver = spark.createDataFrame(rows, SILVER_DDL)
    got = {(r["detailed_timestamp"], r["humidity"]) for r in humidity_anomalies(silver).collect()}
    pdf = pd.DataFrame(rows, columns=SILVER.columns)
    pdf["hour"] = pd.to_datetime(pdf["detailed_timestamp"]).dt.hour
    med = pdf.groupby("hour")["humidity"].transform(lambda s: np.sort(s.values)[(len(s) - 1) // 2])
    mad = (pdf["humidity"] - med).abs().groupby(pdf["hour"]).transform(lambda s: np.sort(s.values)[(len(s) - 1) // 2])
    z = 0.6745 * (pdf["humidity"] - med) / np.maximum(mad, 1.0)
    want = {(t.to_pydatetime(), h) for t, h in zip(pd.to_datetime(pdf["detailed_timestamp"])[z.abs() > 3.5], pdf["humidity"][z.abs() > 3.5])}
    assert got == want and len(want) >= 5


def test_forecast_recovers_a_linear_trend(spark):
    rows = []
    for k in range(60):
        day = dt.date(2025, 1, 1) + dt.timedelta(days=k)
        ts = dt.datetime.combine(day, dt.time(12))
        rows.append(("d", 50, 1000 + 3 * k, 20, day, day.month, ts, "t", None, "c", day))
    gold = spark.createDataFrame(rows, GOLD_DDL)
    got = sorted((r["forecast_date"], round(r["forecast_CO2_level"], 6)) for r in co2_forecast(gold).collect())
    want = [(dt.date(2025, 1, 1) + dt.timedelta(days=60 + s), float(1000 + 3 * (60 + s))) for s in range(7)]
    assert got == want
