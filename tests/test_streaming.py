"""Streams end where the batch jobs end, across a stop and a restart (made-up readings)."""

from __future__ import annotations

import datetime as dt
import os
import random

from lakelayer.operators.dedup import keep_first, keep_first_after_shuffle
from lakelayer.operators.devices import device_master
from lakelayer.operators.readings import type_readings
from lakelayer.plans.pipeline import LayerPaths
from lakelayer.schemas import  LANDING_READINGS_DDL
from lakelayer.sources.tables import read_table
from tests.test_replay_and_models import _sorted


def made_up_landing(n=400, seed=11):
    """Invented raw readings: repeated and conflicting copies, late copies, junk times."""
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=rnd.randint(0, 10 * 24 * 60))
        text = rnd.choice([ts.strftime("%Y-%m-%dT%H:%M:%S.000Z"), ts.strftime("%Y-%m-%d %H:%M:%S"), "junk", None])
        received = ts.date() + dt.timedelta(days=rnd.choice([0, 0, 1, 2, 4, -1]))
        rows.append((rnd.choice(["a", "b", " a", None]), text, rnd.choice([900, None]), rnd.choice([40, 41, None]), 20, received))
    rows += [rnd.choice(rows) for _ in range(n // 4)]
    late_copies = [(d, t, c, (h or 50) - 1, tp, r + dt.timedelta(days=3)) for d, t, c, h, tp, r in rows[:50]]
    return rows + late_copies


def deliver(spark, rows, folder):
    spark.createDataFrame(rows, LANDING_READINGS_DDL).repartition("received").write.mode("append").partitionBy(
        "received"
    ).json(folder)


def split(rows):
    days = sorted({r[-1] for r in rows})
    cut = days[len(days) // 2]
    return [r for r in rows if r[-1] < cut], [r for r in rows if r[-1] >= cut]


def test_first_copies_of_a_large_batch_are_sorted_after_the_shuffle_only(spark):
    typed = type_readings(spark.createDataFrame(made_up_landing(), LANDING_READINGS_DDL))
    first = keep_first_after_shuffle(typed)
    assert _sorted(tuple(r) for r in first.collect()) == _sorted(tuple(r) for r in keep_first(typed).collect())
    assert first._jdf.queryExecution().optimizedPlan().toString().count("WindowGroupLimit") == 0
