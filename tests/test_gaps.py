"""Gap detection against a brute force over made-up instants near bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from lakelayer.plans.layer_reports import device_gaps
from lakelayer.schemas import SILVER_DDL


def brute_force(rows, hours=6.0):
    out = []
    by_device = {}
    for r in rows:
        if r[0] is not None and r[5] is not None:
            by_device.setdefault(r[0], set()).add(r[5])
    for device, instants in by_device.items():
        ordered = sorted(instants)
        for a, b in zip(ordered, ordered[1:]):
            if (b - a) > dt.timedelta(hours=hours):
                out.append((device, a, b))
    return sorted(out)


def test_gaps_equal_brute_force(spark, tmp_folder):
    rnd = random.Random(1)
    base = dt.datetime(2025, 1, 1)
    rows = []
    for device in ("a", "b", None):
        t = base
        for _ in range(120):
            step = rnd.choice([
                dt.timedelta(hours=6), dt.timedelta(hours=6, microseconds=1), dt.timedelta(hours=5, minutes=59),
                dt.timedelta(minutes=3), dt.timedelta(0), dt.timedelta(hours=13), dt.timedelta(hours=12),
            ])
            t = t + step
            rows.append((device, 1, 2, 3, t.date(), t, t.date()))
    rows.append(("a", 1, 2, 3, None, None, base.date()))
    folder = f"{tmp_folder}/lake"
    spark.createDataFrame(rows, SILVER_DDL).coalesce(1).write.parquet(f"{folder}/silver_prior.parquet")
    got = sorted((r["device"], r["gap_start"], r["gap_end"]) for r in device_gaps(spark, folder).collect())
    assert got == brute_force(rows)
    assert got, "the made-up instants include gaps"
