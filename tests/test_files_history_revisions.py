"""Held-back files, aged-out readings, past reports, repaired codes, peer drift and writer options (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest

from lakelayer.operators.devices import repaired_codes
from lakelayer.plans import layer_reports, retention, spec_jobs
from lakelayer.plans.file_gate import HELD_LINES, load_sound_files
from lakelayer.plans.pipeline import LayerPaths
from lakelayer.schemas import BRONZE, DEVICE_FEED_DDL, GOLD_DDL, LANDING_LINES_DDL, LANDING_READINGS_DDL, SILVER
from lakelayer.sinks.tables import append_rows, create_table
from lakelayer.sources.tables import read_table

DAY = dt.date(2026, 1, 1)
GOOD = '{"device":"a","timestamp":"2026-01-01T10:00:00Z","humidity":40}'


def test_files_with_too_many_bad_lines_are_held_back_whole(spark, tmp_folder):
    files = {
        "at the limit": [GOOD] * 23 + ["junk", '{"device":"a"}'],  # 8 of 100
        "above it": [GOOD] * 22 + ["junk", '{"timestamp":"2026-01-01T10:00:00Z"}'],
        "only good": [GOOD] * 2,
        "only bad": ["[]"],
    }
    lines = [(DAY, name, n, line) for name, found in files.items() for n, line in enumerate(found)]
    paths = LayerPaths(tmp_folder)
    load_sound_files(spark, paths, spark.createDataFrame(lines, LANDING_LINES_DDL))
    assert read_table(spark, BRONZE, paths.bronze).count() == 24 + 2
    held = read_table(spark, HELD_LINES, paths.held_lines).collect()
    assert sorted((r.file_name, r.line) for r in held) == sorted((n, x) for n in ("above it", "only bad") for x in files[n])


def silver(spark, *rows):
    made = [(device, co2, None, 20, day, dt.datetime.combine(day or DAY, dt.time(hour)), DAY) for device, co2, day, hour in rows]
    return spark.createDataFrame(made, SILVER.ddl)


def test_aged_out_readings_are_counted_once(spark, tmp_folder, monkeypatch):
    paths = LayerPaths(tmp_folder)
    old, border = dt.date(2025, 2, 28), dt.date(2025, 3, 1)
    create_table(silver(spark, ("a", 1, old, 1), ("a", 4, old, 2), (None, None, old, 1), ("a", 7, border, 1), ("b", 8, None, 1)), SILVER, paths.silver)
    history = lambda: {(r.device, r.timestamp, r.n_rows, r.avg_CO2_level, r.avg_humidity) for r in retention.daily_history(spark, paths).collect()}
    with monkeypatch.context() as stopped:
        stopped.setattr(retention, "drop_partitions", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            retention.age_out(spark, paths, border)
    assert retention.age_out(spark, paths, border) == [(old,)]
    assert history() == {("a", old, 2, 2.5, None), (None, old, 1, None, None)}
    assert sorted(r.CO2_level for r in read_table(spark, SILVER, paths.silver).collect()) == [7, 8]
    assert retention.age_out(spark, paths, border) == []
    append_rows(silver(spark, ("a", 10, old, 3), ("c", 5, dt.date(2025, 2, 1), 1)), SILVER, paths.silver)
    retention.age_out(spark, paths, border)
    assert history() == {("a", old, 3, 5.0, None), (None, old, 1, None, None), ("c", dt.date(2025, 2, 1), 1, 5.0, None)}


def test_damaged_codes_are_traced_to_the_one_they_stand_for(spark):
    feed = spark.createDataFrame([(c, "t", "n", "x", DAY) for c in ("Ab", "Cd", "cD", "É", " e", "Ab")], DEVICE_FEED_DDL)
    sent = ["Ab", " ab ", "AB", "cd", "Cd", "é", "E", "\tAb", "none", "", None]
    made = spark.createDataFrame([(d, str(n), 1, 1, 1, DAY) for n, d in enumerate(sent)], LANDING_READINGS_DDL)
    once = repaired_codes(made, feed)
    found = [r.device for r in sorted(once.collect(), key=lambda r: int(r.timestamp))]
    assert found == ["Ab", "Ab", "Ab", "cd", "Cd", "é", " e", "\tAb", "none", "", None]
    assert sorted(map(str, repaired_codes(once, feed).collect())) == sorted(map(str, once.collect()))


def test_peers_are_the_other_devices_of_the_day(spark, tmp_folder):
    day = lambda n: dt.date(2025, 1, n)
    made = [("a", 40, 1), ("a", 60, 1), ("b", 30, 1), ("c", 70, 1), ("a", 99, 2), ("b", None, 2)]
    rows = [(d, h, 1, 1, day(n), 1, dt.datetime(2025, 1, n), "t", "north", "x", day(n)) for d, h, n in made]
    spark.createDataFrame(rows, GOLD_DDL).write.parquet(f"{tmp_folder}/gold_prior.parquet")
    found = {tuple(r) for r in layer_reports.device_peer_drift(spark, tmp_folder).collect()}
    assert found == {("a", 2025, 1, 1, 50.0, 50.0), ("b", 2025, 1, 1, 30.0, 60.0), ("c", 2025, 1, 1, 70.0, 40.0)}


def test_stored_files_obey_the_load_options(spark, tmp_folder):
    made = spark.range(25_000).selectExpr("'a' device", "'x' timestamp", "id CO2_level", "id humidity", "id temperature", "date'2026-01-01' received")
    made.write.parquet(f"{tmp_folder}/readings.parquet")
    found = spec_jobs.load_writer_options(spark, tmp_folder).first()
    assert (found.n_rows, found.compression) == (25_000, "gzip")
    assert found.n_files >= 3 and found.max_file_rows <= 10_000
