"""CO2 episodes, attributes in force, deletions and the year layout of gold, on hand-built rows."""

import datetime as dt
from lakelayer.plans.layer_reports import high_co2_episodes
from lakelayer.plans.pipeline import LayerPaths, purge_withdrawn
from lakelayer.schemas import GOLD_BY_YEAR, SILVER, SILVER_DDL
from lakelayer.sinks.tables import create_table, delete_missing, upsert_table
from lakelayer.sources.tables import read_table
from tests.test_tables import files_under


def at(day: int, hour: int, year: int = 2025) -> dt.datetime:
    return dt.datetime(year, 1, day, hour)


def reading(device, when, co2=500):
    return (device, co2, 40, 20, when.date() if when else None, when, dt.date(2025, 1, 9))


def test_episodes_run_over_midnight_and_end_at_exactly_the_limit(spark):
    made = [("a", 1, 1, 900), ("a", 1, 22, 1001), ("a", 1, 22, 800), ("a", 2, 3, 1500), ("a", 4, 3, 1200), ("a", 4, 5, 1000), ("a", 4, 6, 1100),
            ("b", 1, 1, 2000), ("b", 3, 1, 1000), (None, 1, 1, 5000), ("c", 1, 1, None)]
    silver = spark.createDataFrame([reading(d, at(day, hour), co2) for d, day, hour, co2 in made] + [reading("a", None, 9000)], SILVER_DDL)
    got = {tuple(r) for r in high_co2_episodes(silver.unionByName(silver)).collect()}
    assert got == {
        ("a", at(1, 22), at(4, 3), 3, 1500, False),
        ("a", at(4, 6), at(4, 6), 1, 1100, True),
        ("b", at(1, 1), at(1, 1), 1, 2000, False),
    }


def test_deleting_missing_rows_leaves_other_partitions_alone(spark, tmp_folder):
    path = f"{tmp_folder}/silver"
    stored = [reading("a", at(1, 1)), reading("a", at(1, 2)), reading("a", at(1, 2)), reading("gone", at(2, 1)), reading("b", at(3, 1)), reading(None, at(1, 5)), reading("b", None)]
    create_table(spark.createDataFrame(stored, SILVER_DDL), SILVER, path)
    before = {p: m for p, m in files_under(path).items() if "2025-01-03" in p}
    present = spark.createDataFrame([reading("a", at(1, 1), 7), reading("b", at(3, 1)), reading("b", at(3, 1)), reading(None, at(2, 1))], SILVER_DDL)
    out = delete_missing(spark, SILVER, path, present, f"{tmp_folder}/first")
    left = sorted(map(tuple, read_table(spark, SILVER, path).collect()), key=str)
    assert left == sorted([stored[0], stored[4], stored[5], stored[6]], key=str)
    assert out.emptied == [(dt.date(2025, 1, 2),)]
    assert before and {p: m for p, m in files_under(path).items() if "2025-01-03" in p} == before
    assert delete_missing(spark, SILVER, path, present, f"{tmp_folder}/second").touched == []


def test_a_load_leaves_the_same_month_of_other_years_alone(spark, tmp_folder):
    path = f"{tmp_folder}/gold"
    row = lambda device, when, area, year=None, month=None: (
        device, 40, 500, 20, when.date(), year, month, when, "optical", area, "x", dt.date(2026, 1, 9)
    )
    stored = [row("a", at(1, 1), "north", 2025, 1), row("a", at(1, 1, 2026), "north", 2026, 1), row("b", at(1, 1, 2026), "north", 2026), row("c", at(1, 1, 2026), "north")]
    create_table(spark.createDataFrame(stored, GOLD_BY_YEAR.ddl), GOLD_BY_YEAR, path)
    before = {p: m for p, m in files_under(path).items() if "year=2025" in p}
    batch = [row(d, at(1, 1, 2026), "south", 2026, 1) for d in "abc"]
    upsert_table(spark, GOLD_BY_YEAR, path, spark.createDataFrame(batch, GOLD_BY_YEAR.ddl), f"{tmp_folder}/stage")
    assert sorted(map(tuple, read_table(spark, GOLD_BY_YEAR, path).collect()), key=str) == sorted([stored[0], *batch], key=str)
    assert before and {p: m for p, m in files_under(path).items() if "year=2025" in p} == before


def test_a_purge_keeps_only_landing_keys_that_a_stored_row_has(spark, tmp_folder):
    paths = LayerPaths(tmp_folder)
    stored = [reading("a", at(1, 1)), reading("gone", at(1, 2)), reading(None, at(1, 3))]
    create_table(spark.createDataFrame(stored, SILVER_DDL), SILVER, paths.silver)
    landed = [reading("a", at(1, 1))] * 2 + [reading(f"new-{n}", at(1, 1)) for n in range(20)]
    purge_withdrawn(spark, paths, spark.createDataFrame(landed, SILVER_DDL), "made")
    assert sorted(map(tuple, read_table(spark, SILVER, paths.silver).collect()), key=str) == sorted([stored[0], stored[2]], key=str)
    assert [tuple(r) for r in spark.read.parquet(paths.staging("purge-keys", "made")).collect()] == [("a", at(1, 1))]
