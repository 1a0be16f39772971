"""Keyed upsert semantics on DataFrames (hand-built rows)."""

from lakelayer.operators.merge import duplicate_source_matches, upsert_frames, upsert_metrics

SCHEMA = "k string, v bigint"


def table(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def result(df):
    return sorted((r["k"] or "~", r["v"] if r["v"] is not None else -1) for r in df.collect())


def test_update_insert_keep(spark):
    target = table(spark, [("a", 1), ("b", 2)])
    source = table(spark, [("b", 20), ("c", 3)])
    assert result(upsert_frames(target, source, ["k"])) == [("a", 1), ("b", 20), ("c", 3)]


def test_update_to_null_is_stored(spark):
    target = table(spark, [("a", 1)])
    source = table(spark, [("a", None)])
    assert result(upsert_frames(target, source, ["k"])) == [("a", -1)]


def test_null_key_is_inserted_again_unless_null_safe(spark):
    target = table(spark, [(None, 1)])
    source = table(spark, [(None, 1)])
    assert len(upsert_frames(target, source, ["k"]).collect()) == 2
    assert len(upsert_frames(target, source, ["k"], null_safe=True).collect()) == 1


def test_duplicate_new_keys_are_all_inserted(spark):
    target = table(spark, [("a", 1)])
    source = table(spark, [("z", 1), ("z", 2)])
    assert result(upsert_frames(target, source, ["k"])) == [("a", 1), ("z", 1), ("z", 2)]


def test_duplicate_source_rows_matching_a_target_row_are_reported(spark):
    target = table(spark, [("a", 1)])
    source = table(spark, [("a", 5), ("a", 6), ("b", 1), ("b", 2)])
    assert [r["_k_k"] for r in duplicate_source_matches(target, source, ["k"]).collect()] == ["a"]


def test_key_names_may_differ(spark):
    target = table(spark, [("a", 1)])
    source = spark.createDataFrame([("a", 9)], "code string, v bigint")
    assert result(upsert_frames(target, source, {"k": "code"})) == [("a", 9)]


def test_metrics(spark):
    target = table(spark, [("a", 1), ("a", 2), ("b", 1), (None, 1)])
    source = table(spark, [("a", 3), ("c", 1), (None, 5)])
    m = upsert_metrics(target, source, ["k"]).first().asDict()
    assert m == {"source_rows": 3, "inserted_rows": 2, "updated_rows": 2, "output_rows": 5}
    assert upsert_frames(target, source, ["k"]).count() == m["output_rows"]


def test_upsert_is_idempotent_for_unique_keys(spark):
    target = table(spark, [("a", 1), ("b", 2)])
    source = table(spark, [("b", 20), ("c", 3)])
    once = upsert_frames(target, source, ["k"])
    twice = upsert_frames(once, source, ["k"])
    assert result(once) == result(twice)
