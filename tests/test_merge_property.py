"""Keyed upsert against a plain-Python merge over random keys, NULLs and duplicates."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakelayer.operators.merge import upsert_frames, upsert_metrics

SCHEMA = "k1 string, k2 int, v int"

keys = st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from([1, 2, None]))
rows = st.lists(st.tuples(keys, st.integers(0, 9)), max_size=12)


def python_merge(target, source):
    matched = set()
    kept = []
    for (k1, k2), v in target:
        hit = k1 is not None and k2 is not None and any(
            s1 == k1 and s2 == k2 for (s1, s2), _ in source
        )
        if hit:
            matched.add((k1, k2))
        else:
            kept.append((k1, k2, v))
    return kept + [(k1, k2, v) for (k1, k2), v in source]


def _sorted(rs):
    return sorted(rs, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(rows, rows)
def test_upsert_equals_python_merge(spark, target, source):
    t = spark.createDataFrame([(k1, k2, v) for (k1, k2), v in target], SCHEMA)
    s = spark.createDataFrame([(k1, k2, v) for (k1, k2), v in source], SCHEMA)
    got = _sorted(tuple(r) for r in upsert_frames(t, s, ["k1", "k2"]).collect())
    assert got == _sorted(python_merge(target, source))
    m = upsert_metrics(t, s, ["k1", "k2"]).first()
    assert m["output_rows"] == len(got) and m["source_rows"] == len(source)
