"""The event-time parser against a plain-Python reading of the same rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lakelayer.functions.timeparse import event_instant

SHAPE = re.compile(r"(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?(Z|[+-]\d{2}:\d{2})?", re.ASCII)


def brute_force(text: str | None) -> dt.datetime | None:
    if text is None:
        return None
    m = SHAPE.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        local = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        oh, om = int(zone[1:3]), int(zone[4:6])
        if om > 59 or oh * 60 + om > 18 * 60:
            return None
        offset = dt.timedelta(hours=oh, minutes=om) * (1 if zone[0] == "+" else -1)
    return local - offset


def two(lo: int, hi: int):
    return st.integers(lo, hi).map(lambda v: f"{v:02d}")


texts = st.one_of(
    st.builds(
        lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}{zone}",
        st.integers(1950, 2099).map(str),
        two(0, 13),
        two(0, 32),
        st.sampled_from(["T", " ", "t", "  "]),
        two(0, 25),
        two(0, 61),
        two(0, 61),
        st.one_of(st.just(""), st.text("0123456789", min_size=0, max_size=8).map(lambda f: "." + f)),
        st.one_of(
            st.sampled_from(["", "Z", "z", "+00:00"]),
            st.builds(lambda sg, h, m: f"{sg}{h}:{m}", st.sampled_from("+-"), two(0, 19), two(0, 61)),
        ),
    ),
    st.text(max_size=30),
    st.none(),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(texts, min_size=60, max_size=60))
def test_parser_equals_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r["i"] for r in df.select(event_instant("t").alias("i")).collect()]
    assert got == [brute_force(v) for v in values]
