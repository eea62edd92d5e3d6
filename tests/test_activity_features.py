"""Per-enrolment click features for several cutoffs, checked against a plain Python count."""

from __future__ import annotations

from coursepulse.plans.risk import _activity_arrays
from coursepulse.schema import TYPED_SCHEMAS

# Made-up click rows: repeats, negative days, days on the edges of 64-day
# blocks, days after every cutoff and a second enrolment of the same learner.
DAYS = {
    (1, "AAA", "2014J"): [-20, -1, 0, 0, 0, 5, 63, 63, 64, 100, 122, 123, 127, 128, 150, 151, 400],
    (1, "BBB", "2014J"): [-3, 200],
    (2, "AAA", "2014J"): [0, 1, 2, 3, 62, 63, 64, 65, 126, 127, 128, 129, 149, 150],
    (3, "AAA", "2014J"): [-5],
}
CUTOFFS = [1, 63, 64, 127, 128, 150]
WINDOW = 28


def _expected(days):
    out = []
    for c in CUTOFFS:
        seen = {d for d in days if d <= c}
        last = max(seen) if seen else None
        recent = len({d for d in seen if d >= 0 and d > c - WINDOW})
        base = len({d for d in seen if d >= 0})
        out.append((last, recent, base))
    return out


def test_activity_arrays_match_plain_count(spark):
    rows = [(s, m, p, 10 + i, d, 1) for (s, m, p), days in DAYS.items() for i, d in enumerate(days)]
    vle = spark.createDataFrame(rows, TYPED_SCHEMAS["vle_interactions"])
    got = {
        (r["id_student"], r["code_module"], r["code_presentation"]): list(zip(r["last_arr"], r["recent_arr"], r["base_arr"]))
        for r in _activity_arrays(vle, CUTOFFS, WINDOW).collect()
    }
    assert got == {k: _expected(v) for k, v in DAYS.items()}


def test_day_set_counts_any_sub_range(spark):
    from coursepulse.functions.daysets import DaySet

    # Made-up keys and days: a range starting below zero and spanning three blocks.
    data = {"a": [-30, -30, -1, 0, 33, 34, 97, 98, 161, 162], "b": [-31, 163, 5], "c": [40]}
    rows = [(k, d) for k, days in data.items() for d in days]
    df = spark.createDataFrame(rows, "k string, day int")
    days = DaySet("day", -30, 162)
    ranges = [(None, None), (-30, -1), (0, 63), (33, 34), (34, 97), (98, 161), (-100, 500), (50, 60)]
    got = df.groupBy("k").agg(*days.aggregates()).select(
        "k", *[days.count(lo, hi).alias(f"c{i}") for i, (lo, hi) in enumerate(ranges)]
    ).orderBy("k")
    want = []
    for k in sorted(data):
        seen = {d for d in data[k] if -30 <= d <= 162}
        counts = [len({d for d in seen if (lo is None or d >= lo) and (hi is None or d <= hi)}) for lo, hi in ranges]
        want.append((k, *counts))
    assert [tuple(r) for r in got.collect()] == want
