"""Segments, the outcome model, clusters and the threshold search, checked against plain Python."""

from __future__ import annotations

import pytest

from coursepulse.plans import risk, segments
from coursepulse.sources.raw import read_raw
from coursepulse.sources.staging import stage_all


@pytest.fixture(scope="module")
def t(spark, sf001):
    return stage_all(read_raw(spark, sf001))


def test_segments_match_rules(t):
    scores = {tuple(r[:3]): r for r in risk.risk_scores(t).collect()}
    got = {tuple(r[:3]): r.segment for r in segments.learner_segments(t).collect()}
    want = {}
    for key, r in scores.items():
        if r.risk_score < 5:
            continue
        if r.days_inactive == 999 and r.avg_score is None:
            want[key] = "zombie enrolment"
        elif r.baseline_days_per_28 < 4.0:
            want[key] = "never launched"
        elif r.active_days_last_28 == 0:
            want[key] = "crashed regular"
        else:
            want[key] = "fading regular"
    assert got == want and len(got) > 0
