"""Outreach segments of at-risk learners.

Learners with the same risk score can need different help.  Among scored
enrolments at or above ``min_score`` at the cutoff:

* ``zombie enrolment``: neither activity nor scored work so far;
* ``never launched``: some activity, but on fewer than ``regular_pace`` days
  per 28 since the start;
* ``crashed regular``: often active before, not at all in the recent window;
* ``fading regular``: often active before, and still active now and then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.labels import CONTACT_BANDS, band_label
from coursepulse.plans import risk
from coursepulse.schema import ENROL
from coursepulse.sources.staging import Tables

SEGMENTS = ("zombie enrolment", "never launched", "crashed regular", "fading regular")


def learner_segments(
    t: Tables, as_of: int = 150, min_score: int = 5, regular_pace: float = 4.0,
    rules: risk.RiskRules = risk.DEFAULT_RULES,
) -> DataFrame:
    """Each at-risk enrolment (risk_score >= min_score) with its outreach segment."""
    s = risk.scores_at(t, [as_of], rules).where(F.col("risk_score") >= min_score)
    never = (F.col("days_inactive") == rules.no_activity_days) & F.col("avg_score").isNull()
    segment = (
        F.when(never, SEGMENTS[0])
        .when(F.col("baseline_days_per_28") < regular_pace, SEGMENTS[1])
        .when(F.col("active_days_last_28") == 0, SEGMENTS[2])
        .otherwise(SEGMENTS[3])
    )
    return s.select(
        *ENROL, "risk_score", band_label("risk_score", CONTACT_BANDS).alias("risk_band"),
        "days_inactive", "active_days_last_28", "baseline_days_per_28", "avg_score",
        segment.alias("segment"),
    )
