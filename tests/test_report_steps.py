"""The steps that reports build on, on the hand-made extract with answers worked out by hand."""

from __future__ import annotations

import pytest

from coursepulse.plans import engagement, funnel, outcomes, retention, risk
from coursepulse.sources.staging import stage_all
from tests.edge_data import edge_extract

RUN = ("DDD", "2013J")


@pytest.fixture(scope="module")
def t(spark):
    return stage_all(edge_extract(spark))


def by_learner(df, *columns):
    """Values by learner; every row must belong to the one run with activity, and none may repeat."""
    found = df.collect()
    assert {(r.code_module, r.code_presentation) for r in found} == {RUN}
    values = {r.id_student: tuple(r[c] for c in columns) for r in found}
    assert len(values) == len(found)
    return values


def test_engaged_learners_are_registered_and_clicked_on_any_day(t):
    assert set(by_learner(funnel.funnel_engaged(t))) == {1, 2, 4, 5, 6, 7, 8}


def test_midpoint_includes_its_own_day_and_unregistered_learners(t):
    # 261 days: the midpoint is day 130, so a last click on day 129 is too early.
    assert set(by_learner(funnel.funnel_midpoint(t))) == {1, 4, 5, 7, 8, 99}


def test_completed_means_pass_or_distinction(t):
    assert set(by_learner(funnel.funnel_completed(t.registrations))) == {1, 2, 8}


def test_activity_periods_of_28_days(t):
    got = sorted((r.id_student, r.period) for r in retention.activity_periods(t.vle_interactions).collect())
    days = {1: [0, 1, 3, 5, 6], 2: [4], 4: [0, 4], 5: [0, 4, 5], 7: [4, 5], 8: [0, 5], 99: [0, 4]}
    assert got == [(learner, period) for learner, periods in days.items() for period in periods]


def test_recency_counts_days_before_the_start_and_none_after_the_cutoff(t):
    assert by_learner(risk.recency(t.vle_interactions), "last_active_day", "days_inactive") == {
        1: (150, 0), 2: (129, 21), 4: (130, 20), 5: (136, 14), 6: (-5, 155), 7: (144, 6), 8: (143, 7), 99: (130, 20),
    }


def test_frequency_counts_distinct_days_from_the_start(t):
    assert by_learner(risk.frequency(t.vle_interactions), "active_days_last_28", "baseline_days_per_28") == {
        1: (1, 0.9), 2: (1, 0.4), 4: (1, 0.4), 5: (1, 1.1), 7: (2, 0.4), 8: (1, 2.2), 99: (1, 0.4),
    }


def test_performance_rounds_halves_up_and_keeps_learners_without_scores(t):
    # Means of 39.95 and 54.95; learner 5 submitted after the cutoff.
    assert by_learner(risk.performance(t), "avg_score") == {1: (90.0,), 2: (40.0,), 4: (70.0,), 6: (39.9,), 7: (None,), 8: (55.0,)}


def test_outcome_distribution_has_a_row_for_missing_results(t):
    assert {tuple(r) for r in outcomes.outcome_distribution(t.registrations).collect()} == {
        ("Distinction", 1, 11.1), ("Pass", 2, 22.2), ("Fail", 3, 33.3), ("Withdrawn", 2, 22.2), (None, 1, 11.1),
    }


def test_module_engagement_range_ignores_missing_averages(t):
    assert [tuple(r) for r in engagement.module_engagement_range(t).collect()] == [("DDD", 2, 0.0, 62.5, 6.2, 6.2, 4.0, 4.0)]


def test_cohort_share_leaves_out_unknown_registration_days(t):
    assert sorted(tuple(r)[1:] for r in retention.cohort_share(t.registrations).collect()) == [(2, 25.0), (3, 37.5), (3, 37.5)]


def test_risk_gradient_needs_a_rise_at_every_band(t):
    # 2013J: the two lowest bands both have no bad outcome.  2014J has a single band.
    assert [tuple(r) for r in risk.risk_gradient(t).collect()] == [("DDD", "2013J", 4, False), ("DDD", "2014J", 1, True)]
