"""Reports on the hand-made extract, with answers worked out by hand (row order included)."""

from __future__ import annotations

import pytest

from coursepulse.plans import engagement, funnel, retention, risk
from coursepulse.sources.staging import stage_all
from tests.edge_data import edge_extract


@pytest.fixture(scope="module")
def t(spark):
    return stage_all(edge_extract(spark))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_early_engagement(t):
    assert rows(engagement.early_engagement(t)) == [
        ("DDD", "2013J", 8, 5, 62.5, 6.2, 4.0),
        ("DDD", "2014J", 1, 0, 0.0, None, None),
    ]


def test_completion_funnel_one_run(t):
    assert rows(funnel.completion_funnel(t, ("DDD", "2013J"))) == [
        ("Registered", 8, 100.0, None),
        ("Engaged (clicked at least once)", 7, 87.5, -12.5),
        ("Submitted first assessment", 6, 75.0, -14.3),
        ("Active past midpoint", 6, 75.0, 0.0),
        ("Completed (Pass/Distinction)", 3, 37.5, -50.0),
    ]


def test_completion_funnel_empty_stages(t):
    got = rows(funnel.completion_funnel_all_courses(t).where("code_presentation = '2014J'"))
    assert [r[3:] for r in got] == [
        (1, 100.0, None), (0, 0.0, -100.0), (0, 0.0, None), (0, 0.0, None), (0, 0.0, None),
    ]
    assert rows(funnel.completion_funnel(t, ("AAA", "2013J"))) == []


def test_cohort_retention(t):
    assert rows(retention.cohort_retention(t)) == [
        ("1. Early (>4wk before)", 3, 33.3, 33.3, 33.3, 33.3),
        ("2. Standard (0-4wk before)", 3, 66.7, 0.0, 0.0, 0.0),
        ("3. Late (after start)", 2, 0.0, 0.0, 0.0, 0.0),
    ]


def test_at_risk_learners_order_and_values(t):
    got = rows(risk.at_risk_learners(t, ("DDD", "2013J")))
    assert got == [
        (6, 155, 0, 0.0, 39.9, 9, "CRITICAL - contact this week"),
        (3, 999, 0, 0.0, None, 8, "CRITICAL - contact this week"),
        (5, 14, 1, 1.1, None, 5, "HIGH - add to nudge campaign"),
        (2, 21, 1, 0.4, 40.0, 4, "WATCH"),
        (8, 7, 1, 2.2, 55.0, 3, "WATCH"),
        (7, 6, 2, 0.4, None, 2, "HEALTHY"),
        (1, 0, 1, 0.9, 90.0, 0, "HEALTHY"),
    ]


def test_points_per_component(t):
    s = {r["id_student"]: r for r in risk.risk_scores(t).where("code_presentation = '2013J'").collect()}
    assert (s[6].recency_points, s[6].frequency_points, s[6].performance_points) == (3, 3, 3)
    assert (s[5].recency_points, s[5].frequency_points, s[5].performance_points) == (2, 1, 2)
    assert (s[8].recency_points, s[8].frequency_points, s[8].performance_points) == (1, 2, 0)
    assert 4 not in s  # withdrew on day 150


def test_learner_in_second_run_scored_separately(t):
    other = rows(risk.at_risk_learners(t, ("DDD", "2014J")))
    assert other == [(1, 999, 0, 0.0, None, 8, "CRITICAL - contact this week")]


def test_risk_validation(t):
    assert rows(risk.risk_validation(t, ("DDD", "2013J"))) == [
        ("1. CRITICAL (7-9)", 2, 100.0, 0.0, 0.0),
        ("2. HIGH (5-6)", 1, 100.0, 100.0, 0.0),
        ("3. WATCH (3-4)", 2, 0.0, 0.0, 100.0),
        ("4. HEALTHY (0-2)", 2, 0.0, 0.0, 50.0),
    ]


def test_all_course_list_filtered_equals_one_course(t):
    all_runs = risk.at_risk_learners_all_courses(t).where("code_presentation = '2013J'")
    assert [r[3:] for r in rows(all_runs)] == rows(risk.at_risk_learners(t, ("DDD", "2013J")))
    assert [r[2] for r in rows(all_runs)] == list(range(1, 8))


def test_scores_ignore_data_after_cutoff_and_outcomes(spark, t):
    from pyspark.sql import functions as F

    base = rows(risk.risk_scores(t).orderBy("id_student", "code_presentation"))
    later_clicks = t.vle_interactions.unionByName(
        t.vle_interactions.withColumn("activity_date", F.col("activity_date") + 200)
    )
    changed = t.replace(
        vle_interactions=later_clicks,
        registrations=t.registrations.withColumn("final_result", F.lit("Pass")),
    )
    assert rows(risk.risk_scores(changed).orderBy("id_student", "code_presentation")) == base


def test_duplicated_rows_change_only_clicks(t):
    doubled = t.replace(vle_interactions=t.vle_interactions.unionByName(t.vle_interactions))
    a = rows(engagement.early_engagement(t))
    b = rows(engagement.early_engagement(doubled))
    assert [r[:5] + r[6:] for r in a] == [r[:5] + r[6:] for r in b]
    assert rows(risk.risk_scores(doubled).orderBy("id_student", "code_presentation")) == rows(
        risk.risk_scores(t).orderBy("id_student", "code_presentation")
    )


def test_band_sizes_sum_to_population(t):
    v = risk.risk_validation_all_courses(t).groupBy().sum("learners").collect()[0][0]
    assert v == risk.active_learners(t.registrations).count()
