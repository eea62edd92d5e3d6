"""Weekly contact lists, warning times, the calendar report and the held-out classifier, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date
from statistics import median

import pytest

from coursepulse.plans import calendar, campaign, evaluation, risk
from coursepulse.schema import RAW_SCHEMAS
from coursepulse.sources.raw import read_raw
from coursepulse.sources.staging import stage_all
from tests.edge_data import edge_extract

CUTOFFS = (60, 67, 74, 150)


@pytest.fixture(scope="module")
def t(spark, sf001):
    return stage_all(read_raw(spark, sf001))


@pytest.fixture(scope="module")
def scored(t):
    registrations = t.registrations.selectExpr("*", "date_unregistration as gone")
    return risk.scores_at(t.replace(registrations=registrations), CUTOFFS, passengers=["final_result", "gone"]).collect()


def test_nobody_is_contacted_twice_and_lists_follow_the_weeks(t, scored):
    listed, want = set(), []
    runs = sorted({(r.code_module, r.code_presentation) for r in scored})
    for run in runs:
        for as_of in CUTOFFS:
            rows = [r for r in scored if (r.code_module, r.code_presentation) == run and r.as_of == as_of and r.risk_score >= 3]
            rows.sort(key=lambda r: (-r.risk_score, -r.days_inactive, r.id_student))
            chosen = [r for r in rows if (*run, r.id_student) not in listed][:2]
            listed |= {(*run, r.id_student) for r in chosen}
            want += [(*run, r.id_student, as_of, n, r.days_inactive, r.avg_score, r.risk_score) for n, r in enumerate(chosen, 1)]
    got = campaign.contact_campaign(t, CUTOFFS, min_score=3, k=2).collect()
    assert sorted((*r[:5], r.days_inactive, r.avg_score, r.risk_score) for r in got) == sorted(want)
    assert len(want) == len(listed) > 50


def test_warning_times_match_the_scores(t, scored):
    learners, warnings, leads = defaultdict(set), defaultdict(dict), defaultdict(list)
    for r in sorted(scored, key=lambda r: r.as_of):
        group = r.code_module, r.code_presentation, r.final_result
        learners[group].add(r.id_student)
        if r.risk_score >= 5 and r.id_student not in warnings[group]:
            warnings[group][r.id_student] = r.as_of
            leads[group] += [r.gone - r.as_of] if r.gone is not None else []
    got = {tuple(r[:3]): (r.learners, r.warned, r.median_warning_day, r.median_lead_days) for r in campaign.warning_lead_time(t, CUTOFFS).collect()}
    assert got == {
        g: (len(x), len(warnings[g]), median(warnings[g].values()) if warnings[g] else None, median(leads[g]) if leads[g] else None)
        for g, x in learners.items()
    }
    assert {len(w) % 2 for w in warnings.values() if w} == {0, 1} and any(not w for w in warnings.values())


def test_calendar_weeks_count_a_learner_of_two_runs_once(spark):
    clicks = [("DDD", "2013J", 1, 10, 1, 5), ("DDD", "2013J", 1, 10, 1, 5), ("DDD", "2014J", 1, 20, -1, 2), ("DDD", "2014J", 8, 20, 0, 1), ("AAA", "2013J", 8, 30, 0, 9)]
    raw = edge_extract(spark).replace(student_vle=spark.createDataFrame(clicks, RAW_SCHEMAS["student_vle"]))
    # Day 0 of one run is a Sunday, that of the other the Tuesday after; AAA has no date.
    starts = spark.createDataFrame([("DDD", "2013J", "2014-02-02"), ("DDD", "2014J", "2014-02-04"), ("AAA", "2013J", None)], "code_module string, code_presentation string, start_date string")
    got = {tuple(r[:3]): tuple(r[3:]) for r in calendar.calendar_week_report(stage_all(raw), starts).collect()}
    monday = date(2014, 2, 3)
    assert got[monday, "DDD", "2013J"][:2] == (10, 1)
    assert got[monday, "DDD", "2014J"][:2] == (3, 2)
    assert got[monday, None, None][:2] == (13, 2)
    # Day 0 is a Sunday, so registrations on it and a submission on day -1 belong to the week before.
    assert got[date(2014, 1, 27), "DDD", "2013J"] == (0, 0, 1, 2, 0)
    assert sum(r[2] for k, r in got.items() if k[1] is None) == sum(r[2] for k, r in got.items() if k[1]) == 9
    with pytest.raises(ValueError, match="2014-02-30"):
        calendar.start_days(starts.selectExpr("code_module", "code_presentation", "'2014-02-30' as start_date"))


@pytest.fixture(scope="module")
def labelled(spark):
    r = random.Random(2)
    rows = []
    for run in ("2013B", "2013J", "2014B"):
        for k in range(60):
            days = r.randrange(40)
            rows.append(("DDD", run, k, float(days), 0.0, float(r.randrange(9)), 5.0, 50.0, 1.0, float(days + r.randrange(-9, 9) > 20)))
    return spark.createDataFrame(rows, "code_module string, code_presentation string, id_student long, " + ", ".join(f"{f} double" for f in [*evaluation.FEATURES, "label"]))


def test_outcomes_of_a_run_do_not_change_its_own_model(labelled):
    def weights(data):
        return {r.code_presentation: (r.intercept, *r.weights) for r in evaluation.held_out_models(data).collect()}

    before = weights(labelled)
    after = weights(labelled.selectExpr(*labelled.columns[:-1], "if(code_presentation = '2014B', 1 - label, label) as label"))
    assert after["2014B"] == pytest.approx(before["2014B"]) and after["2013B"] != pytest.approx(before["2013B"])
    # Only one run has good outcomes: it has no model of its own.
    lone = labelled.selectExpr(*labelled.columns[:-1], "if(code_presentation = '2014B', label, 1D) as label")
    assert set(weights(lone)) == {"2013B", "2013J"}


def test_ranking_and_precision_match_all_pairs(labelled):
    rows = defaultdict(list)
    for r in labelled.collect():
        rows[r.code_presentation].append(r)
    auc = {r.code_presentation: r.a for r in evaluation._auc(labelled, "active_days_last_28", "a").collect()}
    first = evaluation._precision(labelled, [labelled.active_days_last_28.desc(), labelled.id_student.asc()], 25, "p")
    precision = {r.code_presentation: r.p for r in first.collect()}
    for run, found in rows.items():
        bad, good = ([r.active_days_last_28 for r in found if r.label == x] for x in (1, 0))
        assert auc[run] == pytest.approx(sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good))
        top = sorted(found, key=lambda r: (-r.active_days_last_28, r.id_student))[:25]
        assert precision[run] == pytest.approx(sum(r.label for r in top) / 25)


def test_evaluation_covers_every_known_outcome(t):
    got = evaluation.outcome_model_evaluation(t).collect()
    known = [r for r in risk.scores_at(t, [150], passengers=["final_result"]).collect() if r.final_result in ("Pass", "Distinction", "Fail", "Withdrawn")]
    assert sum(r.evaluated for r in got) == len(known)
    scores = {(r.code_module, r.code_presentation): r.auc for r in risk.risk_score_auc(t).collect()}
    assert all(r.score_auc == pytest.approx(scores[r.code_module, r.code_presentation]) for r in got if r.score_auc is not None)
    assert all(0 <= r.calibration_error <= 1 for r in got if r.calibration_error is not None)
