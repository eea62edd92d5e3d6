"""The briefing of one course run, and the fairness and drift of the risk score, against plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from coursepulse.plans import briefing, engagement, funnel, loading, monitoring, retention, risk
from coursepulse.schema import DEMOGRAPHIC_COLUMNS
from coursepulse.sources.raw import read_raw
from coursepulse.sources.staging import stage_all
from coursepulse.sources.store import TableStore
from tests.edge_data import edge_extract


def _half_up(part, whole):
    return (2000 * part + whole) // (2 * whole) / 10 if whole else None


def test_briefing_repeats_every_figure_and_keeps_its_version(spark, tmp_path):
    raw, store = edge_extract(spark), TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(FileNotFoundError):
        briefing.course_run_briefing(spark, None, store)
    made = briefing.course_run_briefing(spark, raw, store)
    t, run = stage_all(raw), ("DDD", "2013J")
    reports = {
        "early_engagement": (engagement.early_engagement(t), None),
        "completion_funnel": (funnel.completion_funnel(t), "stage"),
        "cohort_retention_by_course": (retention.cohort_retention_by_course(t), "cohort"),
        "at_risk_learners": (risk.at_risk_learners(t), "id_student"),
        "risk_validation": (risk.risk_validation(t), "risk_band"),
    }
    want = {}
    for name, (report, line) in reports.items():
        for row in (r.asDict() for r in report.collect()):
            if (row.pop("code_module", run[0]), row.pop("code_presentation", run[1])) == run:
                label = str(row.pop(line)) if line else ""
                want |= {(name, label, c): v for c, v in row.items() if not isinstance(v, str)}

    def figures(df):
        return {tuple(r[:3]): r.value for r in df.collect()}

    assert figures(made) == {key: None if v is None else float(v) for key, v in want.items()}
    assert None in want.values()
    # A later load without clicks changes only what is read after it.
    loading.full_refresh_load(spark, raw.replace(student_vle=raw.student_vle.limit(0)), store)
    assert figures(made) == want
    later = figures(briefing.course_run_briefing(spark, None, store))
    assert later["early_engagement", "", "engaged_learners"] == 0 < want["early_engagement", "", "engaged_learners"]
    assert briefing.course_run_briefing(spark, None, store, ("AAA", "2013J")).count() == 0


def test_briefing_reads_one_run_only(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    made = briefing.course_run_briefing(spark, edge_extract(spark), store)
    plan = made._jdf.queryExecution().executedPlan().toString()
    clicks = [part for part in plan.split("FileScan")[1:] if "activity_date" in part.split("]")[0]]
    assert clicks and all("code_presentation" in part.split("PartitionFilters: [")[1].split("]")[0] for part in clicks)


def test_groups_are_judged_by_their_own_outcomes(spark, sf0001):
    raw = read_raw(spark, sf0001)
    t = stage_all(raw)
    people = {(r.code_module, r.code_presentation, r.id_student): r for r in raw.student_info.collect()}
    groups = defaultdict(list)
    for r in risk.risk_scores(t).collect():
        who = people[r.code_module, r.code_presentation, r.id_student]
        for c in DEMOGRAPHIC_COLUMNS:
            groups[c, None if c == "imd_band" and who[c] == "?" else who[c]].append((r.risk_score >= 5, who.final_result))
    want = set()
    for key, rows in groups.items():
        bad = [f for f, result in rows if result in ("Withdrawn", "Fail")]
        good = [f for f, result in rows if result in ("Pass", "Distinction")]
        flagged = sum(f for f, _ in rows)
        want.add((*key, len(rows), _half_up(flagged, len(rows)), len(bad), _half_up(sum(bad), len(bad)), len(good), _half_up(sum(good), len(good))))
    assert {tuple(r) for r in monitoring.risk_score_fairness(t, raw.student_registration, raw.student_info).collect()} == want


@pytest.mark.parametrize("base", [("DDD", "2013J"), ("ZZZ", "2013J")])
def test_drift_is_the_greatest_difference_of_shares(spark, sf0001, base):
    t = stage_all(read_raw(spark, sf0001))
    values = defaultdict(list)
    for r in risk.risk_scores(t).collect():
        for signal in monitoring.SIGNALS:
            values[r.code_module, r.code_presentation, signal].append(r[signal])

    def share(rows, x):
        return sum(v <= x for v in rows) / len(rows)

    got = {tuple(r[:3]): r for r in monitoring.risk_signal_drift(t, base).collect()}
    assert got.keys() == values.keys()
    for key, rows in values.items():
        own, other = ([v for v in x if v is not None] for x in (rows, values.get((*base, key[2]), [])))
        assert (got[key].learners, got[key].missing) == (len(own), len(rows) - len(own))
        if own and other:
            assert got[key].distance == pytest.approx(max(abs(share(own, x) - share(other, x)) for x in {*own, *other}))
        else:
            assert got[key].distance is None
