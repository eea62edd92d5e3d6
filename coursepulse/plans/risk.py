"""Point-in-time risk scoring of active learners and its validation.

Every active enrolment at a cutoff day gets three 0-3 components:

* recency: days since the last activity up to the cutoff (pre-start days
  included); 21+ -> 3, 14-20 -> 2, 7-13 -> 1; no activity counts as 999.
* frequency: distinct active days in the last ``window`` days against the
  learner's own baseline, r1(active days 0..cutoff * window / cutoff);
  none recently -> 3, below half the baseline -> 2, below it -> 1.
* performance: r1(mean score submitted by the cutoff); none -> 2,
  below 40 -> 3, below 55 -> 1.  Thresholds apply to the rounded values.

All cutoffs of a request are computed from one pass over the click log:
one aggregate per enrolment keeps the last active day per cutoff and the
distinct active days as bitsets, from which the features of every cutoff
are read as arrays.  The population is the registrations exploded over the
cutoffs at which each is still active, joined to those arrays on ENROL.
Outcomes ride along untouched and are read only after scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.daysets import DaySet
from coursepulse.functions.exact import count_if, percent_r1, ratio_tenths, tenths_to_double
from coursepulse.functions.labels import (
    BAD_RESULTS,
    COMPLETED_RESULTS,
    CONTACT_BANDS,
    VALIDATION_BANDS,
    band_label,
)
from coursepulse.operators.relational import top_k_per_group
from coursepulse.plans.scope import DEFAULT_COURSE, Course, scope_tables
from coursepulse.schema import COURSE, ENROL
from coursepulse.sources.staging import Tables


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the three components (defaults are the published scoring)."""

    window: int = 28
    no_activity_days: int = 999
    # days_inactive at or above each value earns the points (checked in order)
    recency_steps: tuple[tuple[int, int], ...] = ((21, 3), (14, 2), (7, 1))
    # rounded mean score below each value earns the points (checked in order)
    score_steps: tuple[tuple[float, int], ...] = ((40.0, 3), (55.0, 1))
    no_score_points: int = 2


DEFAULT_RULES = RiskRules()

SCORE_COLUMNS = [
    "id_student", "code_module", "code_presentation", "days_inactive", "active_days_last_28",
    "baseline_days_per_28", "avg_score", "recency_points", "frequency_points",
    "performance_points", "risk_score",
]


def active_learners(registrations: DataFrame, as_of: int = 150) -> DataFrame:
    """Registrations not withdrawn by the cutoff: no withdrawal day, or one after ``as_of``."""
    return registrations.where(
        F.col("date_unregistration").isNull() | (F.col("date_unregistration") > as_of)
    ).select(*ENROL)


def recency(vle: DataFrame, as_of: int = 150) -> DataFrame:
    """Last active day up to the cutoff (negative days included) and days since it."""
    return (
        vle.where(F.col("activity_date") <= as_of)
        .groupBy(*ENROL)
        .agg(F.max("activity_date").alias("last_active_day"))
        .select(*ENROL, "last_active_day", (F.lit(as_of) - F.col("last_active_day")).cast("int").alias("days_inactive"))
    )


def frequency(vle: DataFrame, as_of: int = 150, window: int = 28) -> DataFrame:
    """Distinct active days in the recent window, and the learner's own baseline pace."""
    if as_of <= 0:
        raise ValueError("as_of must be positive")
    days = DaySet("activity_date", 0, as_of)
    per = vle.where(F.col("activity_date").between(0, as_of)).groupBy(*ENROL).agg(*days.aggregates())
    return per.select(
        *ENROL,
        days.count(as_of - window + 1, as_of).alias("active_days_last_28"),
        tenths_to_double(ratio_tenths(days.count() * window, F.lit(as_of))).alias("baseline_days_per_28"),
    )


def _submissions_with_course(t: Tables) -> DataFrame:
    a = t.assessments.select("id_assessment", *COURSE)
    return t.student_assessments.join(a, "id_assessment", "inner")


def performance(t: Tables, as_of: int = 150) -> DataFrame:
    """r1(mean non-NULL score) per enrolment over work submitted by the cutoff."""
    subs = _submissions_with_course(t).where(F.col("date_submitted") <= as_of)
    per = subs.groupBy(*ENROL).agg(F.sum("score").alias("s"), F.count("score").alias("n"))
    return per.select(
        *ENROL, tenths_to_double(ratio_tenths(F.col("s") * 100, F.col("n") * 100)).alias("avg_score")
    )


def _activity_arrays(vle: DataFrame, cutoffs: Sequence[int], window: int) -> DataFrame:
    """Per enrolment, arrays (one slot per cutoff) of last day, recent days and baseline days.

    One aggregate per enrolment: the last day is a conditional ``max`` and
    the distinct active days 0..max(cutoffs) are a ``DaySet`` (bitsets), so
    repeated rows and many materials per day collapse map-side, each
    enrolment's state is a few longs however many rows it has, and the
    click log is shuffled once.
    """
    top = max(cutoffs)
    d = F.col("activity_date")
    days = DaySet("activity_date", 0, top)
    aggs = [F.max(F.when(d <= c, d)).alias(f"last{i}") for i, c in enumerate(cutoffs)]
    per = vle.where(d <= top).groupBy(*ENROL).agg(*aggs, *days.aggregates())
    n = len(cutoffs)
    return per.select(
        *ENROL,
        F.array(*[F.col(f"last{i}") for i in range(n)]).alias("last_arr"),
        F.array(*[days.count(c - window + 1, c) for c in cutoffs]).alias("recent_arr"),
        F.array(*[days.count(0, c) for c in cutoffs]).alias("base_arr"),
    )


def _score_arrays(t: Tables, cutoffs: Sequence[int]) -> DataFrame:
    """Per enrolment, arrays of score sum (in cents) and scored count over work by each cutoff."""
    subs = _submissions_with_course(t).where(F.col("date_submitted") <= max(cutoffs))
    ds = F.col("date_submitted")
    aggs = []
    for i, c in enumerate(cutoffs):
        aggs += [
            F.sum(F.when(ds <= c, F.col("score") * 100)).alias(f"cents{i}"),
            F.count(F.when(ds <= c, F.col("score"))).alias(f"scored{i}"),
        ]
    per = subs.groupBy(*ENROL).agg(*aggs)
    n = len(cutoffs)
    return per.select(
        *ENROL,
        F.array(*[F.col(f"cents{i}").cast("decimal(38,0)") for i in range(n)]).alias("cents_arr"),
        F.array(*[F.col(f"scored{i}") for i in range(n)]).alias("scored_arr"),
    )


def _points(value: Column, steps, default: int = 0) -> Column:
    """Points of the first (threshold, points) step that ``value`` reaches."""
    expr = None
    for threshold, pts in steps:
        expr = F.when(value >= threshold, pts) if expr is None else expr.when(value >= threshold, pts)
    return expr.otherwise(default) if expr is not None else F.lit(default)


def scores_at(
    t: Tables,
    cutoffs: Sequence[int],
    rules: RiskRules = DEFAULT_RULES,
    passengers: Sequence[str] = (),
    activity: DataFrame | None = None,
) -> DataFrame:
    """Risk rows of every enrolment active at each cutoff, with an ``as_of`` column.

    ``passengers`` are registration columns carried along unchanged (for
    example final_result for validation); they never enter the score.
    ``activity`` replaces the click-log features: per ENROL, arrays
    ``last_arr``, ``recent_arr``, ``base_arr`` with one slot per cutoff
    (as kept current by the streaming job).
    """
    cutoffs = list(cutoffs)
    if not cutoffs or min(cutoffs) <= 0:
        raise ValueError("cutoffs must be positive days")
    pop = (
        t.registrations.select(*ENROL, "date_unregistration", *passengers)
        .select("*", F.posexplode(F.array(*[F.lit(c) for c in cutoffs])).alias("slot", "as_of"))
        .where(F.col("date_unregistration").isNull() | (F.col("date_unregistration") > F.col("as_of")))
        .drop("date_unregistration")
    )
    if activity is None:
        activity = _activity_arrays(t.vle_interactions, cutoffs, rules.window)
    joined = pop.join(activity, ENROL, "left").join(
        _score_arrays(t, cutoffs), ENROL, "left"
    )

    def at(arr: str) -> Column:
        return F.get(F.col(arr), F.col("slot"))

    as_of = F.col("as_of")
    last = at("last_arr")
    recent = F.coalesce(at("recent_arr"), F.lit(0)).cast("bigint")
    base_days = F.coalesce(at("base_arr"), F.lit(0))
    base_tenths = F.coalesce(ratio_tenths(base_days * rules.window, as_of), F.lit(0))
    score_tenths = ratio_tenths(at("cents_arr"), F.coalesce(at("scored_arr"), F.lit(0)) * 100)
    days_inactive = F.coalesce((as_of - last).cast("int"), F.lit(rules.no_activity_days))
    rec_pts = _points(days_inactive, rules.recency_steps)
    freq_pts = (
        F.when(recent == 0, 3)
        .when(recent * 20 < base_tenths, 2)
        .when(recent * 10 < base_tenths, 1)
        .otherwise(0)
    )
    perf_pts = F.when(score_tenths.isNull(), rules.no_score_points)
    for threshold, pts in rules.score_steps:
        perf_pts = perf_pts.when(score_tenths < int(round(threshold * 10)), pts)
    perf_pts = perf_pts.otherwise(0)
    scored = joined.select(
        *ENROL,
        as_of.cast("int").alias("as_of"),
        days_inactive.cast("int").alias("days_inactive"),
        recent.alias("active_days_last_28"),
        tenths_to_double(base_tenths).alias("baseline_days_per_28"),
        tenths_to_double(score_tenths).alias("avg_score"),
        rec_pts.cast("int").alias("recency_points"),
        freq_pts.cast("int").alias("frequency_points"),
        perf_pts.cast("int").alias("performance_points"),
        *passengers,
    )
    return scored.withColumn(
        "risk_score", (F.col("recency_points") + F.col("frequency_points") + F.col("performance_points")).cast("int")
    )


def risk_scores(t: Tables, as_of: int = 150, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """The 0-9 risk score and its parts for every enrolment active at ``as_of``."""
    return scores_at(t, [as_of], rules).select(*SCORE_COLUMNS)


def risk_bands(t: Tables, as_of: int = 150) -> DataFrame:
    """Each scored enrolment with its contact band and validation band."""
    s = risk_scores(t, as_of)
    return s.select(
        *ENROL, "risk_score",
        band_label("risk_score", CONTACT_BANDS).alias("risk_band"),
        band_label("risk_score", VALIDATION_BANDS).alias("validation_band"),
    )


_LIST_COLUMNS = [
    "id_student", "days_inactive", "active_days_last_28", "baseline_days_per_28", "avg_score",
    "risk_score", "risk_band",
]


def _list_order() -> list[Column]:
    # Highest score first, then longest inactive; id makes the order total.
    return [F.desc("risk_score"), F.desc("days_inactive"), F.asc("id_student")]


def at_risk_learners(t: Tables, course: Course = DEFAULT_COURSE, as_of: int = 150, k: int = 25) -> DataFrame:
    """Contact list: the k highest-risk active learners of one run (ties by days inactive, then id)."""
    s = risk_scores(scope_tables(t, course), as_of)
    return (
        s.withColumn("risk_band", band_label("risk_score", CONTACT_BANDS))
        .orderBy(*_list_order())
        .limit(k)
        .select(*_LIST_COLUMNS)
    )


def at_risk_learners_all_courses(t: Tables, as_of: int = 150, k: int = 25) -> DataFrame:
    """The contact list of every run at once, ranked 1..k within the run."""
    s = risk_scores(t, as_of).withColumn("risk_band", band_label("risk_score", CONTACT_BANDS))
    top = top_k_per_group(s, COURSE, _list_order(), k)
    return top.select(*COURSE, "rank", *_LIST_COLUMNS).orderBy(*COURSE, "rank")


def _validation(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    r = F.col("final_result")
    counts = scored.groupBy(*keys, band_label("risk_score", VALIDATION_BANDS).alias("risk_band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("learners"),
        count_if(r.isin(*BAD_RESULTS)).alias("bad"),
        count_if(r == "Withdrawn").alias("withdrawn"),
        count_if(r.isin(*COMPLETED_RESULTS)).alias("passed"),
    )
    return counts.select(
        *keys, "risk_band", "learners",
        percent_r1("bad", "learners").alias("pct_bad_outcome"),
        percent_r1("withdrawn", "learners").alias("pct_withdrawn"),
        percent_r1("passed", "learners").alias("pct_passed"),
    ).orderBy(*keys, "risk_band")


def risk_validation(t: Tables, course: Course = DEFAULT_COURSE, as_of: int = 150) -> DataFrame:
    """Final-outcome rates per risk band for one run (every scored learner, not only the list)."""
    scored = scores_at(scope_tables(t, course), [as_of], passengers=["final_result"])
    return _validation(scored, [])


def risk_validation_all_courses(t: Tables, as_of: int = 150) -> DataFrame:
    """Outcome rates per risk band for every run, to test the same thresholds on other runs."""
    scored = scores_at(t, [as_of], passengers=["final_result"])
    return _validation(scored, COURSE)


def risk_gradient(t: Tables, as_of: int = 150) -> DataFrame:
    """Per run: number of non-empty bands, and whether the bad-outcome rate rises with every band."""
    v = risk_validation_all_courses(t, as_of)
    # Labels sort CRITICAL first; descending walks from HEALTHY up.  At most four rows per run.
    w = Window.partitionBy(*COURSE).orderBy(F.desc("risk_band"))
    prev = F.lag("pct_bad_outcome").over(w)
    steps = v.select(*COURSE, (prev.isNull() | (F.col("pct_bad_outcome") > prev)).alias("up"))
    return steps.groupBy(*COURSE).agg(
        F.count(F.lit(1)).cast("bigint").alias("bands"), F.bool_and("up").alias("rises_with_band")
    ).orderBy(*COURSE)


TRAJECTORY_CUTOFFS = tuple(range(28, 253, 28))


def risk_trajectory(t: Tables, cutoffs: Sequence[int] = TRAJECTORY_CUTOFFS) -> DataFrame:
    """Risk rows of every active enrolment at each cutoff (features as of that day only)."""
    s = scores_at(t, cutoffs)
    return s.select(
        *ENROL, "as_of", "days_inactive", "active_days_last_28", "baseline_days_per_28", "avg_score",
        "risk_score", band_label("risk_score", CONTACT_BANDS).alias("risk_band"),
    )


def band_transitions(t: Tables, early: int = 90, late: int = 150) -> DataFrame:
    """Learners moving from each band at ``early`` to each band at ``late``, per run."""
    s = scores_at(t, [early, late])
    per = s.groupBy(*ENROL).agg(
        F.max(F.when(F.col("as_of") == early, F.col("risk_score"))).alias("s_early"),
        F.max(F.when(F.col("as_of") == late, F.col("risk_score"))).alias("s_late"),
    ).where(F.col("s_early").isNotNull() & F.col("s_late").isNotNull())
    return (
        per.groupBy(
            *COURSE,
            band_label("s_early", CONTACT_BANDS).alias("from_band"),
            band_label("s_late", CONTACT_BANDS).alias("to_band"),
        )
        .agg(F.count(F.lit(1)).cast("bigint").alias("learners"))
        .orderBy(*COURSE, "from_band", "to_band")
    )


def risk_score_auc(t: Tables, as_of: int = 150) -> DataFrame:
    """Per run, the probability that a bad outcome scores above a good one (ties count half).

    Computed from per-score counts (at most ten rows per run), never from
    pairs: AUC = sum_s bad(s) * (good below s + good(s) / 2) / (bad * good).
    """
    scored = scores_at(t, [as_of], passengers=["final_result"])
    r = F.col("final_result")
    per_score = scored.groupBy(*COURSE, "risk_score").agg(
        F.count(F.lit(1)).alias("n"),
        count_if(r.isin(*BAD_RESULTS)).alias("bad"),
        count_if(r.isin(*COMPLETED_RESULTS)).alias("good"),
    )
    w = Window.partitionBy(*COURSE).orderBy("risk_score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("good_below", F.coalesce(F.sum("good").over(w), F.lit(0)))
    agg = ranked.groupBy(*COURSE).agg(
        F.sum("n").cast("bigint").alias("scored"),
        F.sum("bad").cast("bigint").alias("bad_outcomes"),
        F.sum("good").cast("bigint").alias("good_outcomes"),
        F.sum(F.col("bad") * (F.col("good_below") * 2 + F.col("good"))).alias("twice_wins"),
    )
    den = F.col("bad_outcomes") * F.col("good_outcomes") * 2
    return agg.select(
        *COURSE, "scored", "bad_outcomes", "good_outcomes",
        F.when(den > 0, F.col("twice_wins").cast("double") / den.cast("double")).alias("auc"),
    ).orderBy(*COURSE)
