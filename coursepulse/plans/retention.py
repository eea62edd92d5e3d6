"""Registration-timing cohorts and their retention over 28-day periods.

The unit is the enrolment.  Activity is reduced once per enrolment to one
boolean per reported period (conditional ``max`` over the click log, so no
per-period distinct counts and no row copies), joined to the cohorts on
ENROL, and counted with plain conditional counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.exact import count_if, floor_div, percent_r1
from coursepulse.schema import COURSE, ENROL
from coursepulse.sources.staging import Tables

PERIOD_DAYS = 28


def registration_cohorts(registrations: DataFrame, early_edge: int = -28, late_edge: int = 0) -> DataFrame:
    """Each registration with a known day, labelled Early (< early_edge), Standard (< late_edge) or Late."""
    from coursepulse.functions.labels import cohort_label

    return registrations.where(F.col("date_registration").isNotNull()).select(
        *ENROL, cohort_label("date_registration", early_edge, late_edge).alias("cohort")
    )


def activity_periods(vle: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Distinct (enrolment, period) pairs with activity, period = floor(day / period_days), days >= 0."""
    return (
        vle.where(F.col("activity_date") >= 0)
        .select(*ENROL, floor_div("activity_date", period_days).alias("period"))
        .distinct()
    )


def period_flags(vle: DataFrame, periods: Sequence[int], period_days: int = PERIOD_DAYS) -> DataFrame:
    """One row per active enrolment with a boolean ``p<N>`` per requested period."""
    lo, hi = min(periods) * period_days, (max(periods) + 1) * period_days - 1
    p = floor_div("activity_date", period_days)
    return (
        vle.where(F.col("activity_date").between(max(lo, 0), hi))
        .groupBy(*ENROL)
        .agg(*[F.max(p == n).alias(f"p{n}") for n in periods])
    )


def _cohort_activity(t: Tables, periods: Sequence[int]) -> DataFrame:
    cohorts = registration_cohorts(t.registrations)
    return cohorts.join(period_flags(t.vle_interactions, periods), ENROL, "left")


def _retention(t: Tables, keys: Sequence[str], periods: Sequence[int]) -> DataFrame:
    counts = _cohort_activity(t, periods).groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"),
        *[count_if(F.col(f"p{n}")).alias(f"a{n}") for n in periods],
    )
    return counts.select(
        *keys, "cohort_size",
        *[percent_r1(f"a{n}", "cohort_size").alias(f"m{n}_pct") for n in periods],
    ).orderBy(*keys)


def cohort_retention(t: Tables, periods: Sequence[int] = (0, 1, 3, 6)) -> DataFrame:
    """Per cohort (all runs pooled): size and share active in each period, judged alone."""
    return _retention(t, ["cohort"], periods)


def cohort_retention_by_course(t: Tables, periods: Sequence[int] = (0, 1, 3, 6)) -> DataFrame:
    """Cohort retention for every run separately."""
    return _retention(t, [*COURSE, "cohort"], periods)


def retention_curve(t: Tables, periods: Sequence[int] = tuple(range(10))) -> DataFrame:
    """One row per (cohort, period): size, active enrolments and share active."""
    counts = _cohort_activity(t, periods).groupBy("cohort").agg(
        F.count(F.lit(1)).cast("bigint").alias("cohort_size"),
        *[count_if(F.col(f"p{n}")).alias(f"a{n}") for n in periods],
    )
    pairs = F.array(*[F.struct(F.lit(n).alias("period"), F.col(f"a{n}").alias("active")) for n in periods])
    return (
        counts.select("cohort", "cohort_size", F.inline(pairs))
        .select(
            "cohort", F.col("period").cast("int").alias("period"), "cohort_size",
            F.col("active").cast("bigint").alias("active"),
            percent_r1("active", "cohort_size").alias("pct_active"),
        )
        .orderBy("cohort", "period")
    )


def cohort_share(registrations: DataFrame) -> DataFrame:
    """Each cohort's enrolments and share of all enrolments with a known registration day."""
    counts = registration_cohorts(registrations).groupBy("cohort").agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments")
    )
    # At most three rows reach this window.
    total = F.sum("enrolments").over(Window.partitionBy())
    return counts.select(
        "cohort", "enrolments", percent_r1("enrolments", total).alias("pct_of_enrolments")
    ).orderBy("cohort")


def withdrawal_timing(registrations: DataFrame, period_days: int = PERIOD_DAYS) -> DataFrame:
    """Withdrawals per run and period of the withdrawal day (days -28..-1 are period -1)."""
    per_course = registrations.groupBy(*COURSE).agg(
        F.count(F.lit(1)).cast("bigint").alias("registered_learners")
    )
    withdrawals = (
        registrations.where(F.col("date_unregistration").isNotNull())
        .groupBy(*COURSE, floor_div("date_unregistration", period_days).alias("period"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("withdrawals"))
    )
    return (
        withdrawals.join(per_course, COURSE, "inner")
        .select(
            *COURSE, "period", "withdrawals", "registered_learners",
            percent_r1("withdrawals", "registered_learners").alias("pct_of_registered"),
        )
        .orderBy(*COURSE, "period")
    )
