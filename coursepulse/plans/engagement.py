"""Early engagement: who is active in the first weeks of a course run.

Plans scan the click log once, aggregate per enrolment (ENROL) with
map-side partial aggregation, and only then meet the much smaller
registration side.  Course-level roll-ups are tiny and join on COURSE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.daysets import DaySet
from coursepulse.functions.exact import count_if, null_if_marker, percent_r1, ratio_r1, strict_int
from coursepulse.operators.relational import unpivot_columns
from coursepulse.schema import COURSE, DEMOGRAPHIC_COLUMNS, ENROL
from coursepulse.sources.staging import Tables, match_registrations


def early_activity(vle: DataFrame, days: int = 28) -> DataFrame:
    """Clicks and distinct active days per enrolment over days 0..days-1.

    Any clicker counts, registered or not; repeated rows add their clicks
    again; a row with zero clicks still makes the learner active.  Active
    days are a ``DaySet``, so the click log is shuffled once, per enrolment.
    """
    if days <= 0:
        raise ValueError("days must be positive")
    active = DaySet("activity_date", 0, days - 1)
    per = (
        vle.where(F.col("activity_date").between(0, days - 1))
        .groupBy(*ENROL)
        .agg(F.sum("sum_click").cast("bigint").alias("total_clicks"), *active.aggregates())
    )
    return per.select(*ENROL, "total_clicks", active.count().alias("active_days"))


def enrolment_counts(registrations: DataFrame) -> DataFrame:
    """Registrations per course run, withdrawn learners included."""
    return registrations.groupBy(*COURSE).agg(F.count(F.lit(1)).cast("bigint").alias("registered_learners"))


def early_engagement(t: Tables, days: int = 28) -> DataFrame:
    """Course runs ranked by the share of learners active in the first ``days`` days.

    One row per run with a registration.  engaged_learners counts every
    early clicker of the run (registered or not), so the share can pass 100.
    Averages are over engaged learners only and NULL when there are none.
    """
    return engagement_from_activity(early_activity(t.vle_interactions, days), t.registrations)


def engagement_from_activity(activity: DataFrame, registrations: DataFrame) -> DataFrame:
    """The early-engagement ranking from per-enrolment early activity (total_clicks, active_days)."""
    per_course = activity.groupBy(*COURSE).agg(
        F.count(F.lit(1)).cast("bigint").alias("engaged"),
        F.sum("total_clicks").alias("clicks"),
        F.sum("active_days").alias("days"),
    )
    return (
        enrolment_counts(registrations)
        .join(per_course, COURSE, "left")
        .select(
            *COURSE,
            "registered_learners",
            F.coalesce("engaged", F.lit(0)).cast("bigint").alias("engaged_learners"),
            percent_r1(F.coalesce("engaged", F.lit(0)), "registered_learners").alias("pct_engaged"),
            ratio_r1("clicks", "engaged").alias("avg_clicks_per_engaged"),
            ratio_r1("days", "engaged").alias("avg_active_days"),
        )
        .orderBy(F.desc("pct_engaged"), *COURSE)
    )


def module_engagement_range(t: Tables, days: int = 28) -> DataFrame:
    """Per module, the spread of the (rounded) early-engagement figures across its runs."""
    e = early_engagement(t, days)
    return (
        e.groupBy("code_module")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("presentations"),
            F.min("pct_engaged").alias("min_pct_engaged"),
            F.max("pct_engaged").alias("max_pct_engaged"),
            F.min("avg_clicks_per_engaged").alias("min_avg_clicks"),
            F.max("avg_clicks_per_engaged").alias("max_avg_clicks"),
            F.min("avg_active_days").alias("min_avg_active_days"),
            F.max("avg_active_days").alias("max_avg_active_days"),
        )
        .orderBy("code_module")
    )


def registrations_with_demographics(
    student_registration: DataFrame, student_info: DataFrame
) -> DataFrame:
    """Registrations with the demographics of the exact info row they were matched with.

    A learner whose info rows differ between runs is described per
    enrolment.  imd_band's '?' marker is a NULL group; other text is kept.
    """
    m = match_registrations(
        student_registration, student_info, ("final_result", *DEMOGRAPHIC_COLUMNS)
    )
    return m.select(
        *ENROL, "final_result",
        *[strict_int(null_if_marker(c)).alias(c) for c in ("date_registration", "date_unregistration")],
        *[F.nullif(F.col(c), F.lit("?")).alias(c) if c == "imd_band" else F.col(c) for c in DEMOGRAPHIC_COLUMNS],
    )


def early_engagement_by_group(
    student_registration: DataFrame, student_info: DataFrame, vle: DataFrame, days: int = 28
) -> DataFrame:
    """Share of registrations active in the first ``days`` days, per value of each demographic column.

    Unregistered clickers never count.  The per-enrolment flag is computed
    once; the breakdown unpivots the six columns row-locally and
    aggregates with map-side partial sums (six small groups per column).
    """
    regs = registrations_with_demographics(student_registration, student_info)
    active = (
        vle.where(F.col("activity_date").between(0, days - 1)).select(*ENROL).distinct()
        .withColumn("_engaged", F.lit(True))
    )
    flagged = regs.join(active, ENROL, "left")
    long = unpivot_columns(
        flagged, ["_engaged"], DEMOGRAPHIC_COLUMNS, "group_column", "group_value"
    )
    return (
        long.groupBy("group_column", "group_value")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("registered"),
            count_if(F.col("_engaged")).alias("engaged"),
        )
        .select(
            "group_column", "group_value", "registered", "engaged",
            percent_r1("engaged", "registered").alias("pct_engaged"),
        )
        .orderBy("group_column", "group_value")
    )
