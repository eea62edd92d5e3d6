"""Reports by calendar week, for figures that several course runs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.schema import COURSE
from coursepulse.sources.staging import Tables

FIGURES = ["total_clicks", "active_learners", "submissions", "registrations", "withdrawals"]


def start_days(course_start: DataFrame) -> DataFrame:
    """``course_start`` with its text dates as dates; text that is no date raises a ``ValueError``."""
    text = F.col("start_date")
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))
    starts = course_start.select(*COURSE, text, day.alias("day_0"))
    wrong = starts.where("day_0 is null and start_date is not null").limit(5).collect()
    if wrong:
        raise ValueError("not a date: " + ", ".join(f"{r.code_module} {r.code_presentation} {r.start_date!r}" for r in wrong))
    return starts.where("day_0 is not null").select(*COURSE, "day_0").distinct()


def week_of(day: Column) -> Column:
    """The Monday of the week that ``day`` is in."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def calendar_week_report(t: Tables, course_start: DataFrame) -> DataFrame:
    """Activity, submissions, registrations and withdrawals per calendar week and course run, and over all runs.

    The rows over all runs have NULL codes; a learner active in two runs counts
    once there.  The click log is reduced to one row per learner and week, which lists the few runs that
    the learner was active in, so both counts of learners come from one pass.
    """
    starts = start_days(course_start)

    def by_week(rows: DataFrame, day: str) -> DataFrame:
        dated = rows.where(F.col(day).isNotNull()).join(starts, COURSE)
        return dated.withColumn("week_start", week_of(F.date_add("day_0", F.col(day))))

    runs = by_week(t.vle_interactions, "activity_date").groupBy("week_start", "id_student", *COURSE).agg(F.sum("sum_click").alias("clicks"))
    learners = runs.groupBy("week_start", "id_student").agg(
        F.collect_list(F.struct(*COURSE, "clicks")).alias("runs"), F.sum("clicks").alias("clicks")
    )
    overall = F.struct(*(F.lit(None).cast("string").alias(c) for c in COURSE), "clicks")
    activity = (
        learners.select("week_start", F.inline(F.concat("runs", F.array(overall))))
        .groupBy("week_start", *COURSE)
        .agg(F.sum("clicks").alias("total_clicks"), F.count("*").alias("active_learners"))
    )

    def events(rows: DataFrame, day: str, figure: str) -> DataFrame:
        counts = by_week(rows, day).groupBy("week_start", *COURSE).agg(F.count("*").alias(figure))
        both = F.array(F.struct(*COURSE), F.struct(*(F.lit(None).cast("string").alias(c) for c in COURSE)))
        return counts.select("week_start", F.inline(both), figure)

    submissions = t.student_assessments.join(t.assessments.select("id_assessment", *COURSE), "id_assessment")
    parts = [
        activity,
        events(submissions, "date_submitted", "submissions"),
        events(t.registrations, "date_registration", "registrations"),
        events(t.registrations, "date_unregistration", "withdrawals"),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    sums = [F.coalesce(F.sum(f), F.lit(0)).cast("long").alias(f) for f in FIGURES]
    return rows.groupBy("week_start", *COURSE).agg(*sums)
