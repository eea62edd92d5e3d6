"""Assessment and submission reports.

Submissions carry no course run; they get it (and the due day) from the
assessment list, a fixed dimension of a few hundred rows that is broadcast
behind a size check.  Means of decimal scores are exact: scores are summed
in cents and divided in integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.exact import count_if, percent_r1, ratio_r1
from coursepulse.schema import COURSE
from coursepulse.sources.staging import Tables


def submissions_with_assessment(t: Tables) -> DataFrame:
    """Submissions with their assessment's run, type, due day and weight."""
    a = t.assessments.select("id_assessment", *COURSE, "assessment_type", "date_due", "weight")
    return t.student_assessments.join(a, "id_assessment", "inner")


def assessment_summary(t: Tables) -> DataFrame:
    """Per assessment (those without submissions included): submissions, scored, mean, late, banked, undated."""
    subs = t.student_assessments.join(
        t.assessments.select("id_assessment", "date_due"), "id_assessment", "inner"
    )
    per = subs.groupBy("id_assessment").agg(
        F.count(F.lit(1)).cast("bigint").alias("submissions"),
        F.count("score").cast("bigint").alias("scored"),
        F.sum("score").alias("s"),
        count_if(F.col("date_submitted") > F.col("date_due")).alias("late"),
        count_if(F.col("is_banked") == 1).alias("banked"),
        count_if(F.col("date_submitted").isNull()).alias("undated"),
    )
    return t.assessments.join(per, "id_assessment", "left").select(
        "id_assessment", *COURSE, "assessment_type", "date_due",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["submissions", "scored"]],
        ratio_r1(F.col("s") * 100, F.col("scored") * 100).alias("avg_score"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["late", "banked", "undated"]],
    )


def weighted_coursework_score(t: Tables) -> DataFrame:
    """Per enrolment: summed weight of scored coursework and r1(sum of score x weight / 100)."""
    subs = submissions_with_assessment(t).where(
        (F.col("assessment_type") != "Exam") & F.col("weight").isNotNull() & F.col("score").isNotNull()
    )
    per = subs.groupBy("id_student", *COURSE).agg(
        F.sum("weight").alias("w"),
        F.sum(F.col("score") * F.col("weight")).alias("sw"),
    )
    # score x weight has four decimals; / 100 makes six: count in millionths.
    return per.select(
        "id_student", *COURSE,
        F.col("w").cast("double").alias("weight_submitted"),
        ratio_r1(F.col("sw") * 10_000, F.lit(1_000_000)).alias("weighted_score"),
    )


def submission_timeliness(t: Tables) -> DataFrame:
    """Per run and assessment type: on-time, late, undated and banked submissions."""
    subs = submissions_with_assessment(t)
    ds, dd = F.col("date_submitted"), F.col("date_due")
    per = subs.groupBy(*COURSE, "assessment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("submissions"),
        count_if(ds <= dd).alias("on_time"),
        count_if(ds > dd).alias("late"),
        count_if(ds.isNull() | dd.isNull()).alias("undated"),
        count_if(F.col("is_banked") == 1).alias("banked"),
    )
    return per.select("*", percent_r1("late", "submissions").alias("pct_late"))


def score_distribution(t: Tables) -> DataFrame:
    """Histogram of scores in ten-point bands (100 joins band 90) per run and assessment type."""
    subs = submissions_with_assessment(t).where(F.col("score").isNotNull())
    band = F.least(F.floor(F.col("score") / 10) * 10, F.lit(90)).cast("int")
    per = subs.groupBy(*COURSE, "assessment_type", band.alias("band")).agg(
        F.count(F.lit(1)).cast("bigint").alias("submissions")
    )
    # At most ten bands per (run, type) reach this window.
    total = F.sum("submissions").over(Window.partitionBy(*COURSE, "assessment_type"))
    return per.select(
        *COURSE, "assessment_type", "band", "submissions",
        percent_r1("submissions", total).alias("pct_of_type"),
    )


def assessment_difficulty(t: Tables, days: int = 28) -> DataFrame:
    """Score spread per assessment, and how many of those enrolled on its due day withdraw within ``days``.

    Withdrawals are counted per run and due day, so assessments due together share them.
    Without a due day they are NULL.
    """
    # Whole hundredths keep the sums exact: the variance is (n * sum of squares - sum squared) / n squared.
    cents = (F.col("score") * 100).cast("decimal(19,0)")
    n, total, squares = F.col("scored").cast("decimal(19,0)"), F.col("total"), F.col("squares")
    spread = F.sqrt((n * squares - total * total).cast("double")) / (F.col("scored") * 100)
    scores = t.student_assessments.groupBy("id_assessment").agg(
        F.count("score").alias("scored"),
        F.sum(cents).cast("decimal(19,0)").alias("total"),
        F.sum(cents * cents).cast("decimal(19,0)").alias("squares"),
    )
    due = t.assessments.where("date_due is not null").select(*COURSE, "date_due").distinct()
    left = t.registrations.groupBy(*COURSE, "date_unregistration").agg(F.count(F.lit(1)).alias("n"))
    gone = F.col("date_unregistration")
    exits = (
        due.join(left, COURSE)
        .where(gone.isNull() | (gone > F.col("date_due")))
        .groupBy(*COURSE, "date_due")
        .agg(
            F.sum("n").alias("enrolled"),
            F.sum(F.when(gone <= F.col("date_due") + days, F.col("n")).otherwise(0)).alias("withdrew"),
        )
    )
    known = F.col("date_due").isNotNull()
    return (
        t.assessments.join(scores, "id_assessment", "left")
        .join(exits, [*COURSE, "date_due"], "left")
        .select(
            "id_assessment", *COURSE, "assessment_type", "date_due",
            F.coalesce("scored", F.lit(0)).cast("bigint").alias("scored"),
            ratio_r1(F.col("total"), F.col("scored") * 100).alias("avg_score"),
            F.when(F.col("scored") > 0, spread).alias("score_stddev"),
            F.when(known, F.coalesce("enrolled", F.lit(0))).cast("bigint").alias("enrolled_at_due"),
            F.when(known, F.coalesce("withdrew", F.lit(0))).cast("bigint").alias("withdrew_after"),
            percent_r1("withdrew", "enrolled").alias("pct_withdrew_after"),
        )
    )
