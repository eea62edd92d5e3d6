"""The five-stage completion funnel: registered, engaged, first assessment, midpoint, completed.

Stages are independent learner sets, not nested: the engaged stage needs a
registration, the first-assessment and midpoint stages do not.  For the
all-runs report every stage is counted per course run from one scan of the
click log (an ENROL-level aggregate carrying "reached the midpoint"), the
small assessment tables are small enough for Spark to broadcast, and the five
counts are unpivoted and compared with windows partitioned by course run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.exact import count_if, percent_r1
from coursepulse.functions.labels import COMPLETED_RESULTS, FUNNEL_STAGES
from coursepulse.plans.scope import DEFAULT_COURSE, Course, scope_tables
from coursepulse.schema import COURSE, ENROL
from coursepulse.sources.staging import Tables


def midpoint_day(courses: DataFrame) -> DataFrame:
    """Midpoint of each run: length_days divided by 2, rounded down (261 -> 130)."""
    return courses.select(*COURSE, F.call_function("div", F.col("length_days"), F.lit(2)).cast("int").alias("midpoint"))


def funnel_engaged(t: Tables) -> DataFrame:
    """Registrations with at least one interaction row on the same run (any day, any clicks)."""
    clickers = t.vle_interactions.select(*ENROL).distinct()
    return t.registrations.select(*ENROL).join(clickers, ENROL, "left_semi").select(*COURSE, "id_student")


def first_due_day(assessments: DataFrame) -> DataFrame:
    """Per run, the least due day of its non-exam assessments and how many assessments fall due then."""
    first = (
        assessments.where(F.col("assessment_type") != "Exam")
        .groupBy(*COURSE)
        .agg(F.min("date_due").alias("first_due_day"))
        .where(F.col("first_due_day").isNotNull())
    )
    due = assessments.join(first, COURSE, "inner").where(F.col("date_due") == F.col("first_due_day"))
    return due.groupBy(*COURSE, "first_due_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("assessments_due")
    ).select(*COURSE, "first_due_day", "assessments_due")


def first_assessments(assessments: DataFrame) -> DataFrame:
    """Assessments (any type) due on their run's first coursework due day."""
    first = (
        assessments.where(F.col("assessment_type") != "Exam")
        .groupBy(*COURSE)
        .agg(F.min("date_due").alias("first_due_day"))
    )
    return (
        assessments.join(first, COURSE, "inner")
        .where(F.col("date_due") == F.col("first_due_day"))
        .select("id_assessment", *COURSE)
    )


def funnel_first_assessment(t: Tables) -> DataFrame:
    """Learners with a submission to anything due on the run's first coursework due day."""
    firsts = first_assessments(t.assessments)
    return (
        t.student_assessments.select("id_assessment", "id_student")
        .join(firsts, "id_assessment", "inner")
        .select(*COURSE, "id_student")
        .distinct()
    )


def last_active_days(vle: DataFrame) -> DataFrame:
    """The last day with an interaction per learner and run, so that later joins meet no single clicks."""
    return vle.groupBy(*ENROL).agg(F.max("activity_date").alias("last_day"))


def funnel_midpoint(t: Tables) -> DataFrame:
    """Learners with an interaction row on or after their run's midpoint day, registered or not."""
    last = last_active_days(t.vle_interactions).join(midpoint_day(t.courses), COURSE, "inner")
    return last.where(F.col("last_day") >= F.col("midpoint")).select(*COURSE, "id_student")


def funnel_completed(registrations: DataFrame) -> DataFrame:
    """Registrations whose final result is exactly Pass or Distinction."""
    return registrations.where(F.col("final_result").isin(*COMPLETED_RESULTS)).select(*COURSE, "id_student")


def stage_counts(t: Tables) -> DataFrame:
    """Wide per-run counts of the five stages, for runs with at least one registration."""
    regs = t.registrations.groupBy(*COURSE).agg(
        F.count(F.lit(1)).cast("bigint").alias("s1"),
        count_if(F.col("final_result").isin(*COMPLETED_RESULTS)).alias("s5"),
    )
    per_enrol = (
        last_active_days(t.vle_interactions)
        .join(midpoint_day(t.courses), COURSE, "left")
        .select(*ENROL, (F.col("last_day") >= F.col("midpoint")).alias("past_mid"))
    )
    registered = t.registrations.select(*ENROL).withColumn("is_registered", F.lit(True))
    vle_counts = (
        per_enrol.join(registered, ENROL, "left")
        .groupBy(*COURSE)
        .agg(count_if(F.col("is_registered")).alias("s2"), count_if(F.col("past_mid")).alias("s4"))
    )
    firsts = funnel_first_assessment(t).groupBy(*COURSE).agg(F.count(F.lit(1)).cast("bigint").alias("s3"))
    wide = regs.join(vle_counts, COURSE, "left").join(firsts, COURSE, "left")
    return wide.select(*COURSE, *[F.coalesce(f"s{i}", F.lit(0)).cast("bigint").alias(f"s{i}") for i in range(1, 6)])


def completion_funnel_all_courses(t: Tables) -> DataFrame:
    """Five funnel rows per run with a registration: learners, share of registered, drop from previous."""
    wide = stage_counts(t)
    stages = F.array(*[
        F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"), F.col(f"s{i + 1}").alias("learners"))
        for i, name in enumerate(FUNNEL_STAGES)
    ])
    long = wide.select(*COURSE, F.col("s1").alias("registered"), F.inline(stages))
    w = Window.partitionBy(*COURSE).orderBy("stage_order")
    prev = F.lag("learners").over(w)
    return (
        long.select(
            *COURSE, "stage_order", "stage", "learners",
            percent_r1("learners", "registered").alias("pct_of_registered"),
            percent_r1(F.col("learners") - prev, prev).alias("drop_from_prev_pct"),
        )
        .orderBy(*COURSE, "stage_order")
        .drop("stage_order")
    )


def completion_funnel(t: Tables, course: Course = DEFAULT_COURSE) -> DataFrame:
    """The funnel of one run (five rows; none if the run has no registration)."""
    scoped = scope_tables(t, course)
    w = Window.partitionBy(*COURSE).orderBy("stage_order")
    wide = stage_counts(scoped)
    stages = F.array(*[
        F.struct(F.lit(i + 1).alias("stage_order"), F.lit(name).alias("stage"), F.col(f"s{i + 1}").alias("learners"))
        for i, name in enumerate(FUNNEL_STAGES)
    ])
    long = wide.select(*COURSE, F.col("s1").alias("registered"), F.inline(stages))
    prev = F.lag("learners").over(w)
    return (
        long.select(
            "stage_order", "stage", "learners",
            percent_r1("learners", F.first_value("learners").over(w)).alias("pct_of_registered"),
            percent_r1(F.col("learners") - prev, prev).alias("drop_from_prev_pct"),
        )
        .orderBy("stage_order")
        .drop("stage_order")
    )
