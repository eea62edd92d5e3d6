"""Final-outcome reports: distribution, breakdowns, learner histories and run overviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.exact import count_if, percent_r1, ratio_r1
from coursepulse.functions.labels import COMPLETED_RESULTS
from coursepulse.operators.relational import unpivot_columns
from coursepulse.plans.engagement import registrations_with_demographics
from coursepulse.schema import COURSE, DEMOGRAPHIC_COLUMNS
from coursepulse.sources.staging import Tables


def outcome_distribution(registrations: DataFrame) -> DataFrame:
    """Count and share of all registrations per final result (NULL is its own row)."""
    counts = registrations.groupBy("final_result").agg(F.count(F.lit(1)).cast("bigint").alias("enrolments"))
    # One row per distinct outcome (a handful) reaches this window.
    total = F.sum("enrolments").over(Window.partitionBy())
    return counts.select("final_result", "enrolments", percent_r1("enrolments", total).alias("pct_of_enrolments"))


def outcome_by_group(student_registration: DataFrame, student_info: DataFrame) -> DataFrame:
    """Outcome shares per value of each demographic column (values of the matched info row)."""
    regs = registrations_with_demographics(student_registration, student_info)
    long = unpivot_columns(regs, ["final_result"], DEMOGRAPHIC_COLUMNS, "group_column", "group_value")
    r = F.col("final_result")
    counts = long.groupBy("group_column", "group_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"),
        count_if(r.isin(*COMPLETED_RESULTS)).alias("passed"),
        count_if(r == "Fail").alias("failed"),
        count_if(r == "Withdrawn").alias("withdrawn"),
    )
    return counts.select(
        "group_column", "group_value", "enrolments",
        percent_r1("passed", "enrolments").alias("pct_passed"),
        percent_r1("failed", "enrolments").alias("pct_failed"),
        percent_r1("withdrawn", "enrolments").alias("pct_withdrawn"),
    )


def learner_history(registrations: DataFrame) -> DataFrame:
    """Per learner: enrolments, runs taken in order, their results, modules and completions.

    The lists hold one entry per registration, and a learner has at most
    one registration per course run, so they are bounded by the number of
    runs however large the data grows.
    """
    per = registrations.groupBy("id_student").agg(
        F.count(F.lit(1)).cast("bigint").alias("enrolments"),
        F.sort_array(F.collect_list(F.struct("code_presentation", "code_module", "final_result"))).alias("h"),
        F.count_distinct("code_module").cast("bigint").alias("modules"),
        count_if(F.col("final_result").isin(*COMPLETED_RESULTS)).alias("completed"),
    )
    return per.select(
        "id_student", "enrolments",
        F.transform("h", lambda x: F.concat_ws(" ", x["code_module"], x["code_presentation"])).alias("runs"),
        F.transform("h", lambda x: x["final_result"]).alias("results"),
        "modules", "completed",
    )


def course_run_summary(t: Tables) -> DataFrame:
    """One overview row per course run: registrations, completion, clicks, assessments, mean score."""
    regs = t.registrations.groupBy(*COURSE).agg(
        F.count(F.lit(1)).alias("registered"),
        count_if(F.col("date_unregistration").isNotNull()).alias("withdrawn_with_day"),
        count_if(F.col("final_result").isin(*COMPLETED_RESULTS)).alias("completed"),
    )
    clicks = t.vle_interactions.groupBy(*COURSE).agg(
        F.count(F.lit(1)).alias("interaction_rows"), F.sum("sum_click").alias("total_clicks")
    )
    assess = t.assessments.groupBy(*COURSE).agg(F.count(F.lit(1)).alias("assessments"))
    a = t.assessments.select("id_assessment", *COURSE)
    subs = t.student_assessments.join(a, "id_assessment", "inner").groupBy(*COURSE).agg(
        F.count(F.lit(1)).alias("submissions"), F.sum("score").alias("s"), F.count("score").alias("scored")
    )
    out = (
        t.courses.join(regs, COURSE, "left").join(clicks, COURSE, "left")
        .join(assess, COURSE, "left").join(subs, COURSE, "left")
    )

    def z(c: str):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return out.select(
        *COURSE, "length_days", z("registered"), z("withdrawn_with_day"),
        percent_r1("completed", "registered").alias("pct_completed"),
        z("interaction_rows"), z("total_clicks"), z("assessments"), z("submissions"),
        ratio_r1(F.col("s") * 100, F.col("scored") * 100).alias("avg_score"),
    )


def repeat_attempt_outcomes(registrations: DataFrame) -> DataFrame:
    """Final results of second attempts at a module against those of first attempts.

    Presentation codes sort in the order of time.  Only the first two attempts of a learner count.
    """
    attempts = registrations.groupBy("code_module", "id_student").agg(
        F.sort_array(F.collect_list(F.struct("code_presentation", "final_result"))).alias("a")
    )
    pairs = attempts.where(F.size("a") > 1).select(
        "code_module",
        F.col("a")[0]["final_result"].alias("first_result"),
        F.col("a")[1]["final_result"].alias("second_result"),
    )
    counted = pairs.groupBy("code_module", "first_result", "second_result").agg(F.count(F.lit(1)).alias("learners"))
    alike = Window.partitionBy("code_module", "first_result")
    share = counted.withColumn("all", F.sum("learners").over(alike))
    return share.select(
        "code_module", "first_result", "second_result", "learners", percent_r1("learners", "all").alias("pct_of_first_result")
    )
