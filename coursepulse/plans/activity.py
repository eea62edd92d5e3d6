"""Click-log activity reports: per learner, per day, per week, per material, streaks.

Every report keeps every interaction row (repeats add again) and every
clicker (registered or not) unless it says otherwise.  Aggregations are
keyed by at least the enrolment or the (run, day) / (run, site) pair, so a
hot course run spreads over many groups, and Spark's partial aggregation
combines rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.exact import count_if, floor_div, percent_r1
from coursepulse.operators.relational import top_k_per_group
from coursepulse.schema import COURSE, ENROL
from coursepulse.sources.staging import Tables


def learner_activity_summary(vle: DataFrame) -> DataFrame:
    """Whole-run totals per enrolment: rows, clicks, active days, first and last day, materials."""
    return vle.groupBy(*ENROL).agg(
        F.count(F.lit(1)).cast("bigint").alias("interaction_rows"),
        F.sum("sum_click").cast("bigint").alias("total_clicks"),
        F.count_distinct("activity_date").cast("bigint").alias("active_days"),
        F.min("activity_date").alias("first_day"),
        F.max("activity_date").alias("last_day"),
        F.count_distinct("id_site").cast("bigint").alias("sites"),
    )


def daily_course_activity(vle: DataFrame) -> DataFrame:
    """Per run and day: rows, clicks and distinct active learners."""
    return vle.groupBy(*COURSE, "activity_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("interaction_rows"),
        F.sum("sum_click").cast("bigint").alias("total_clicks"),
        F.count_distinct("id_student").cast("bigint").alias("active_learners"),
    )


def weekly_course_activity(t: Tables) -> DataFrame:
    """Per run and week (floor(day / 7)): clicks, active learners, and how many of them are registered.

    Rows are first reduced to (enrolment, week) with map-side partial sums;
    only those pairs meet the registrations on ENROL.
    """
    week = floor_div("activity_date", 7).alias("week")
    per_learner = t.vle_interactions.groupBy(*ENROL, week).agg(F.sum("sum_click").alias("clicks"))
    registered = t.registrations.select(*ENROL).withColumn("is_registered", F.lit(True))
    per_run = t.registrations.groupBy(*COURSE).agg(F.count(F.lit(1)).cast("bigint").alias("registered_learners"))
    weekly = (
        per_learner.join(registered, ENROL, "left")
        .groupBy(*COURSE, "week")
        .agg(
            F.sum("clicks").cast("bigint").alias("total_clicks"),
            F.count(F.lit(1)).cast("bigint").alias("active_learners"),
            count_if(F.col("is_registered")).alias("registered_active_learners"),
        )
    )
    return weekly.join(per_run, COURSE, "left").select(
        *COURSE, "week", "total_clicks", "active_learners", "registered_active_learners",
        F.coalesce("registered_learners", F.lit(0)).cast("bigint").alias("registered_learners"),
        percent_r1("registered_active_learners", "registered_learners").alias("pct_registered_active"),
    )


def site_popularity(vle: DataFrame, k: int = 10) -> DataFrame:
    """The k most-clicked materials of each run (ties by id_site), with clicks and distinct learners."""
    per_site = vle.groupBy(*COURSE, "id_site").agg(
        F.sum("sum_click").cast("bigint").alias("total_clicks"),
        F.count_distinct("id_student").cast("bigint").alias("learners"),
    )
    top = top_k_per_group(per_site, COURSE, [F.desc("total_clicks"), F.asc("id_site")], k)
    return top.select(*COURSE, "rank", "id_site", "total_clicks", "learners")


def never_active_learners(t: Tables) -> DataFrame:
    """Registrations with no interaction row on their own run."""
    clickers = t.vle_interactions.select(*ENROL).distinct()
    return t.registrations.join(clickers, ENROL, "left_anti").select(
        *ENROL, "date_registration", "date_unregistration", "final_result"
    )


def engagement_streaks(vle: DataFrame) -> DataFrame:
    """Per enrolment: active days, number of runs of consecutive days, longest run, longest silence.

    Days are deduplicated first (an enrolment has at most one row per day
    of the run span), then a gaps-and-islands window over each enrolment's
    days: ``day - row_number`` is constant within a run of consecutive days.
    """
    days = vle.select(*ENROL, "activity_date").distinct()
    w = Window.partitionBy(*ENROL).orderBy("activity_date")
    marked = days.select(
        *ENROL, "activity_date",
        (F.col("activity_date") - F.row_number().over(w)).alias("island"),
        (F.col("activity_date") - F.lag("activity_date").over(w) - 1).alias("gap"),
    )
    islands = marked.groupBy(*ENROL, "island").agg(
        F.count(F.lit(1)).alias("len"), F.max("gap").alias("gap_max")
    )
    return islands.groupBy(*ENROL).agg(
        F.sum("len").cast("bigint").alias("active_days"),
        F.count(F.lit(1)).cast("bigint").alias("streaks"),
        F.max("len").cast("int").alias("longest_streak"),
        F.coalesce(F.max("gap_max"), F.lit(0)).cast("int").alias("longest_gap"),
    )


def approx_distinct_learners_per_site(vle: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct learners per (run, material) with HyperLogLog++ (relative sd ``rsd``)."""
    return vle.groupBy(*COURSE, "id_site").agg(
        F.approx_count_distinct("id_student", rsd).cast("double").alias("learners_estimate")
    )


def approx_daily_active_learners(vle: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct active learners per run and day with HyperLogLog++."""
    return vle.groupBy(*COURSE, "activity_date").agg(
        F.approx_count_distinct("id_student", rsd).cast("double").alias("active_learners_estimate")
    )


def approx_click_quantiles(vle: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of per-learner total clicks per run (Greenwald-Khanna summaries)."""
    per = vle.groupBy(*ENROL).agg(F.sum("sum_click").cast("bigint").alias("total_clicks"))
    q = per.groupBy(*COURSE).agg(
        F.count(F.lit(1)).cast("bigint").alias("learners"),
        F.percentile_approx("total_clicks", [0.25, 0.5, 0.75], accuracy).alias("q"),
    )
    return q.select(
        *COURSE, "learners",
        F.col("q")[0].cast("bigint").alias("p25"),
        F.col("q")[1].cast("bigint").alias("p50"),
        F.col("q")[2].cast("bigint").alias("p75"),
    )


def material_type_engagement(t: Tables, materials: DataFrame) -> DataFrame:
    """Clicks, learners and completion per kind of learning material in each course run.

    ``materials(id_site, activity_type)`` names the kind; clicks on unlisted materials form a NULL
    kind.  The click log is summed per learner and material before anything is joined.
    """
    clicks = t.vle_interactions.groupBy(*COURSE, "id_site", "id_student").agg(F.sum("sum_click").alias("clicks"))
    kinds = materials.select("id_site", "activity_type")
    per_learner = clicks.join(kinds, "id_site", "left").groupBy(*COURSE, "activity_type", "id_student").agg(F.sum("clicks").alias("clicks"))
    sites = clicks.select(*COURSE, "id_site").distinct().join(kinds, "id_site", "left")
    sites = sites.groupBy(*COURSE, "activity_type").agg(F.count(F.lit(1)).alias("materials"))
    registered = t.registrations.select(*COURSE, "id_student", F.lit(1).alias("registered"), "final_result")
    totals = (
        per_learner.join(registered, [*COURSE, "id_student"], "left")
        .groupBy(*COURSE, "activity_type")
        .agg(
            F.sum("clicks").cast("bigint").alias("total_clicks"),
            F.count(F.lit(1)).alias("learners"),
            F.count("registered").alias("registered_learners"),
            F.count(F.when(F.col("final_result").isin("Pass", "Distinction"), 1)).alias("completed"),
        )
    )
    same = [totals[c] == sites[c] for c in COURSE] + [totals["activity_type"].eqNullSafe(sites["activity_type"])]
    run = Window.partitionBy(*(totals[c] for c in COURSE))
    return totals.join(sites, same).select(
        *(totals[c] for c in COURSE), totals["activity_type"], "materials", "total_clicks",
        percent_r1("total_clicks", F.sum("total_clicks").over(run)).alias("pct_of_clicks"),
        "learners", "registered_learners", percent_r1("completed", "registered_learners").alias("pct_completed"),
    )
