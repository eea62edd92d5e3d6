"""One callable per job: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` is the folder holding the raw extract (``courses.parquet``,
``assessment_raw.parquet``, ``student_info.parquet``,
``student_registration.parquet``, ``student_assessment.parquet``,
``student_vle.parquet``).  Each job reads what it needs, lazily, and
returns the result without collecting it.  Parameters take their default
values; call the functions in ``coursepulse.plans`` to change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.plans import (
    activity,
    assessment,
    briefing,
    calendar,
    campaign,
    engagement,
    evaluation,
    funnel,
    modeling,
    monitoring,
    outcomes,
    quality,
    retention,
    risk,
    segments,
)
from coursepulse.operators import checks
from coursepulse.plans import loading
from coursepulse.session import store_dir
from coursepulse.sources.raw import read_raw
from coursepulse.sources.staging import Tables, stage_all
from coursepulse.sources.store import TableStore
from coursepulse.streaming import clicks


def _tables(spark: SparkSession, source_dir: str) -> Tables:
    return stage_all(read_raw(spark, source_dir))


# --- engagement -------------------------------------------------------------

def early_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.early_activity(_tables(spark, source_dir).vle_interactions)


def enrolment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.enrolment_counts(_tables(spark, source_dir).registrations)


def early_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.early_engagement(_tables(spark, source_dir))


def module_engagement_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return engagement.module_engagement_range(_tables(spark, source_dir))


def early_engagement_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir)
    return engagement.early_engagement_by_group(
        raw.student_registration, raw.student_info, raw.student_vle
    )


# --- funnel -----------------------------------------------------------------

def funnel_engaged(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_engaged(_tables(spark, source_dir))


def funnel_first_assessment(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_first_assessment(_tables(spark, source_dir))


def funnel_midpoint(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_midpoint(_tables(spark, source_dir))


def funnel_completed(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.funnel_completed(_tables(spark, source_dir).registrations)


def first_due_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.first_due_day(_tables(spark, source_dir).assessments)


def completion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.completion_funnel(_tables(spark, source_dir))


def completion_funnel_all_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return funnel.completion_funnel_all_courses(_tables(spark, source_dir))


# --- retention --------------------------------------------------------------

def registration_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.registration_cohorts(_tables(spark, source_dir).registrations)


def activity_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.activity_periods(_tables(spark, source_dir).vle_interactions)


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.cohort_retention(_tables(spark, source_dir))


def cohort_retention_by_course(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.cohort_retention_by_course(_tables(spark, source_dir))


def retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.retention_curve(_tables(spark, source_dir))


def cohort_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.cohort_share(_tables(spark, source_dir).registrations)


def withdrawal_timing(spark: SparkSession, source_dir: str) -> DataFrame:
    return retention.withdrawal_timing(_tables(spark, source_dir).registrations)


# --- risk -------------------------------------------------------------------

def active_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.active_learners(_tables(spark, source_dir).registrations)


def recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.recency(_tables(spark, source_dir).vle_interactions)


def frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.frequency(_tables(spark, source_dir).vle_interactions)


def performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.performance(_tables(spark, source_dir))


def risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_scores(_tables(spark, source_dir))


def risk_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_bands(_tables(spark, source_dir))


def at_risk_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.at_risk_learners(_tables(spark, source_dir))


def at_risk_learners_all_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.at_risk_learners_all_courses(_tables(spark, source_dir))


def risk_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_validation(_tables(spark, source_dir))


def risk_validation_all_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_validation_all_courses(_tables(spark, source_dir))


def risk_gradient(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_gradient(_tables(spark, source_dir))


def risk_trajectory(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_trajectory(_tables(spark, source_dir))


def band_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.band_transitions(_tables(spark, source_dir))


def risk_score_auc(spark: SparkSession, source_dir: str) -> DataFrame:
    return risk.risk_score_auc(_tables(spark, source_dir))


# --- activity ---------------------------------------------------------------

def learner_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.learner_activity_summary(_tables(spark, source_dir).vle_interactions)


def daily_course_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.daily_course_activity(_tables(spark, source_dir).vle_interactions)


def weekly_course_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.weekly_course_activity(_tables(spark, source_dir))


def site_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.site_popularity(_tables(spark, source_dir).vle_interactions)


def never_active_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.never_active_learners(_tables(spark, source_dir))


def engagement_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.engagement_streaks(_tables(spark, source_dir).vle_interactions)


def approx_distinct_learners_per_site(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.approx_distinct_learners_per_site(_tables(spark, source_dir).vle_interactions)


def approx_daily_active_learners(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.approx_daily_active_learners(_tables(spark, source_dir).vle_interactions)


def approx_click_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return activity.approx_click_quantiles(_tables(spark, source_dir).vle_interactions)


# --- assessments ------------------------------------------------------------

def assessment_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.assessment_summary(_tables(spark, source_dir))


def weighted_coursework_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.weighted_coursework_score(_tables(spark, source_dir))


def submission_timeliness(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.submission_timeliness(_tables(spark, source_dir))


def score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.score_distribution(_tables(spark, source_dir))


# --- data quality -----------------------------------------------------------

def unregistered_clickers(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return quality.unregistered_clickers(t, t.raw.student_info)


def duplicate_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_interactions(_tables(spark, source_dir).vle_interactions)


def activity_outside_enrolment(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.activity_outside_enrolment(_tables(spark, source_dir))


def submissions_without_enrolment(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.submissions_without_enrolment(_tables(spark, source_dir))


def table_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.table_profile(read_raw(spark, source_dir))


def demographic_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.demographic_conflicts(read_raw(spark, source_dir).student_info)


# --- outcomes ---------------------------------------------------------------

def outcome_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.outcome_distribution(_tables(spark, source_dir).registrations)


def outcome_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir)
    return outcomes.outcome_by_group(raw.student_registration, raw.student_info)


def learner_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.learner_history(_tables(spark, source_dir).registrations)


def course_run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.course_run_summary(_tables(spark, source_dir))


# --- loading and checks -----------------------------------------------------

def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark, store_dir(spark))


def load_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_table(spark, read_raw(spark, source_dir), _store(spark), "courses")


def load_students(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_table(spark, read_raw(spark, source_dir), _store(spark), "students")


def load_registrations(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_table(spark, read_raw(spark, source_dir), _store(spark), "registrations")


def load_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_table(spark, read_raw(spark, source_dir), _store(spark), "assessments")


def load_student_assessments(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_table(spark, read_raw(spark, source_dir), _store(spark), "student_assessments")


def load_vle_interactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.load_table(spark, read_raw(spark, source_dir), _store(spark), "vle_interactions")


def full_refresh_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.full_refresh_load(spark, read_raw(spark, source_dir), _store(spark))


def load_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export's CSV files in ``folder`` (see ``coursepulse.sources.csv`` for their names)."""
    return loading.load_csv_export(spark, folder, _store(spark))


def report_suite(spark: SparkSession, source_dir: str) -> DataFrame:
    return loading.report_suite(spark, read_raw(spark, source_dir), _store(spark))


def course_run_briefing(spark: SparkSession, source_dir: str) -> DataFrame:
    return briefing.course_run_briefing(spark, read_raw(spark, source_dir), _store(spark))


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.not_null_violations(_tables(spark, source_dir))


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.primary_key_violations(_tables(spark, source_dir))


def foreign_key_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.foreign_key_orphans(_tables(spark, source_dir))


def column_bound_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return checks.column_bound_violations(t, t.raw)


# --- streaming --------------------------------------------------------------

def incremental_interaction_load(spark: SparkSession, source_dir: str) -> DataFrame:
    src = clicks.click_files(source_dir)
    table, ckpt = clicks.job_location(spark, "incremental_interaction_load", src)
    t = _tables(spark, source_dir)
    clicks.run_to_end(clicks.start_append_interactions(spark, src, t.courses, table, ckpt))
    return clicks.appended_interactions(spark, table)


def streaming_daily_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    src = clicks.click_files(source_dir)
    root, ckpt = clicks.job_location(spark, "streaming_daily_activity", src)
    clicks.run_to_end(clicks.start_daily_activity(spark, src, root, ckpt))
    return clicks.daily_activity_result(spark, root)


def streaming_early_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    src = clicks.click_files(source_dir)
    root, ckpt = clicks.job_location(spark, "streaming_early_engagement", src)
    clicks.run_to_end(clicks.start_early_engagement(spark, src, root, ckpt))
    return clicks.early_engagement_result(spark, root, _tables(spark, source_dir).registrations)


def streaming_risk_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    src = clicks.click_files(source_dir)
    root, ckpt = clicks.job_location(spark, "streaming_risk_scores", src)
    clicks.run_to_end(clicks.start_risk_features(spark, src, root, ckpt))
    return clicks.risk_scores_result(spark, root, _tables(spark, source_dir))


# --- segments and models ----------------------------------------------------

def learner_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.learner_segments(_tables(spark, source_dir))


def outcome_model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.outcome_model_training(_tables(spark, source_dir))


def learner_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.learner_clustering(_tables(spark, source_dir))


def risk_threshold_search(spark: SparkSession, source_dir: str) -> DataFrame:
    return modeling.risk_threshold_search(_tables(spark, source_dir))


# --- assessments and materials over all runs ----------------------------------

def assessment_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    return assessment.assessment_difficulty(_tables(spark, source_dir))


def repeat_attempt_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    return outcomes.repeat_attempt_outcomes(_tables(spark, source_dir).registrations)


def material_type_engagement(spark: SparkSession, source_dir: str) -> DataFrame:
    materials = spark.read.parquet(f"{source_dir.rstrip('/')}/vle_material.parquet")
    return activity.material_type_engagement(_tables(spark, source_dir), materials)


# --- through the weeks ----------------------------------------------------------

def contact_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign.contact_campaign(_tables(spark, source_dir))


def warning_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return campaign.warning_lead_time(_tables(spark, source_dir))


def calendar_week_report(spark: SparkSession, source_dir: str) -> DataFrame:
    starts = spark.read.parquet(f"{source_dir.rstrip('/')}/course_start.parquet")
    return calendar.calendar_week_report(_tables(spark, source_dir), starts)


def outcome_model_evaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    return evaluation.outcome_model_evaluation(_tables(spark, source_dir))


def risk_score_fairness(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = read_raw(spark, source_dir)
    return monitoring.risk_score_fairness(stage_all(raw), raw.student_registration, raw.student_info)


def risk_signal_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitoring.risk_signal_drift(_tables(spark, source_dir))
