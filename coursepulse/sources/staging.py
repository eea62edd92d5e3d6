"""Typed staging: raw extract -> the six typed tables, lazily.

These are the rows each loader would write before its checks.  Analyses
read them directly (no write needed), and the loaders in
``coursepulse.plans.loading`` check them and store them.

Rules shared by all loaders:

* '?' means NULL only in the seven marked columns (date_due, weight,
  imd_band, date_registration, date_unregistration, date_submitted, score);
  elsewhere it is ordinary text.
* Casts are strict (ANSI): text that is not a number fails the job.
  Decimals are stored as decimal(5,2), halves rounded away from zero.
* Text keys compare exactly; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.exact import null_if_marker, strict_decimal, strict_int
from coursepulse.schema import ENROL, TYPED_TABLES
from coursepulse.sources.raw import RawTables


def stage_courses(courses: DataFrame) -> DataFrame:
    """courses: already typed; values unchanged."""
    return courses.select("code_module", "code_presentation", F.col("length_days").cast("int"))


def stage_students(student_info: DataFrame) -> DataFrame:
    """One demographic row per learner from the per-enrolment info rows.

    All six attributes come from one and the same info row: the row of the
    learner's earliest run (code_presentation, then code_module, then the
    attribute values as tie-break), so the choice is deterministic.  The
    pick is a single ``min`` over a struct, which Spark aggregates map-side,
    so a learner with very many rows never lands whole in one task.
    """
    attrs = ["gender", "region", "highest_education", "imd_band", "age_band", "disability"]
    picked = student_info.groupBy("id_student").agg(
        F.min(F.struct("code_presentation", "code_module", *attrs)).alias("r")
    )
    return picked.select(
        "id_student",
        F.col("r.gender").alias("gender"),
        F.col("r.region").alias("region"),
        F.col("r.highest_education").alias("highest_education"),
        null_if_marker("r.imd_band").alias("imd_band"),
        F.col("r.age_band").alias("age_band"),
        F.col("r.disability").alias("disability"),
    )


def match_registrations(
    student_registration: DataFrame,
    student_info: DataFrame,
    info_columns: tuple[str, ...] = ("final_result",),
) -> DataFrame:
    """Registration rows paired with the info row of the same exact enrolment key (text).

    Rows of either side without a partner are dropped.  Keeps the raw text
    dates plus the requested info columns (the outcome, or demographics for
    per-enrolment breakdowns).  Both sides grow with the data, so this is a
    shuffle join on the enrolment key.
    """
    info = student_info.select(*ENROL, *info_columns)
    return student_registration.join(info, ENROL, "inner")


def stage_registrations(student_registration: DataFrame, student_info: DataFrame) -> DataFrame:
    """registrations: dates from the registration export, outcome from the info export."""
    return match_registrations(student_registration, student_info).select(
        "id_student", "code_module", "code_presentation",
        strict_int(null_if_marker("date_registration")).alias("date_registration"),
        strict_int(null_if_marker("date_unregistration")).alias("date_unregistration"),
        "final_result",
    )


def stage_assessments(assessment_raw: DataFrame) -> DataFrame:
    """assessments: reordered; '?' to NULL and strict casts in date_due and weight."""
    return assessment_raw.select(
        "id_assessment", "code_module", "code_presentation", "assessment_type",
        strict_int(null_if_marker("date_due")).alias("date_due"),
        strict_decimal(null_if_marker("weight")).alias("weight"),
    )


def stage_student_assessments(student_assessment: DataFrame) -> DataFrame:
    """student_assessments: '?' to NULL and strict casts in date_submitted and score."""
    return student_assessment.select(
        "id_assessment", "id_student",
        strict_int(null_if_marker("date_submitted")).alias("date_submitted"),
        F.col("is_banked").cast("int").alias("is_banked"),
        strict_decimal(null_if_marker("score")).alias("score"),
    )


def stage_interactions(student_vle: DataFrame) -> DataFrame:
    """vle_interactions: every row kept (repeats too), columns in table order."""
    return student_vle.select(
        "id_student", "code_module", "code_presentation", "id_site", "activity_date",
        "sum_click",
    )


@dataclass(frozen=True)
class Tables:
    """The six typed tables (lazy DataFrames)."""

    courses: DataFrame
    students: DataFrame
    registrations: DataFrame
    assessments: DataFrame
    student_assessments: DataFrame
    vle_interactions: DataFrame
    # The extract the typed tables were staged from, for reports that need
    # raw text (per-enrolment demographics, profiles); None for stored tables.
    raw: RawTables | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TYPED_TABLES}

    def replace(self, **tables: DataFrame) -> "Tables":
        return Tables(**{**self.as_dict(), **tables}, raw=self.raw)


def stage_all(raw: RawTables) -> Tables:
    """Typed views of a raw extract, without checks (see plans.loading for checked loads)."""
    return Tables(
        courses=stage_courses(raw.courses),
        students=stage_students(raw.student_info),
        registrations=stage_registrations(raw.student_registration, raw.student_info),
        assessments=stage_assessments(raw.assessment_raw),
        student_assessments=stage_student_assessments(raw.student_assessment),
        vle_interactions=stage_interactions(raw.student_vle),
        raw=raw,
    )
