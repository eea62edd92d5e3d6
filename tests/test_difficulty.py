"""Assessment difficulty, repeated attempts and kinds of material, with answers worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from coursepulse.plans import activity, assessment, outcomes
from coursepulse.schema import TYPED_SCHEMAS
from coursepulse.sources.staging import stage_all
from tests.edge_data import edge_extract

REGISTRATION = "code_module string, code_presentation string, id_student long, date_unregistration int, final_result string"


def rows_of(df):
    return {tuple(r) for r in df.collect()}


def test_difficulty_counts_withdrawals_after_the_due_day(spark):
    t = stage_all(edge_extract(spark))
    registrations = spark.createDataFrame(
        [("AAA", "2013J", 1, None, "Pass"), ("AAA", "2013J", 2, 20, "Withdrawn"), ("AAA", "2013J", 3, 48, "Withdrawn"), ("AAA", "2013J", 4, 49, "Withdrawn")],
        REGISTRATION,
    )
    assessments = spark.createDataFrame(
        [(1, "AAA", "2013J", "TMA", 20), (2, "AAA", "2013J", "Exam", None)],
        "id_assessment long, code_module string, code_presentation string, assessment_type string, date_due int",
    )
    scores = spark.createDataFrame([(1, 1, "50"), (1, 2, "60"), (1, 3, None)], "id_assessment long, id_student long, s string")
    scores = scores.withColumn("score", F.col("s").cast(TYPED_SCHEMAS["student_assessments"]["score"].dataType))
    t = t.replace(registrations=registrations, assessments=assessments, student_assessments=scores)
    assert rows_of(assessment.assessment_difficulty(t)) == {
        (1, "AAA", "2013J", "TMA", 20, 2, 55.0, 5.0, 3, 1, 33.3),
        (2, "AAA", "2013J", "Exam", None, 0, None, None, None, None, None),
    }


def test_only_the_first_two_attempts_at_a_module_count(spark):
    rows = [("A", "2013B", 1, None, "Fail"), ("A", "2014B", 1, None, "Fail"), ("A", "2013J", 1, None, "Pass")]
    rows += [("A", "2013B", 2, None, "Fail"), ("A", "2013J", 2, None, "Fail"), ("B", "2013B", 3, None, "Fail")]
    got = outcomes.repeat_attempt_outcomes(spark.createDataFrame(rows, REGISTRATION))
    assert rows_of(got) == {("A", "Fail", "Pass", 1, 50.0), ("A", "Fail", "Fail", 1, 50.0)}


def test_clicks_on_unlisted_materials_form_a_kind_of_their_own(spark):
    t = stage_all(edge_extract(spark))
    clicks = spark.createDataFrame(
        [("A", "2013J", 1, 7, 0, 3), ("A", "2013J", 1, 7, 0, 3), ("A", "2013J", 2, 8, 1, 1), ("A", "2013J", 2, 9, 1, 1)],
        "code_module string, code_presentation string, id_student long, id_site long, activity_date int, sum_click int",
    )
    t = t.replace(vle_interactions=clicks, registrations=spark.createDataFrame([("A", "2013J", 1, None, "Pass")], REGISTRATION))
    materials = spark.createDataFrame([(7, "quiz"), (8, "quiz")], "id_site long, activity_type string")
    assert rows_of(activity.material_type_engagement(t, materials)) == {
        ("A", "2013J", "quiz", 2, 7, 87.5, 2, 1, 100.0),
        ("A", "2013J", None, 1, 1, 12.5, 1, 0, None),
    }
