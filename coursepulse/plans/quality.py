"""Data-quality reports on the extract: stray clicks, copies, spans, orphans, profiles.

These report and never fail; the loaders' own rules live in
``coursepulse.operators.checks``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.exact import count_if
from coursepulse.operators.relational import unpivot_columns
from coursepulse.schema import COURSE, DEMOGRAPHIC_COLUMNS, ENROL, MISSING_MARKER
from coursepulse.sources.raw import RawTables
from coursepulse.sources.staging import Tables


def unregistered_clickers(t: Tables, student_info: DataFrame) -> DataFrame:
    """Per run: click rows, learners and clicks of learners without a registration on that run.

    unknown_learners are those with no learner record (info row) at all.
    Rows are reduced per enrolment before meeting the registration side.
    """
    per = t.vle_interactions.groupBy(*ENROL).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("sum_click").alias("clicks")
    )
    stray = per.join(t.registrations.select(*ENROL), ENROL, "left_anti")
    known = student_info.select("id_student").distinct().withColumn("known", F.lit(True))
    return (
        stray.join(known, "id_student", "left")
        .groupBy(*COURSE)
        .agg(
            F.sum("rows").cast("bigint").alias("rows"),
            F.count(F.lit(1)).cast("bigint").alias("learners"),
            F.sum("clicks").cast("bigint").alias("clicks"),
            count_if(F.col("known").isNull()).alias("unknown_learners"),
        )
    )


def duplicate_interactions(vle: DataFrame) -> DataFrame:
    """Per run: rows, distinct rows, extra copies, repeated tuples and the clicks of the copies.

    Copies are counted per whole-row tuple with partial aggregation, so a
    tuple repeated a very large number of times is combined map-side.
    """
    cols = list(vle.columns)
    tuples = vle.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return tuples.groupBy(*COURSE).agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("extra_copies"),
        count_if(F.col("copies") > 1).alias("repeated_tuples"),
        F.sum((F.col("copies") - 1) * F.col("sum_click")).cast("bigint").alias("extra_clicks"),
    )


def activity_outside_enrolment(t: Tables) -> DataFrame:
    """Per run: click rows of registered learners before registration, after withdrawal, after the end, before the start."""
    d = F.col("activity_date")
    per = t.vle_interactions.groupBy(*ENROL, "activity_date").agg(F.count(F.lit(1)).alias("n"))
    regs = t.registrations.select(*ENROL, "date_registration", "date_unregistration")
    runs = t.courses.select(*COURSE, "length_days")
    joined = per.join(regs, ENROL, "inner").join(runs, COURSE, "left")

    def rows_where(cond):
        return F.sum(F.when(cond, F.col("n")).otherwise(0)).cast("bigint")

    return joined.groupBy(*COURSE).agg(
        F.sum("n").cast("bigint").alias("registered_rows"),
        rows_where(d < F.col("date_registration")).alias("before_registration"),
        rows_where(d > F.col("date_unregistration")).alias("after_withdrawal"),
        rows_where(d > F.col("length_days")).alias("after_run_end"),
        rows_where(d < 0).alias("before_start"),
    )


def submissions_without_enrolment(t: Tables) -> DataFrame:
    """Submissions whose learner is not registered on the assessment's run."""
    a = t.assessments.select("id_assessment", *COURSE)
    subs = t.student_assessments.join(a, "id_assessment", "inner")
    return subs.join(t.registrations.select(*ENROL), ENROL, "left_anti").select(
        "id_assessment", "id_student", *COURSE, "date_submitted", "score"
    )


def _column_profile(df: DataFrame, table: str, column: str, is_text: bool) -> DataFrame:
    """The profile row of one column, from its distinct values and their counts."""
    value = F.col("value")
    missing = value.isNull() | (value == MISSING_MARKER) if is_text else value.isNull()
    length = F.length("value") if is_text else F.lit(None).cast("int")
    total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("bigint")
    return df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")).agg(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        total("n").alias("rows"),
        total(F.when(missing, F.col("n"))).alias("missing"),
        F.count("value").cast("bigint").alias("distinct_values"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
    )


def table_profile(raw: RawTables) -> DataFrame:
    """Per raw column: rows, missing (NULL or '?' text), distinct non-NULL values, text lengths.

    Each column is counted on its own, so the scans read every column once and
    an empty table still has a row per column.
    """
    parts = [
        _column_profile(df, name, field.name, field.dataType.typeName() == "string")
        for name, df in raw.as_dict().items()
        for field in df.schema.fields
    ]
    return reduce(DataFrame.unionByName, parts)


def demographic_conflicts(student_info: DataFrame) -> DataFrame:
    """Learners whose info rows disagree on a demographic column: distinct values and row count."""
    rows = student_info.groupBy("id_student").agg(F.count(F.lit(1)).cast("bigint").alias("info_rows"))
    long = unpivot_columns(student_info, ["id_student"], DEMOGRAPHIC_COLUMNS, "column_name", "value")
    vals = (
        long.select("id_student", "column_name", "value").distinct()
        .groupBy("id_student", "column_name")
        .agg(F.count("value").cast("bigint").alias("values"))
        .where(F.col("values") > 1)
    )
    return vals.join(rows, "id_student", "inner").select("id_student", "column_name", "values", "info_rows")
