"""Restricting the typed tables to one course run before any work is done.

Filters on the plain COURSE columns reach the Parquet scan (and prune
partitions of a stored click table), so a one-run report reads one run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.sources.staging import Tables

Course = tuple[str, str]
DEFAULT_COURSE: Course = ("DDD", "2013J")


def on_course(df: DataFrame, course: Course) -> DataFrame:
    module, presentation = course
    return df.where((F.col("code_module") == module) & (F.col("code_presentation") == presentation))


def scope_tables(t: Tables, course: Course | None) -> Tables:
    """The tables limited to ``course``; submissions follow their (filtered) assessments."""
    if course is None:
        return t
    return t.replace(
        courses=on_course(t.courses, course),
        registrations=on_course(t.registrations, course),
        assessments=on_course(t.assessments, course),
        vle_interactions=on_course(t.vle_interactions, course),
    )
