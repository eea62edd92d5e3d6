"""All standard reports of one course run in one table, made from the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.plans import engagement, funnel, retention, risk
from coursepulse.plans.loading import full_refresh_load, stored_tables
from coursepulse.plans.scope import DEFAULT_COURSE, Course, scope_tables
from coursepulse.sources.raw import RawTables
from coursepulse.sources.staging import Tables
from coursepulse.sources.store import TableStore


def _figures(name: str, report: DataFrame, line: str | None) -> DataFrame:
    """One row for every number of ``report``: ``report, line, measure, value``; column ``line`` names its rows."""
    numbers = [f.name for f in report.schema if isinstance(f.dataType, T.NumericType) and f.name != line]
    label = F.col(line).cast("string") if line else F.lit("")
    wide = report.select(F.lit(name).alias("report"), label.alias("line"), *(F.col(c).cast("double").alias(c) for c in numbers))
    return wide.unpivot(["report", "line"], numbers, "measure", "value")


def run_figures(t: Tables, course: Course = DEFAULT_COURSE, as_of: int = 150, k: int = 25) -> DataFrame:
    """Every figure of the five standard reports of ``course``; NULL figures keep their rows.

    Only this run's clicks are read.  A run without registrations has no rows.
    """
    run = scope_tables(t, course)
    return reduce(DataFrame.union, [
        _figures("early_engagement", engagement.early_engagement(run), None),
        _figures("completion_funnel", funnel.completion_funnel(run, course), "stage"),
        _figures("cohort_retention_by_course", retention.cohort_retention_by_course(run), "cohort"),
        _figures("at_risk_learners", risk.at_risk_learners(run, course, as_of, k), "id_student"),
        _figures("risk_validation", risk.risk_validation(run, course, as_of), "risk_band"),
    ])


def course_run_briefing(
    spark: SparkSession, raw: RawTables | None, store: TableStore, course: Course = DEFAULT_COURSE, as_of: int = 150, k: int = 25
) -> DataFrame:
    """Load ``raw`` and brief on ``course`` from the tables just stored; without ``raw``, from those stored before.

    All reports read the same versions, even if another load ends before the result is used.
    """
    version = None
    if raw is not None:
        version = store.new_version()
        full_refresh_load(spark, raw, store, version)
    return run_figures(stored_tables(store, version), course, as_of, k)
