"""Checked loads of the six typed tables into the table store, and the report suite.

A load stages the raw extract (see ``sources.staging``), checks the rows it
would write against the table's rules, and only then commits a new version
to the store.  The full refresh checks all six tables before writing any
of them and commits them together, so a failed run leaves every table as
it was and a rerun yields identical tables.  The click table is stored
partitioned by course run, so one-run reports prune to one folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.functions.exact import count_if
from coursepulse.operators.checks import require_valid
from coursepulse.schema import COURSE, TYPED_SCHEMAS, TYPED_TABLES
from coursepulse.sources.csv import read_raw_csv
from coursepulse.sources.raw import RawTables
from coursepulse.sources.staging import Tables, stage_all
from coursepulse.sources.store import TableStore

PARTITIONING = {"vle_interactions": COURSE}

# Tables a loader's reference checks need beside its own (parents of its references).
_DEPENDS = {
    "courses": [],
    "students": [],
    "registrations": ["courses", "students"],
    "assessments": ["courses"],
    "student_assessments": ["assessments", "students"],
    "vle_interactions": ["courses"],
}


def load_tables(spark: SparkSession, raw: RawTables, store: TableStore, names: Sequence[str], version: str | None = None) -> dict[str, int]:
    """Check the typed rows of ``names`` in one job, then commit them as one version.

    No file is written before every table has passed.  The check of the click
    log is one aggregate over the columns that have rules.
    """
    t = stage_all(raw)
    require_valid(spark, t, raw, names)
    tables = t.as_dict()
    return store.commit({n: tables[n] for n in names}, {n: PARTITIONING[n] for n in names if n in PARTITIONING}, version)


def load_table(spark: SparkSession, raw: RawTables, store: TableStore, name: str) -> DataFrame:
    """Load one typed table and return the version that this load stored."""
    version = store.new_version()
    load_tables(spark, raw, store, [name], version)
    return store.read(name, TYPED_SCHEMAS[name], version)


def full_refresh_load(spark: SparkSession, raw: RawTables, store: TableStore, version: str | None = None) -> DataFrame:
    """Replace all six typed tables; returns (table_name, row_count) of the rows written."""
    counts = load_tables(spark, raw, store, TYPED_TABLES, version)
    schema = T.StructType([
        T.StructField("table_name", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ])
    return spark.createDataFrame([(n, counts[n]) for n in TYPED_TABLES], schema)


#: Columns that may well be missing and say nothing about the quality of an export.
OFTEN_MISSING = {"imd_band"}


def load_csv_export(spark: SparkSession, folder: str, store: TableStore) -> DataFrame:
    """Replace all six typed tables from the export's CSV files in ``folder``.

    All rules of ``full_refresh_load`` hold.  A line with too few or too many fields fails the job
    while the tables are checked, so nothing is written and the earlier tables stay.  Returns
    ``table_name, row_count, missing_values`` of the stored rows; ``imd_band`` doesn't count as missing.
    """
    version = store.new_version()
    load_tables(spark, read_raw_csv(spark, folder), store, TYPED_TABLES, version)
    parts = []
    for name in TYPED_TABLES:
        missing = [count_if(F.col(c).isNull()) for c in TYPED_SCHEMAS[name].fieldNames() if c not in OFTEN_MISSING]
        rows = store.read(name, TYPED_SCHEMAS[name], version)
        parts.append(rows.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"), sum(missing, F.lit(0)).alias("missing_values")))
    return reduce(DataFrame.union, parts)


def stored_tables(store: TableStore, version: str | None = None) -> Tables:
    """The six typed tables of one full refresh, or the newest of each at this moment.

    The tables stay the same for whoever holds them: a refresh that ends later writes new versions.
    """
    versions = dict.fromkeys(TYPED_TABLES, version) if version else store.versions()
    return Tables(**{n: store.read(n, TYPED_SCHEMAS[n], versions.get(n)) for n in TYPED_TABLES})


REPORTS = ("early_engagement", "completion_funnel", "cohort_retention", "at_risk_learners", "risk_validation")


def report_suite(spark: SparkSession, raw: RawTables, store: TableStore) -> DataFrame:
    """Reload all tables, then build and store the five standard reports from the stored tables.

    If the load is rejected nothing is written and the error propagates.
    Reports are committed together as one new version of each report.
    """
    from coursepulse.plans import engagement, funnel, retention, risk

    version = store.new_version()
    full_refresh_load(spark, raw, store, version)
    t = stored_tables(store, version)
    reports = {
        "early_engagement": engagement.early_engagement(t),
        "completion_funnel": funnel.completion_funnel(t),
        "cohort_retention": retention.cohort_retention(t),
        "at_risk_learners": risk.at_risk_learners(t),
        "risk_validation": risk.risk_validation(t),
    }
    counts = store.commit({f"report_{n}": df for n, df in reports.items()})
    schema = T.StructType([
        T.StructField("report_name", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ])
    return spark.createDataFrame([(n, counts[f"report_{n}"]) for n in REPORTS], schema)
