"""The raw extract as delivered: six Parquet tables with a fixed schema.

Nothing is inferred: every read passes the declared schema, so a changed
export fails loudly instead of silently changing types.  Reads are lazy;
Catalyst pushes column pruning and filters into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coursepulse.schema import RAW_SCHEMAS, RAW_TABLES


def raw_table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table from ``source_dir`` (``<name>.parquet``), read with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(raw_table_path(source_dir, name))


@dataclass(frozen=True)
class RawTables:
    """The six raw tables of one extract."""

    courses: DataFrame
    assessment_raw: DataFrame
    student_info: DataFrame
    student_registration: DataFrame
    student_assessment: DataFrame
    student_vle: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}

    def replace(self, **tables: DataFrame) -> "RawTables":
        return RawTables(**{**self.as_dict(), **tables})


def read_raw(spark: SparkSession, source_dir: str) -> RawTables:
    """All six raw tables of the extract in ``source_dir``."""
    return RawTables(**{name: read_raw_table(spark, source_dir, name) for name in RAW_TABLES})
