"""Reading the export in its original CSV form.

Fields bind by position, in the column order of the raw schema; the header
row is skipped, not used for names.  The reader is strict: a row with too few or
too many fields or a malformed number fails the read (FAILFAST), whichever columns a query uses.  Text may
hold commas, doubled quotes, line breaks and outer blanks, and comes back as it was written.  Only an
empty field without quotes is NULL; the '?' marker stays text and
reaches the staging rules unchanged, which decide per column what it means.

As a quoted line break can be anywhere, Spark reads each file in one task.  A large table should
come as a folder of part files, as ``write_raw_csv`` writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coursepulse.schema import RAW_SCHEMAS
from coursepulse.sources.raw import RawTables

# File names of the original export, per raw table.
CSV_FILES = {
    "courses": "courses.csv",
    "assessment_raw": "assessments.csv",
    "student_info": "studentInfo.csv",
    "student_registration": "studentRegistration.csv",
    "student_assessment": "studentAssessment.csv",
    "student_vle": "studentVle.csv",
}

# What an empty field is read as before it becomes NULL; a quoted empty field is an empty text.
NO_VALUE = "\u0001none\u0001"


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One raw table from a CSV file (or folder of files) with a header row."""
    return (
        spark.read.schema(RAW_SCHEMAS[name])
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("nullValue", NO_VALUE)
        .option("columnPruning", False)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .csv(path)
    )


def read_raw_csv(spark: SparkSession, folder: str, files: dict[str, str] | None = None) -> RawTables:
    """The six raw tables from the export's CSV files in ``folder``."""
    files = files or CSV_FILES
    return RawTables(**{n: read_csv_table(spark, f"{folder.rstrip('/')}/{files[n]}", n) for n in RAW_SCHEMAS})


def write_raw_csv(raw: RawTables, folder: str, files: dict[str, str] | None = None) -> None:
    """Write an extract in the CSV layout, as one folder of part files per file name."""
    files = files or CSV_FILES
    for name, df in raw.as_dict().items():
        (
            df.write.mode("errorifexists")
            .option("header", True)
            .option("escape", '"')
            .option("nullValue", "")
            .option("emptyValue", '""')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(f"{folder.rstrip('/')}/{files[name]}")
        )
