"""Column profiles of raw tables, worked out by hand."""

from __future__ import annotations

from coursepulse.plans import quality
from coursepulse.schema import RAW_SCHEMAS
from tests.edge_data import edge_extract


def test_profile_counts_missing_distinct_and_lengths(spark):
    raw = edge_extract(spark)
    rows = [("DDD", "2013J", 10, "TMA", "?", "20"), ("DDD", "2013J", 11, None, "?", "7.25"), ("DDD", "2013J", 11, "Exam", "125", "20")]
    raw = raw.replace(
        assessment_raw=spark.createDataFrame(rows, RAW_SCHEMAS["assessment_raw"]),
        student_vle=spark.createDataFrame([], RAW_SCHEMAS["student_vle"]),
    )
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in quality.table_profile(raw).collect()}
    assert len(got) == sum(len(df.columns) for df in raw.as_dict().values())
    kinds = RAW_SCHEMAS["assessment_raw"].fieldNames()
    assert [got["assessment_raw", c] for c in kinds] == [
        (3, 0, 1, 3, 3),
        (3, 0, 1, 5, 5),
        (3, 0, 2, None, None),
        (3, 1, 2, 3, 4),
        (3, 2, 2, 1, 3),
        (3, 0, 2, 2, 4),
    ]
    assert got["student_vle", "sum_click"] == (0, 0, 0, None, None)
    assert got["student_vle", "code_module"] == (0, 0, 0, None, None)
