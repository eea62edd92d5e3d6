"""Every analysis with reference SQL returns the same rows as that SQL.

The reference SQL runs on DuckDB over the raw tables; the Spark plan runs
on the same folder.  Both the regular extract and the odd extract (repeated
rows and keys, edge values) are checked.
"""

from __future__ import annotations

import pytest

from coursepulse import jobs
from coursepulse.plans.reference import reference_names, reference_sql
from tests.conftest import duckdb_rows, sorted_rows

NAMES = reference_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    from tests.conftest import data_root

    source = f"{data_root()}/{folder}"
    df = getattr(jobs, name)(spark, source)
    got = df.collect()
    cols, want = duckdb_rows(source, reference_sql(name))
    assert df.columns == cols
    assert len(got) > 0 or len(want) == 0
    assert sorted_rows(got) == sorted_rows(want)
