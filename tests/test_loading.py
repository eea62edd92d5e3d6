"""Checked loads: round trip, casts, rejections, reruns and all-or-nothing refresh."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from coursepulse.operators.checks import LoadRejected
from coursepulse.plans import loading
from coursepulse.schema import RAW_SCHEMAS, TYPED_SCHEMAS
from coursepulse.sources.staging import stage_all
from coursepulse.sources.store import TableStore
from tests.edge_data import edge_extract


def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    return edge_extract(spark)


def test_full_refresh_round_trip(spark, raw):
    s = store(spark)
    counts = {r.table_name: r.row_count for r in loading.full_refresh_load(spark, raw, s).collect()}
    t = stage_all(raw)
    for name, df in t.as_dict().items():
        stored = s.read(name, TYPED_SCHEMAS[name])
        assert stored.columns == TYPED_SCHEMAS[name].fieldNames()
        assert rows_of(stored) == rows_of(df)
        assert counts[name] == df.count()
    # rerun gives identical tables
    loading.full_refresh_load(spark, raw, s)
    for name, df in t.as_dict().items():
        assert rows_of(s.read(name, TYPED_SCHEMAS[name])) == rows_of(df)


def test_score_text_rounds_half_away_from_zero(spark, raw):
    subs = spark.createDataFrame([(10, 1, "20", 0, "12.5"), (10, 2, "20", 0, "12.345")], RAW_SCHEMAS["student_assessment"])
    got = loading.load_table(spark, raw.replace(student_assessment=subs), store(spark), "student_assessments")
    assert sorted(r.score for r in got.collect()) == [Decimal("12.35"), Decimal("12.50")]


def _rejected(spark, raw, name, **changes):
    s = store(spark)
    with pytest.raises(LoadRejected):
        loading.load_table(spark, raw.replace(**changes), s, name)
    assert s.current(name) is None


def test_rejects_overflowing_score(spark, raw):
    subs = spark.createDataFrame([(10, 1, "20", 0, "1000")], RAW_SCHEMAS["student_assessment"])
    _rejected(spark, raw, "student_assessments", student_assessment=subs)


def test_rejects_missing_banked_flag(spark, raw):
    subs = spark.createDataFrame([(10, 1, "20", None, "50")], RAW_SCHEMAS["student_assessment"])
    _rejected(spark, raw, "student_assessments", student_assessment=subs)


def test_rejects_repeated_submission_key(spark, raw):
    subs = spark.createDataFrame([(10, 1, "20", 0, "50"), (10, 1, "21", 0, "60")], RAW_SCHEMAS["student_assessment"])
    _rejected(spark, raw, "student_assessments", student_assessment=subs)


def test_rejects_bad_number_text(spark, raw):
    a = raw.assessment_raw.withColumn("date_due", F.when(F.col("id_assessment") == 10, "soon").otherwise(F.col("date_due")))
    _rejected(spark, raw, "assessments", assessment_raw=a)


@pytest.mark.parametrize("text", [" 12 ", "12\n", "1 2", "", "12.5"])
def test_rejects_padded_and_malformed_whole_numbers(spark, raw, text):
    row = spark.createDataFrame([("DDD", "2013J", 10, "TMA", text, "20")], RAW_SCHEMAS["assessment_raw"])
    _rejected(spark, raw, "assessments", assessment_raw=row)
    with pytest.raises(Exception, match="not a valid int"):
        stage_all(raw.replace(assessment_raw=row)).assessments.collect()


def test_no_file_is_written_when_a_click_row_breaks_a_rule(spark, raw):
    clicks = spark.createDataFrame([("DDD", "1999B", 1, 1, 1, 1)], RAW_SCHEMAS["student_vle"])
    folder = tempfile.mkdtemp(prefix="store-")
    with pytest.raises(LoadRejected):
        loading.full_refresh_load(spark, raw.replace(student_vle=clicks), TableStore(spark, folder))
    assert os.listdir(folder) == []


def test_rejects_wide_gender(spark, raw):
    info = raw.student_info.withColumn("gender", F.lit("XY"))
    _rejected(spark, raw, "students", student_info=info)


def test_rejects_missing_clicks(spark, raw):
    vle = raw.student_vle.withColumn("sum_click", F.when(F.col("activity_date") == 3, None).otherwise(F.col("sum_click")))
    _rejected(spark, raw, "vle_interactions", student_vle=vle)


def test_rejects_click_for_unknown_course(spark, raw):
    vle = raw.student_vle.unionByName(raw.student_vle.limit(1).withColumn("code_module", F.lit("ZZZ")))
    _rejected(spark, raw, "vle_interactions", student_vle=vle)


def test_keeps_unknown_clickers_and_repeats(spark, raw):
    vle = raw.student_vle.unionByName(raw.student_vle.limit(3))
    got = loading.load_table(spark, raw.replace(student_vle=vle), store(spark), "vle_interactions")
    assert got.count() == vle.count()
    assert got.where("id_student = 99").count() == 2


def test_question_mark_region_is_text_and_imd_band_is_null(spark, raw):
    info = raw.student_info.withColumn("region", F.lit("?")).withColumn("imd_band", F.lit("?"))
    got = loading.load_table(spark, raw.replace(student_info=info), store(spark), "students").collect()
    assert {r.region for r in got} == {"?"} and {r.imd_band for r in got} == {None}


def test_one_student_row_two_registrations(spark, raw):
    s = store(spark)
    students = loading.load_table(spark, raw, s, "students")
    assert students.where("id_student = 1").count() == 1
    assert students.where("id_student = 1").first().age_band == "under 35"  # the earliest run's row
    regs = loading.load_table(spark, raw, s, "registrations")
    assert regs.where("id_student = 1").count() == 2


def test_registration_without_info_is_dropped(spark, raw):
    reg = raw.student_registration.unionByName(
        spark.createDataFrame([("DDD", "2013J", 500, "-3", "?")], RAW_SCHEMAS["student_registration"])
    )
    got = loading.load_table(spark, raw.replace(student_registration=reg), store(spark), "registrations")
    assert got.where("id_student = 500").count() == 0


def test_failed_refresh_keeps_previous_tables(spark, raw):
    s = store(spark)
    loading.full_refresh_load(spark, raw, s)
    before = {n: rows_of(s.read(n, TYPED_SCHEMAS[n])) for n in TYPED_SCHEMAS}
    bad = raw.replace(student_info=raw.student_info.withColumn("gender", F.lit("XY")))
    with pytest.raises(LoadRejected):
        loading.full_refresh_load(spark, bad, s)
    assert {n: rows_of(s.read(n, TYPED_SCHEMAS[n])) for n in TYPED_SCHEMAS} == before


def test_reload_without_a_course_drops_its_rows(spark, raw):
    s = store(spark)
    loading.full_refresh_load(spark, raw, s)
    keep = F.col("code_presentation") != "2014J"
    smaller = raw.replace(
        courses=raw.courses.where(keep), student_info=raw.student_info.where(keep),
        student_registration=raw.student_registration.where(keep),
    )
    loading.full_refresh_load(spark, smaller, s)
    assert s.read("courses", TYPED_SCHEMAS["courses"]).where(~keep).count() == 0
    assert s.read("registrations", TYPED_SCHEMAS["registrations"]).where(~keep).count() == 0


def test_click_table_is_partitioned_by_course_run(spark, raw):
    import os

    s = store(spark)
    loading.full_refresh_load(spark, raw, s)
    version = s.current("vle_interactions")[0]
    folder = os.path.join(s.root, "vle_interactions", f"v{version}")
    assert any(d.startswith("code_module=") for d in os.listdir(folder))


def test_click_log_rules_from_one_pass_match_separate_checks(spark, raw):
    from coursepulse.operators import checks

    first = raw.student_vle.limit(1)
    vle = raw.student_vle.unionByName(first.withColumn("code_module", F.lit(None).cast("string"))).unionByName(
        first.withColumn("code_module", F.lit("ABCDEFGHIJK"))
    ).unionByName(first.withColumn("code_module", F.lit("ZZZ"))).unionByName(
        first.withColumn("id_site", F.lit(None).cast("bigint"))
    )
    t = stage_all(raw.replace(student_vle=vle))
    got = sorted(checks.table_problems(spark, t, t.raw, "vle_interactions"))
    nulls = checks.not_null_counts(t.vle_interactions, "vle_interactions", checks.REQUIRED_COLUMNS["vle_interactions"])
    want = [f"NULL vle_interactions {r['column_name']}: {r['null_rows']} rows" for r in nulls.collect() if r["null_rows"]]
    widths = checks.bound_counts(t, t.raw, "vle_interactions")
    want += [f"bad value vle_interactions {r['column_name']}: {r['bad_rows']} rows" for r in widths.collect() if r["bad_rows"]]
    orphans = checks.orphan_counts(t.vle_interactions, t.courses, ["code_module", "code_presentation"], "vle_interactions->courses")
    want += [f"orphan {r['relationship']}: {r['orphan_rows']} rows" for r in orphans.collect() if r["orphan_rows"]]
    assert got == sorted(want)
    assert "orphan vle_interactions->courses: 2 rows" in got
    assert "NULL vle_interactions code_module: 1 rows" in got


def test_refresh_failing_on_a_click_row_keeps_previous_tables(spark, raw):
    s = store(spark)
    loading.full_refresh_load(spark, raw, s)
    before = {n: rows_of(s.read(n, TYPED_SCHEMAS[n])) for n in TYPED_SCHEMAS}
    vle = raw.student_vle.unionByName(raw.student_vle.limit(1).withColumn("sum_click", F.lit(None).cast("int")))
    with pytest.raises(LoadRejected, match="NULL vle_interactions sum_click: 1 rows"):
        loading.full_refresh_load(spark, raw.replace(student_vle=vle), s)
    assert {n: rows_of(s.read(n, TYPED_SCHEMAS[n])) for n in TYPED_SCHEMAS} == before


def test_loads_that_run_together_all_succeed(spark, raw):
    s, t = store(spark), stage_all(raw).as_dict()
    with ThreadPoolExecutor(len(t)) as pool:
        loads = {n: pool.submit(loading.load_table, spark, raw, s, n) for n in t}
        for name, load in loads.items():
            assert rows_of(load.result()) == rows_of(t[name])


def test_empty_click_log_is_stored_as_an_empty_table(spark, raw):
    empty = raw.replace(student_vle=raw.student_vle.limit(0))
    assert loading.load_table(spark, empty, store(spark), "vle_interactions").count() == 0
