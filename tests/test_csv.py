"""The CSV reader returns the extract that was written, and fails on malformed rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from coursepulse.plans.loading import full_refresh_load, load_csv_export
from coursepulse.schema import RAW_SCHEMAS, TYPED_SCHEMAS, TYPED_TABLES
from coursepulse.sources.csv import CSV_FILES, read_csv_table, read_raw_csv, write_raw_csv
from coursepulse.sources.store import TableStore
from tests.edge_data import edge_extract


def test_csv_round_trip(spark):
    raw = edge_extract(spark)
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    write_raw_csv(raw, folder)
    back = read_raw_csv(spark, folder)
    for name, df in raw.as_dict().items():
        got = back.as_dict()[name]
        assert got.columns == df.columns
        assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_quoted_fields_and_question_marks(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "courses.csv")
    with open(path, "w") as f:
        f.write('code_module,code_presentation,length_days\n"A""A",2013J,200\n?,2014B,240\n')
    rows = sorted(tuple(r) for r in read_csv_table(spark, path, "courses").collect())
    assert rows == [("?", "2014B", 240), ('A"A', "2013J", 200)]


def test_malformed_number_fails(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "courses.csv")
    with open(path, "w") as f:
        f.write("code_module,code_presentation,length_days\nAAA,2013J,long\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, "courses").collect()


def test_quoted_empty_field_is_text_and_empty_field_is_null(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "courses.csv")
    with open(path, "w") as f:
        f.write('code_module,code_presentation,length_days\n"",2013J,200\n,2014B,240\n')
    rows = {r.code_presentation: r.code_module for r in read_csv_table(spark, path, "courses").collect()}
    assert rows == {"2013J": "", "2014B": None}


def test_short_row_fails_even_if_its_missing_field_is_not_read(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "courses.csv")
    with open(path, "w") as f:
        f.write("code_module,code_presentation,length_days\nAAA,2013J\n")
    with pytest.raises(Exception):
        read_csv_table(spark, path, "courses").select("code_module").collect()


# Made up for the test: texts that a careless reader or writer would change.
HARD_TEXTS = ["a,b", '"', '"q" said', "line\nbreak", "cr\r\nlf\r", "  outer\t", "", None, "?", "\\", 'a\\"b', "#no comment", '"\n', "\\N", "null"]


def test_hard_texts_come_back_unchanged(spark):
    info = [("DDD", "2013J", k, "F", text, text, "?", "35", 0, 60, "N", text) for k, text in enumerate(HARD_TEXTS)]
    raw = edge_extract(spark).replace(student_info=spark.createDataFrame(info, RAW_SCHEMAS["student_info"]))
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "export")
    write_raw_csv(raw, folder)
    assert sorted(map(tuple, read_raw_csv(spark, folder).student_info.collect()), key=lambda r: r[2]) == info


def test_csv_load_stores_what_a_load_of_the_extract_stores(spark):
    raw, folder = edge_extract(spark), tempfile.mkdtemp(prefix="csv-")
    write_raw_csv(raw, f"{folder}/export")
    given, loaded = TableStore(spark, f"{folder}/given"), TableStore(spark, f"{folder}/loaded")
    full_refresh_load(spark, raw, given)
    for _ in range(2):
        figures = {r.table_name: (r.row_count, r.missing_values) for r in load_csv_export(spark, f"{folder}/export", loaded).collect()}
        for name in TYPED_TABLES:
            one, two = (sorted(map(tuple, s.read(name, TYPED_SCHEMAS[name]).collect()), key=str) for s in (given, loaded))
            assert one == two and figures[name][0] == len(one)
    # Learner 5 has no registration day, seven of nine registrations no withdrawal day, and one learner no result.
    assert figures["registrations"] == (9, 1 + 7 + 1) and figures["students"] == (8, 0)


@pytest.mark.parametrize("line", ["10,1,20,0", "10,1,20,0,55,0"])
def test_short_and_long_lines_stop_the_load_before_any_write(spark, line):
    folder = tempfile.mkdtemp(prefix="csv-")
    write_raw_csv(edge_extract(spark), f"{folder}/export")
    store = TableStore(spark, f"{folder}/store")
    load_csv_export(spark, f"{folder}/export", store)
    before = {name: store.current(name) for name in TYPED_TABLES}
    with open(f"{folder}/export/{CSV_FILES['student_assessment']}/more.csv", "w") as f:
        f.write(f"id_assessment,id_student,date_submitted,is_banked,score\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        load_csv_export(spark, f"{folder}/export", store)
    assert {name: store.current(name) for name in TYPED_TABLES} == before
    assert len(os.listdir(f"{folder}/store/students")) == 1
