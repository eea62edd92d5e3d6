"""Streaming jobs: several batches, a stop and restart, late rows, and rejected rows."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coursepulse.plans import activity, engagement, risk
from coursepulse.sources.raw import read_raw
from coursepulse.sources.staging import stage_all
from coursepulse.streaming import clicks
from tests.conftest import sorted_rows


def _write_parts(spark, df, folder, parts, start=0):
    """Split ``df`` into ``parts`` files named student_vle-<n>.parquet in ``folder``."""
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed=7)):
        tmp = os.path.join(folder, f"_tmp{start + i}")
        piece.coalesce(1).write.parquet(tmp)
        name = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        os.rename(os.path.join(tmp, name), os.path.join(folder, f"student_vle-{start + i:03d}.parquet"))


@pytest.fixture(scope="module")
def extract(spark, odd):
    raw = read_raw(spark, odd)
    return raw, stage_all(raw)


def _landing(spark, raw, first_parts=3, later_parts=2):
    """A landing folder with the click log split in two waves; late rows (early days) come last."""
    folder = tempfile.mkdtemp(prefix="landing-")
    vle = raw.student_vle
    late = vle.where(F.col("activity_date") < 10)
    _write_parts(spark, vle.where(F.col("activity_date") >= 10), folder, first_parts)
    return folder, late, later_parts


def _run_in_two_waves(spark, raw, start):
    folder, late, later_parts = _landing(spark, raw)
    out = tempfile.mkdtemp(prefix="stream-out-")
    root, ckpt = os.path.join(out, "result"), os.path.join(out, "ckpt")
    src = os.path.join(folder, "student_vle*.parquet")
    clicks.run_to_end(start(src, root, ckpt))
    # the stream stops; more (late) rows land; it restarts from its checkpoint
    _write_parts(spark, late, folder, later_parts, start=100)
    clicks.run_to_end(start(src, root, ckpt))
    # a restart with nothing new must not change anything
    clicks.run_to_end(start(src, root, ckpt))
    return root


def test_daily_activity_stream_equals_batch(spark, extract):
    raw, t = extract
    root = _run_in_two_waves(
        spark, raw, lambda s, r, c: clicks.start_daily_activity(spark, s, r, c, max_files_per_trigger=1)
    )
    got = clicks.daily_activity_result(spark, root).collect()
    want = activity.daily_course_activity(t.vle_interactions).collect()
    assert sorted_rows(got) == sorted_rows(want)


def test_early_engagement_stream_equals_batch(spark, extract):
    raw, t = extract
    root = _run_in_two_waves(
        spark, raw, lambda s, r, c: clicks.start_early_engagement(spark, s, r, c, max_files_per_trigger=2)
    )
    got = clicks.early_engagement_result(spark, root, t.registrations).collect()
    assert sorted_rows(got) == sorted_rows(engagement.early_engagement(t).collect())


def test_risk_stream_equals_batch(spark, extract):
    raw, t = extract
    root = _run_in_two_waves(
        spark, raw, lambda s, r, c: clicks.start_risk_features(spark, s, r, c, max_files_per_trigger=1)
    )
    got = clicks.risk_scores_result(spark, root, t).collect()
    assert sorted_rows(got) == sorted_rows(risk.risk_scores(t).collect())


def test_append_keeps_exact_multiset(spark, sf001):
    raw = read_raw(spark, sf001)
    t = stage_all(raw)
    root = _run_in_two_waves(
        spark, raw,
        lambda s, r, c: clicks.start_append_interactions(spark, s, t.courses, r, c, max_files_per_trigger=1),
    )
    got = clicks.appended_interactions(spark, root)
    want = t.vle_interactions
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_append_rejects_unknown_course_before_writing(spark, extract):
    raw, t = extract
    folder = tempfile.mkdtemp(prefix="landing-")
    # a made-up row for a course run that does not exist
    bad = raw.student_vle.limit(5).withColumn("code_module", F.lit("ZZZ"))
    _write_parts(spark, bad, folder, 1)
    out = tempfile.mkdtemp(prefix="stream-out-")
    table = os.path.join(out, "table")
    q = clicks.start_append_interactions(
        spark, os.path.join(folder, "student_vle*.parquet"), t.courses, table, os.path.join(out, "ckpt")
    )
    with pytest.raises(Exception):
        clicks.run_to_end(q)
    assert not os.path.exists(os.path.join(table, "_spark_metadata", "0"))


def test_append_rejects_odd_extract(spark, extract):
    raw, t = extract
    # the odd extract holds click rows of a course run that is not in courses
    folder, _, _ = _landing(spark, raw, first_parts=1)
    out = tempfile.mkdtemp(prefix="stream-out-")
    q = clicks.start_append_interactions(
        spark, os.path.join(folder, "student_vle*.parquet"), t.courses, os.path.join(out, "t"),
        os.path.join(out, "ckpt"),
    )
    from coursepulse.operators.checks import RULE_BROKEN

    with pytest.raises(Exception, match=RULE_BROKEN):
        clicks.run_to_end(q)
