"""What intermediate tables leave on the disks, and what is kept of buckets.  All rows are made up for the tests."""

from __future__ import annotations

import os
import tempfile
import time
from itertools import combinations
from pathlib import Path

from pyspark.sql import functions as F

from coursepulse.llm import graph, shared


def _shuffle_files(spark) -> set[str]:
    folders = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return {str(f) for folder in folders.split(",") for f in Path(folder).glob("**/blockmgr-*/*/shuffle_*.data")}


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    rows = spark.range(5000).groupBy((F.col("id") % 700).alias("k")).count()
    before = _shuffle_files(spark)
    rows.write.parquet(str(tmp_path / "plain"))
    plain = _shuffle_files(spark)
    assert plain - before
    assert shared.written(rows).count() == 700
    # Spark deletes the files in the background; counting the rows leaves a single small file of its own.
    for _ in range(50):
        left = _shuffle_files(spark) - plain
        if len(left) <= 1:
            break
        time.sleep(0.2)
    assert len(left) <= 1
    assert spark.conf.get(shared.FREE_SHUFFLES) == "false"


def test_buckets_of_two_are_not_kept_for_the_second_comparison(spark, monkeypatch):
    buckets = {1: [1, 2], 2: [3, 4], 3: [5], 4: [6, 7, 8], 5: [1, 9, 9], 6: [8, 2]}
    rows = [(b << 20, i, True, i % 2) for b, ids in buckets.items() for i in ids]
    members = spark.createDataFrame(rows, "bucket long, id long, filed boolean, odd int")
    kept = []

    def written(df):
        table = shared.written(df)
        kept.append(table)
        return table

    monkeypatch.setattr(graph, "written", written)
    found = graph.link_within_buckets(members, lambda pairs: pairs.where("(a + b) % 3 > 0"), lambda a, b: a["odd"] != b["odd"], ["odd"])
    want = {p for ids in buckets.values() for p in combinations(sorted(set(ids)), 2) if sum(p) % 2 and sum(p) % 3}
    got = {tuple(r) for r in found.collect()}
    assert got <= want
    groups = {r["id"]: r["component"] for r in graph.connected_components(found).collect()}
    assert all(groups[a] == groups[b] for a, b in want)
    # Of the buckets of two, none can be linked but the pair (1, 2) and (3, 4), with one row each.
    assert kept[0].groupBy("bucket").count().where("count > 1").count() == 2
    assert kept[0].count() == 8


def _shuffled(spark, table, folder) -> int:
    """Bytes that writing ``table`` shuffles."""
    before = _shuffle_files(spark)
    table.write.parquet(str(folder))
    return sum(os.path.getsize(f) for f in _shuffle_files(spark) - before)


def test_chosen_texts_are_found_without_shuffling_the_others(spark, tmp_path):
    hashes = F.concat(*(F.sha2(F.concat(F.lit(str(k)), F.col("id").cast("string")), 512) for k in range(8)))
    texts = spark.range(4000).select("id", hashes.alias("text"))
    texts = shared.written(texts.union(spark.createDataFrame([(None, "no id")], "id long, text string")))
    ids = spark.range(0, 5000, 100).union(spark.range(100))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = _shuffled(spark, shared.rows_among(texts, "id", ids), tmp_path / "chosen")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    found = spark.read.parquet(str(tmp_path / "chosen"))
    assert sorted(r["id"] for r in found.collect()) == [*range(100), *range(100, 4000, 100)]
    # All texts have 4 MB, the chosen ones 0.14 MB.
    assert shuffled < 1_000_000


def test_rows_that_occur_once_are_not_shuffled(spark, tmp_path):
    hashes = F.concat(*(F.sha2(F.concat(F.lit(str(k)), F.col("id").cast("string")), 512) for k in range(8)))
    lines = shared.written(spark.range(4000).union(spark.range(50)).union(spark.range(50)).select("id", hashes.alias("line")))
    assert _shuffled(spark, shared.each_once(lines, "id"), tmp_path / "once") < 1_000_000
    assert sorted(r["id"] for r in spark.read.parquet(str(tmp_path / "once")).collect()) == list(range(4000))
