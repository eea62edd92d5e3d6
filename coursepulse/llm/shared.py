"""Intermediate tables in the shared folder that the session names.

``spark.checkpoint.dir`` must be visible to the driver and all executors.  A
written table cuts the lineage: later passes read its rows instead of
computing them again, and a lost executor costs no finished work.  The files
stay until the folder's own retention removes them.  The shuffle files behind a
written table are of no more use, so Spark is told to free them at once and not when
the driver next collects its garbage: else those of many steps add up on the disks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_dir

#: Bits in the table of ids behind ``rows_among``, at least and at most.  With up to an eighth as many ids, few other rows get past it.
LEAST_BITS, MOST_BITS = 1 << 12, 1 << 27

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet to the shared folder and return the table read from there."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/llm-{uuid.uuid4().hex}"
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _marked(key: str, ids: DataFrame) -> Column:
    """Whether the 64-bit ``key`` of a row may be in the column ``key`` of ``ids``; false only if it is not.

    Each id sets one bit of a small table that all tasks get.
    """
    bits = min(max(1 << (8 * ids.count()).bit_length(), LEAST_BITS), MOST_BITS)
    place = F.pmod(F.xxhash64(key), F.lit(bits))
    block, bit = F.shiftright(place, 6).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    blank = ids.sparkSession.range(bits // 64).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits"))
    blocks = ids.select(block.alias("block"), bit.alias("bits")).union(blank).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    table = blocks.agg(F.sort_array(F.collect_list(F.struct("block", "bits"))).alias("all")).select(F.col("all.bits").alias("bits"))
    return F.get(written(table).scalar(), block).bitwiseAND(bit) != 0


def rows_among(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """The rows of ``table`` whose 64-bit ``key`` is in the only column of ``ids``.

    A join alone would shuffle the whole table, texts included; here, most other rows are dropped where they are read.
    """
    ids = written(ids.toDF(key).distinct())
    return table.where(_marked(key, ids)).join(ids, key, "left_semi")


def each_once(table: DataFrame, key: str) -> DataFrame:
    """The distinct rows of ``table``, where rows with the same 64-bit ``key`` are equal and ``key`` is never NULL.

    Most rows whose key occurs once are not shuffled.
    """
    repeated = _marked(key, written(table.groupBy(key).count().where("count > 1").select(key)))
    return table.where(~repeated).union(table.where(repeated).distinct())
