"""Shuffling documents into shards, in two passes over files.

The first pass scatters the rows evenly over buckets that fit into memory.  The
second takes each bucket whole, shuffles it with Fisher-Yates, and writes it to the shards.  The
buckets one after another are a random order of all rows, and the shards are its equal parts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coursepulse.llm.shared import written

#: Bytes of text in a bucket, about; a task holds one bucket at a time.
BUCKET_BYTES = 32 << 20


def _shuffled(seed: int, starts: np.ndarray, shards: int):
    """Shuffle one bucket and give every row its shard and its place there."""
    total = int(starts[-1])
    limits = np.array([-(-s * total // shards) for s in range(shards + 1)])

    def run(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        # From the order of the drawn numbers on, a repeated task comes out the same.
        table = table.sort_by("drawn")
        order = np.random.default_rng([seed, bucket]).permutation(len(table))
        place = starts[bucket] + np.arange(len(table))
        shard = np.searchsorted(limits, place, side="right") - 1
        return pa.table(
            {"row": table["row"].take(pa.array(order)), "shard": pa.array(shard, pa.int32()), "slot": pa.array(place - limits[shard], pa.int64())}
        )

    return run


def write_shards(docs: DataFrame, folder: str, shards: int = 16, seed: int = 1, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all rows of ``docs`` in random order to ``folder``, as ``shards`` parts of equal row counts.

    Counts of rows differ by one at most.  Returns the written table: the columns of
    ``docs``, then ``shard`` from 0 and ``slot``, the place in the shard from 0; columns that had these names are
    replaced.  Every row goes somewhere, repeated and NULL ones too, and equal rows are spread like any others.
    With few rows, some shards stay empty.  ``folder`` must not exist yet.

    The driver keeps one number per bucket, about 25 MB for 100 TB of text.
    """
    spark = docs.sparkSession
    rows = docs.drop(*[c for c in docs.columns if c.lower() in ("shard", "slot")])
    size = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long") + 1
    # The numbers are drawn by row, not by content, so that copies part.  Writing them down keeps them when a task is repeated.
    scattered = written(rows.select(F.struct("*").alias("row"), size.alias("size"), F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("drawn")))
    buckets = (scattered.agg(F.sum("size")).first()[0] or 0) // bucket_bytes + 1
    scattered = scattered.select("row", "drawn", F.pmod("drawn", F.lit(buckets)).alias("bucket"))
    starts = np.zeros(buckets + 1, np.int64)
    for bucket, n in scattered.groupBy("bucket").count().collect():
        starts[bucket + 1] = n
    schema = T.StructType([T.StructField("row", rows.schema), T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    dealt = scattered.groupBy("bucket").applyInArrow(_shuffled(seed, starts.cumsum(), shards), schema).select("row.*", "shard", "slot")
    dealt.sortWithinPartitions("shard", "slot").write.option("compression", "zstd").partitionBy("shard").parquet(folder)
    return spark.read.schema(dealt.schema).parquet(folder).select(*dealt.columns)
