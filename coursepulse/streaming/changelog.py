"""An append-only log of the rows a stateful streaming aggregation updates.

A streaming aggregation in update mode emits, per micro-batch, the keys
whose state changed, with their new (cumulative) values.  ``ChangeLog``
stores each batch under its own attempt folder and then appends a commit
marker; the current state of every key is its row from the newest
committed batch.  A batch that is replayed after a failure writes an
identical second attempt, and readers use only one committed attempt per
batch, so restarts never double count.  Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MARKS = T.StructType([
    T.StructField("batch_id", T.LongType(), False),
    T.StructField("attempt", T.StringType(), False),
])


class ChangeLog:
    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` sink: store the batch's updated rows, then mark the batch committed."""
        attempt = uuid.uuid4().hex
        batch.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(
            f"{self.root}/changes/batch_id={batch_id}/attempt={attempt}"
        )
        self.spark.createDataFrame([(batch_id, attempt)], _MARKS).coalesce(1).write.parquet(f"{self.root}/_batches/{batch_id}-{attempt}")

    def current(self) -> DataFrame:
        """The latest committed row of every key."""
        marks = self.spark.read.schema(_MARKS).option("recursiveFileLookup", True).parquet(f"{self.root}/_batches")
        chosen = marks.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        schema = T.StructType(list(self.schema.fields) + list(_MARKS.fields))
        changes = self.spark.read.schema(schema).parquet(f"{self.root}/changes")
        # One marker row per committed attempt; the marker table grows with batches, not rows.
        committed = changes.join(chosen, ["batch_id", "attempt"], "left_semi")
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        latest = committed.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values])
