"""A versioned table store with an append-only commit log.

Every write goes to a fresh version folder; a table's current version is
the newest one recorded in the commit log (``_commits``).  A commit of
several tables writes all their log rows as one file in a folder of its own, so readers see
either all of them or none, and commits that run together do not touch
one another's files.  Nothing is ever deleted or overwritten:

* a failed or interrupted load leaves no log row, so readers keep the
  previous version and a rerun simply writes a new one;
* rerunning a load on the same input yields identical tables.

Old versions stay until an operator removes them; they are also what
makes a stored report reproducible.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("version", T.StringType(), False),
    T.StructField("row_count", T.LongType(), False),
])


class TableStore:
    """Tables under ``root``: ``<root>/<table>/v<version>/`` plus ``<root>/_commits``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v{version}"

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).option("recursiveFileLookup", True).parquet(f"{self.root}/_commits")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":  # no commit yet
                return None
            raise

    def current(self, name: str) -> tuple[str, int] | None:
        """(version, row_count) of the newest committed version of ``name``, or None."""
        log = self._log()
        if log is None:
            return None
        row = log.where(F.col("table_name") == name).orderBy(F.desc("version")).limit(1).collect()
        return (row[0]["version"], row[0]["row_count"]) if row else None

    def versions(self) -> dict[str, str]:
        """The newest committed version of every table, from one reading of the log."""
        log = self._log()
        newest = log.groupBy("table_name").agg(F.max("version").alias("version")).collect() if log is not None else []
        return {r["table_name"]: r["version"] for r in newest}

    @staticmethod
    def new_version() -> str:
        """A version that sorts after all earlier ones and that no other commit has."""
        return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def commit(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, Sequence[str]] | None = None,
        version: str | None = None,
    ) -> dict[str, int]:
        """Write all ``tables`` as one new version, then record them in the log; returns row counts."""
        version = version or self.new_version()
        partition_by = partition_by or {}
        counts: dict[str, int] = {}
        for name, df in tables.items():
            path = self._path(name, version)
            w = df.write.mode("errorifexists")
            if partition_by.get(name):
                w = w.partitionBy(*partition_by[name])
            w.parquet(path)
            counts[name] = self.spark.read.schema(df.schema).parquet(path).count()
        log_rows = [(name, version, counts[name]) for name in tables]
        self.spark.createDataFrame(log_rows, _LOG_SCHEMA).coalesce(1).write.parquet(f"{self.root}/_commits/{version}")
        return counts

    def read(self, name: str, schema: T.StructType, version: str | None = None) -> DataFrame:
        """The current or the given version of ``name`` with columns in ``schema`` order."""
        if version is None:
            cur = self.current(name)
            if cur is None:
                raise FileNotFoundError(f"no committed version of {name} under {self.root}")
            version = cur[0]
        df = self.spark.read.schema(schema).parquet(self._path(name, version))
        return df.select(*schema.fieldNames())
