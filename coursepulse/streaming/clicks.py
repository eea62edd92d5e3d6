"""Streaming jobs over the click log.

* ``append_interactions``: checked, exactly-once append of click rows to
  the interaction table (file sink, partitioned by course run).  A row that
  breaks a rule fails its micro-batch before the batch is committed, so
  nothing of it becomes visible and the stream stops.
* ``daily_activity_stream``, ``early_engagement_stream``,
  ``risk_features_stream``: stateful aggregations kept in Spark's state
  store (checkpointed), emitting changed keys in update mode to a
  ``ChangeLog``.  No watermark: late rows for any day still update their
  key.  State is keyed by enrolment (or run, day and learner), so a hot
  course run spreads over many keys; per-key state is bounded by the
  number of days the job looks at.

``start_*`` functions return the running query; the ``*_result``
functions read the current results as a batch DataFrame.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from coursepulse.operators.checks import guard_rows
from coursepulse.plans import engagement, risk
from coursepulse.schema import COURSE, ENROL, RAW_SCHEMAS, TYPED_SCHEMAS
from coursepulse.session import checkpoint_dir, store_dir
from coursepulse.sources.staging import Tables
from coursepulse.streaming.changelog import ChangeLog


def click_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Click-log files landing at ``path`` (a folder or a glob) as an unbounded stream."""
    r = spark.readStream.schema(RAW_SCHEMAS["student_vle"])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def click_files(source_dir: str) -> str:
    """Glob of the click-log files of an extract folder (``student_vle*.parquet``)."""
    return f"{source_dir.rstrip('/')}/student_vle*.parquet"


def job_location(spark: SparkSession, job: str, source: str) -> tuple[str, str]:
    """(result folder, checkpoint folder) of a streaming job over one source.

    The checkpoint is keyed by both the source and the result folder: a
    checkpoint records which input is already in one particular result, so
    a new result folder must start from a new checkpoint.
    """
    result = f"{store_dir(spark)}/streams/{job}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"
    tag = hashlib.sha1(f"{source}\n{result}".encode()).hexdigest()[:12]
    return result, f"{checkpoint_dir(spark)}/coursepulse/{job}-{tag}"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# --- checked append -----------------------------------------------------------

def start_append_interactions(
    spark: SparkSession, source: str, courses: DataFrame, table: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append checked click rows to the interaction table at ``table`` (exactly once)."""
    typed = click_stream(spark, source, max_files_per_trigger).select(*TYPED_SCHEMAS["vle_interactions"].fieldNames())
    rows = guard_rows(typed, "vle_interactions", {"courses": courses})
    w = rows.writeStream.format("parquet").option("path", table).partitionBy(*COURSE).outputMode("append")
    return _start(w, checkpoint, trigger)


def appended_interactions(spark: SparkSession, table: str) -> DataFrame:
    """The interaction table written by the stream (committed files only), in table column order."""
    schema = TYPED_SCHEMAS["vle_interactions"]
    return spark.read.schema(schema).parquet(table).select(*schema.fieldNames())


# --- stateful aggregations ----------------------------------------------------

def _changelog_sink(log: ChangeLog):
    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(batch, batch_id)
    return sink


_DAILY_STATE = T.StructType([
    T.StructField("code_module", T.StringType()), T.StructField("code_presentation", T.StringType()),
    T.StructField("activity_date", T.IntegerType()), T.StructField("id_student", T.LongType()),
    T.StructField("rows", T.LongType()), T.StructField("clicks", T.LongType()),
])


def start_daily_activity(
    spark: SparkSession, source: str, root: str, checkpoint: str,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """State per (run, day, learner): rows and clicks so far."""
    state = click_stream(spark, source, max_files_per_trigger).groupBy(*COURSE, "activity_date", "id_student").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.sum("sum_click").cast("bigint").alias("clicks")
    )
    log = ChangeLog(spark, root, [*COURSE, "activity_date", "id_student"], _DAILY_STATE)
    w = state.writeStream.outputMode("update").foreachBatch(_changelog_sink(log))
    return _start(w, checkpoint, trigger)


def daily_activity_result(spark: SparkSession, root: str) -> DataFrame:
    """Per (run, day): rows, clicks and distinct learners, from the current state."""
    log = ChangeLog(spark, root, [*COURSE, "activity_date", "id_student"], _DAILY_STATE)
    return log.current().groupBy(*COURSE, "activity_date").agg(
        F.sum("rows").cast("bigint").alias("interaction_rows"),
        F.sum("clicks").cast("bigint").alias("total_clicks"),
        F.count(F.lit(1)).cast("bigint").alias("active_learners"),
    )


_EARLY_STATE = T.StructType([
    T.StructField("id_student", T.LongType()), T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()), T.StructField("clicks", T.LongType()),
    T.StructField("days", T.ArrayType(T.IntegerType())),
])


def start_early_engagement(
    spark: SparkSession, source: str, root: str, checkpoint: str, days: int = 28,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """State per enrolment over days 0..days-1: clicks and the set of active days (at most ``days``)."""
    state = (
        click_stream(spark, source, max_files_per_trigger)
        .where(F.col("activity_date").between(0, days - 1))
        .groupBy(*ENROL)
        .agg(F.sum("sum_click").cast("bigint").alias("clicks"), F.collect_set("activity_date").alias("days"))
    )
    log = ChangeLog(spark, root, ENROL, _EARLY_STATE)
    w = state.writeStream.outputMode("update").foreachBatch(_changelog_sink(log))
    return _start(w, checkpoint, trigger)


def early_engagement_result(spark: SparkSession, root: str, registrations: DataFrame) -> DataFrame:
    """The early-engagement ranking from the current per-enrolment state."""
    activity = ChangeLog(spark, root, ENROL, _EARLY_STATE).current().select(
        *ENROL, F.col("clicks").alias("total_clicks"), F.size("days").cast("bigint").alias("active_days")
    )
    return engagement.engagement_from_activity(activity, registrations)


_RISK_STATE = T.StructType([
    T.StructField("id_student", T.LongType()), T.StructField("code_module", T.StringType()),
    T.StructField("code_presentation", T.StringType()), T.StructField("last_active_day", T.IntegerType()),
    T.StructField("days", T.ArrayType(T.IntegerType())),
])


def start_risk_features(
    spark: SparkSession, source: str, root: str, checkpoint: str, as_of: int = 150,
    trigger: dict | None = None, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """State per enrolment up to the cutoff: last active day and the set of active days 0..as_of."""
    d = F.col("activity_date")
    state = (
        click_stream(spark, source, max_files_per_trigger)
        .where(d <= as_of)
        .groupBy(*ENROL)
        .agg(F.max(d).alias("last_active_day"), F.collect_set(F.when(d >= 0, d)).alias("days"))
    )
    log = ChangeLog(spark, root, ENROL, _RISK_STATE)
    w = state.writeStream.outputMode("update").foreachBatch(_changelog_sink(log))
    return _start(w, checkpoint, trigger)


def _in_window(days: Column, as_of: int, window: int) -> Column:
    return F.size(F.filter(days, lambda x: x > as_of - window))


def risk_scores_result(spark: SparkSession, root: str, t: Tables, as_of: int = 150,
                       rules: risk.RiskRules = risk.DEFAULT_RULES) -> DataFrame:
    """Risk scores at ``as_of`` from the current per-enrolment state and the fixed tables."""
    state = ChangeLog(spark, root, ENROL, _RISK_STATE).current()
    activity = state.select(
        *ENROL,
        F.array(F.col("last_active_day")).alias("last_arr"),
        F.array(_in_window(F.col("days"), as_of, rules.window).cast("bigint")).alias("recent_arr"),
        F.array(F.size("days").cast("bigint")).alias("base_arr"),
    )
    return risk.scores_at(t, [as_of], rules, activity=activity).select(*risk.SCORE_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
