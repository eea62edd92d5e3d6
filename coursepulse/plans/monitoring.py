"""Whether the risk score treats groups alike, and whether its signals still look as they did when it was validated."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.exact import count_if, percent_r1
from coursepulse.functions.labels import BAD_RESULTS, COMPLETED_RESULTS
from coursepulse.operators.relational import unpivot_columns
from coursepulse.plans import risk
from coursepulse.plans.engagement import registrations_with_demographics
from coursepulse.plans.scope import DEFAULT_COURSE, Course, on_course
from coursepulse.schema import COURSE, DEMOGRAPHIC_COLUMNS
from coursepulse.session import cut_lineage
from coursepulse.sources.staging import Tables

SIGNALS = ["days_inactive", "active_days_last_28", "baseline_days_per_28", "avg_score"]


def risk_score_fairness(
    t: Tables, student_registration: DataFrame, student_info: DataFrame, as_of: int = 150, min_score: int = 5
) -> DataFrame:
    """Per demographic group: how many scored enrolments are flagged, of those that end badly and of those that end well.

    A group that is flagged less often among its bad outcomes is missed, one that is flagged
    more often among its good outcomes is wrongly alarmed.  All course runs are pooled.
    """
    registrations = registrations_with_demographics(student_registration, student_info)
    scored = risk.scores_at(t.replace(registrations=registrations), [as_of], passengers=["final_result", *DEMOGRAPHIC_COLUMNS])
    flagged, result = F.col("risk_score") >= min_score, F.col("final_result")
    bad, good = result.isin(*BAD_RESULTS), result.isin(*COMPLETED_RESULTS)
    long = unpivot_columns(scored, ["risk_score", "final_result"], DEMOGRAPHIC_COLUMNS, "group_column", "group_value")
    counts = long.groupBy("group_column", "group_value").agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        count_if(flagged).alias("flagged"),
        count_if(bad).alias("bad_outcomes"),
        count_if(bad & flagged).alias("bad_flagged"),
        count_if(good).alias("good_outcomes"),
        count_if(good & flagged).alias("good_flagged"),
    )
    return counts.select(
        "group_column", "group_value", "scored", percent_r1("flagged", "scored").alias("pct_flagged"),
        "bad_outcomes", percent_r1("bad_flagged", "bad_outcomes").alias("pct_bad_flagged"),
        "good_outcomes", percent_r1("good_flagged", "good_outcomes").alias("pct_good_flagged"),
    )


def risk_signal_drift(t: Tables, base: Course = DEFAULT_COURSE, as_of: int = 150) -> DataFrame:
    """Per course run and signal: the greatest difference between the shares of learners up to any value, here and in run ``base``.

    This is the Kolmogorov-Smirnov distance: 0 for equal distributions, 1 for ones without overlap, and NULL
    if either run has no value.  It comes from counts per value, of which rounded signals have few.
    """
    scores = risk.risk_scores(t, as_of).select(*COURSE, *(F.col(c).cast("double").alias(c) for c in SIGNALS))
    counts = scores.unpivot(COURSE, SIGNALS, "signal", "value").groupBy(*COURSE, "signal", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts)  # a few values per run and signal, read three times below
    known = F.col("value").isNotNull()
    signals = counts.groupBy(*COURSE, "signal").agg(
        F.sum(F.when(known, F.col("n")).otherwise(0)).alias("learners"), F.sum(F.when(known, 0).otherwise(F.col("n"))).alias("missing")
    )
    expected = on_course(counts, base).select("signal", "value", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("m"))
    # Every run needs the base run's values too, as the greatest difference may lie at one that it lacks.
    steps = counts.withColumn("m", F.lit(0).cast("bigint")).unionByName(signals.select(*COURSE, "signal").join(expected, "signal"))
    steps = steps.where(known).groupBy(*COURSE, "signal", "value").agg(F.sum("n").alias("n"), F.sum("m").alias("m"))
    whole = Window.partitionBy(*COURSE, "signal")
    shares = [F.try_divide(F.sum(c).over(whole.orderBy("value")), F.sum(c).over(whole)) for c in ("n", "m")]
    gaps = steps.select(*COURSE, "signal", F.abs(shares[0] - shares[1]).alias("gap"))
    distances = gaps.groupBy(*COURSE, "signal").agg(F.max("gap").alias("distance"))
    return signals.join(distances, [*COURSE, "signal"], "left").select(*COURSE, "signal", "learners", "missing", "distance")
