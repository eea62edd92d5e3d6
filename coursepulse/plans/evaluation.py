"""Held-out quality of the outcome classifier, run by run, beside that of the hand-set risk score.

Every course run is judged by a model that was trained on all other runs, so neither its
learners nor its outcomes have a part in its own probabilities.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.operators.relational import top_k_per_group
from coursepulse.plans.modeling import FEATURES, cutoff_features
from coursepulse.schema import COURSE
from coursepulse.session import cut_lineage
from coursepulse.sources.staging import Tables

#: Models that are fitted at the same time, and training rows per task; each fit is a chain of short jobs.
PARALLEL_FITS, TASK_ROWS = 6, 200_000


def held_out_models(data: DataFrame) -> DataFrame:
    """One logistic model per course run, trained on all other runs: ``COURSE, intercept, weights``.

    ``data`` has COURSE, FEATURES and ``label``.  A run has no model if the others lack good or bad outcomes.
    """
    counts = data.groupBy(*COURSE).agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")).collect()
    bad, good = sum(r.bad for r in counts), sum(r.good for r in counts)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(data).select(*COURSE, "features", "label")
    rows = rows.coalesce(int((bad + good) // TASK_ROWS) + 1)
    classifier = LogisticRegression(maxIter=50, regParam=0.01)

    def fit(run) -> tuple:
        own = (F.col("code_module") == run.code_module) & (F.col("code_presentation") == run.code_presentation)
        model = classifier.fit(rows.where(~own))
        return run.code_module, run.code_presentation, float(model.intercept), [float(w) for w in model.coefficients]

    wanted = [r for r in counts if r.bad < bad and r.good < good]
    with ThreadPoolExecutor(PARALLEL_FITS) as pool:
        models = list(pool.map(inheritable_thread_target(data.sparkSession)(fit), wanted))
    return data.sparkSession.createDataFrame(models, "code_module string, code_presentation string, intercept double, weights array<double>")


def _auc(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Per run, the share of (bad, good) pairs in which the bad row has the higher ``value``; equals count half.

    From counts per value, so it grows with the different values, not with pairs or learners.
    """
    counts = rows.groupBy(*COURSE, value).agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    below = Window.partitionBy(*COURSE).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("lower", F.coalesce(F.sum("good").over(below), F.lit(0.0)))
    pairs = F.sum("bad") * F.sum("good")
    return counts.groupBy(*COURSE).agg(F.when(pairs > 0, F.sum(F.col("bad") * (F.col("lower") + F.col("good") / 2)) / pairs).alias(name))


def _precision(rows: DataFrame, order: list[Column], k: int, name: str) -> DataFrame:
    """Per run, the share of bad outcomes among its first ``k`` rows."""
    return top_k_per_group(rows, COURSE, order, k).groupBy(*COURSE).agg(F.avg("label").alias(name))


def outcome_model_evaluation(t: Tables, as_of: int = 150, k: int = 25) -> DataFrame:
    """Per course run: ranking, precision among the first ``k`` and calibration of the held-out classifier.

    Covers the enrolments scored at ``as_of`` with a known outcome.  The classifier's columns are NULL for a run
    that has no model.  The calibration error compares mean probability and share of bad outcomes in ten ranges.
    """
    data = cut_lineage(cutoff_features(t, as_of).where("label is not null"))
    terms = F.zip_with("weights", F.array(*FEATURES), lambda w, x: w * x)
    logit = F.col("intercept") + F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
    rows = cut_lineage(
        data.join(held_out_models(data), COURSE, "left").select(
            *COURSE, "id_student", "label", "risk_score", "days_inactive", (1 / (1 + F.exp(-logit))).alias("probability")
        )
    )
    modelled = rows.where("probability is not null")
    ranges = modelled.groupBy(*COURSE, F.least(F.floor(F.col("probability") * 10), F.lit(9)).alias("range")).agg(
        F.count("*").alias("n"), F.sum("probability").alias("expected"), F.sum("label").alias("bad")
    )
    parts = [
        _auc(modelled, "probability", "model_auc"),
        _auc(rows, "risk_score", "score_auc"),
        _precision(modelled, [F.desc("probability"), F.asc("id_student")], k, "model_precision"),
        _precision(rows, [F.desc("risk_score"), F.desc("days_inactive"), F.asc("id_student")], k, "score_precision"),
        ranges.groupBy(*COURSE).agg(
            (F.sum("expected") / F.sum("n")).alias("mean_probability"),
            (F.sum(F.abs(F.col("expected") - F.col("bad"))) / F.sum("n")).alias("calibration_error"),
        ),
    ]
    result = rows.groupBy(*COURSE).agg(F.count("*").alias("evaluated"), F.sum("label").cast("long").alias("bad_outcomes"))
    for part in parts:
        result = result.join(part, COURSE, "left")
    return result.select(
        *COURSE, "evaluated", "bad_outcomes", "model_auc", "score_auc", "model_precision", "score_precision",
        "mean_probability", "calibration_error",
    )
