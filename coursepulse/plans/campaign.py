"""Following the risk score week by week: contact lists for a whole run, and how early it warns.

Both reports score every active enrolment at weekly cutoffs with ``risk.scores_at``, from one
pass over the click log.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.functions.exact import percent_r1
from coursepulse.functions.labels import CONTACT_BANDS, band_label
from coursepulse.plans import risk
from coursepulse.schema import COURSE, ENROL
from coursepulse.sources.staging import Tables

WEEKLY_CUTOFFS = tuple(range(28, 253, 7))

#: Lowest score of the two bands that call for a contact.
CONTACT_SCORE = 5


def _choose(k: int):
    """List the first ``k`` candidates of each week that no earlier week listed, for one course run."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("as_of", "ascending"), ("place", "ascending")])
        listed, rows, ranks, week, taken = set(), [], [], None, 0
        for row, (as_of, learner) in enumerate(zip(table["as_of"].to_pylist(), table["id_student"].to_pylist(), strict=True)):
            if as_of != week:
                week, taken = as_of, 0
            if taken < k and learner not in listed:
                taken += 1
                listed.add(learner)
                rows.append(row)
                ranks.append(taken)
        chosen = table.take(pa.array(np.array(rows, np.int64)))
        return chosen.set_column(chosen.column_names.index("place"), "rank", pa.array(ranks, pa.int32()))

    return run


def contact_campaign(t: Tables, cutoffs: Sequence[int] = WEEKLY_CUTOFFS, min_score: int = CONTACT_SCORE, k: int = 25) -> DataFrame:
    """Contact lists through every course run: each week the ``k`` learners most at risk who were not listed before.

    Each week's choice depends on all earlier ones, so a run's candidates are gone
    through in order.  By week ``i`` at most ``k * (i - 1)`` learners have been listed, so that week's
    first ``k * i`` candidates are enough, and a run needs the same few thousand rows however many learners it has.
    """
    cutoffs = sorted(set(cutoffs))
    scored = risk.scores_at(t, cutoffs).where(F.col("risk_score") >= min_score).dropDuplicates([*ENROL, "as_of"])
    order = Window.partitionBy(*COURSE, "as_of").orderBy(F.desc("risk_score"), F.desc("days_inactive"), "id_student")
    week = F.array_position(F.array(*map(F.lit, cutoffs)), F.col("as_of"))
    candidates = (
        scored.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k * len(cutoffs))
        .where(F.col("place") <= week * k)
        .select(
            *COURSE, "id_student", "as_of", "place", "days_inactive", "active_days_last_28", "baseline_days_per_28",
            "avg_score", "risk_score", band_label("risk_score", CONTACT_BANDS).alias("risk_band"),
        )
    )
    schema = ", ".join(f"`{'rank' if f.name == 'place' else f.name}` {f.dataType.simpleString()}" for f in candidates.schema)
    return candidates.groupBy(*COURSE).applyInArrow(_choose(k), schema)


def warning_lead_time(t: Tables, cutoffs: Sequence[int] = WEEKLY_CUTOFFS, min_score: int = CONTACT_SCORE) -> DataFrame:
    """Per course run and final result: how many learners the score ever warned of, and how early.

    A learner's first warning is the earliest cutoff with ``min_score`` or more.  The lead is
    the time from there to the withdrawal.  Medians are exact: Spark keeps counts per
    day, so they take no more memory for more learners.
    """
    # Scoring drops the withdrawal day after it has chosen the active learners, so a copy travels along.
    registrations = t.registrations.withColumn("left_on", F.col("date_unregistration"))
    scored = risk.scores_at(t.replace(registrations=registrations), cutoffs, passengers=["final_result", "left_on"])
    first = scored.groupBy(*ENROL, "final_result", "left_on").agg(
        F.min(F.when(F.col("risk_score") >= min_score, F.col("as_of"))).alias("first_warning")
    )
    return (
        first.groupBy(*COURSE, "final_result")
        .agg(
            F.count("*").alias("learners"),
            F.count("first_warning").alias("warned"),
            F.median("first_warning").alias("median_warning_day"),
            F.median(F.col("left_on") - F.col("first_warning")).alias("median_lead_days"),
        )
        .select(
            *COURSE, "final_result", "learners", "warned", percent_r1("warned", "learners").alias("pct_warned"),
            "median_warning_day", "median_lead_days",
        )
    )
