"""Label texts used in reports, stated once.

These strings are part of the report contracts and must match exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registration-timing cohorts, in report order (earliest registrants first).
COHORT_LABELS = ("1. Early (>4wk before)", "2. Standard (0-4wk before)", "3. Late (after start)")

# Risk bands for the contact list, highest risk first, with the lowest score of each band.
CONTACT_BANDS = (
    (7, "CRITICAL - contact this week"),
    (5, "HIGH - add to nudge campaign"),
    (3, "WATCH"),
    (0, "HEALTHY"),
)

# The same bands as labelled in the validation report (sortable by label).
VALIDATION_BANDS = (
    (7, "1. CRITICAL (7-9)"),
    (5, "2. HIGH (5-6)"),
    (3, "3. WATCH (3-4)"),
    (0, "4. HEALTHY (0-2)"),
)

# Completion-funnel stages, in order.
FUNNEL_STAGES = (
    "Registered",
    "Engaged (clicked at least once)",
    "Submitted first assessment",
    "Active past midpoint",
    "Completed (Pass/Distinction)",
)

# Final results that count as completion, and as a bad outcome.
COMPLETED_RESULTS = ("Pass", "Distinction")
BAD_RESULTS = ("Withdrawn", "Fail")


def band_label(score: Column | str, bands=CONTACT_BANDS) -> Column:
    """Label of the band a 0-9 risk score falls in (first band whose floor it reaches)."""
    s = F.col(score) if isinstance(score, str) else score
    expr = None
    for floor, label in bands:
        expr = F.when(s >= floor, label) if expr is None else expr.when(s >= floor, label)
    return expr


def cohort_label(date_registration: Column | str, early_edge: int = -28, late_edge: int = 0) -> Column:
    """Cohort of a registration day: before early_edge, before late_edge, or later; NULL stays NULL."""
    d = F.col(date_registration) if isinstance(date_registration, str) else date_registration
    return (
        F.when(d < early_edge, COHORT_LABELS[0])
        .when(d < late_edge, COHORT_LABELS[1])
        .when(d.isNotNull(), COHORT_LABELS[2])
    )
