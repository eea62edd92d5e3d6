"""Shared column expressions: exact rounding, percentages, markers, labels."""

from coursepulse.functions.exact import (
    count_if,
    floor_div,
    null_if_marker,
    percent_r1,
    ratio_r1,
    strict_decimal,
    strict_int,
    tenths_to_double,
)
from coursepulse.functions.labels import (
    COHORT_LABELS,
    CONTACT_BANDS,
    VALIDATION_BANDS,
    band_label,
    cohort_label,
)

__all__ = [
    "COHORT_LABELS",
    "CONTACT_BANDS",
    "VALIDATION_BANDS",
    "band_label",
    "cohort_label",
    "count_if",
    "floor_div",
    "null_if_marker",
    "percent_r1",
    "ratio_r1",
    "strict_decimal",
    "strict_int",
    "tenths_to_double",
]
