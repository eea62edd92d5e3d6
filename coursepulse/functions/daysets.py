"""Sets of active days kept as bitsets, for distinct-day counts in one aggregate.

``count_distinct(day)`` per key makes Spark aggregate twice - per (key,
day), then per key - with a shuffle in between.  When the days of interest
lie in a fixed range lo..hi, ``bit_or`` of ``1 << (day - block start)`` over
blocks of 64 days keeps each key's set of days in a few longs: repeated
rows collapse map-side, the per-key state has a fixed size however many
rows a key has, and the rows are shuffled once.  ``bit_count`` under a
constant mask then counts the days of any sub-range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_DAYS = 64


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


class DaySet:
    """The distinct values of integer column ``day`` within lo..hi, per aggregation key."""

    def __init__(self, day: str, lo: int, hi: int, name: str = "_days"):
        if hi < lo:
            raise ValueError("empty day range")
        self.day, self.lo, self.hi, self.name = day, lo, hi, name
        self.blocks = range((hi - lo) // BLOCK_DAYS + 1)

    def aggregates(self) -> list[Column]:
        """Aggregate expressions (one long per block) to put in ``groupBy(...).agg``."""
        d = F.col(self.day)
        one = F.lit(1).cast("bigint")
        out = []
        for b in self.blocks:
            start = self.lo + b * BLOCK_DAYS
            inside = (d >= start) & (d <= min(start + BLOCK_DAYS - 1, self.hi))
            out.append(F.bit_or(F.when(inside, F.call_function("shiftleft", one, d - start))).alias(f"{self.name}{b}"))
        return out

    def count(self, lo: int | None = None, hi: int | None = None) -> Column:
        """Number of distinct days in lo..hi (clipped to the set's range), from the aggregated columns."""
        lo = self.lo if lo is None else max(lo, self.lo)
        hi = self.hi if hi is None else min(hi, self.hi)
        total = F.lit(0).cast("bigint")
        for b in self.blocks:
            start = self.lo + b * BLOCK_DAYS
            first, last = max(lo, start), min(hi, start + BLOCK_DAYS - 1)
            if first > last:
                continue
            mask = _signed(((1 << (last - first + 1)) - 1) << (first - start))
            bits = F.coalesce(F.col(f"{self.name}{b}"), F.lit(0).cast("bigint"))
            total = total + F.bit_count(bits.bitwiseAND(F.lit(mask).cast("bigint")))
        return total.cast("bigint")
