"""Exact arithmetic for reported figures.

Every reported ratio is "computed exactly, then rounded to one decimal with
halves away from zero".  Floating point cannot promise that (23 / 80 * 100 is
28.749999... in doubles), and Spark's decimal division keeps only six
fractional digits, which is not enough once counts pass a few hundred
thousand.  So ratios are evaluated in integers:

    r1(a / b) = sign(a) * floor((20 * |a| + b) / (2 * b)) / 10      (b > 0)

with ``a`` and ``b`` integral (counts, or sums scaled to whole units).  The
result is a whole number of tenths, converted to a double only at the end.
All of this stays in Catalyst expressions, inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.schema import MISSING_MARKER

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_tenths(num: Column | str, den: Column | str) -> Column:
    """r1(num / den) as a whole number of tenths (bigint); NULL if den is 0 or NULL."""
    a = _col(num).cast(_WIDE)
    b = _col(den).cast(_WIDE)
    q = F.call_function("div", (F.abs(a) * 20 + b).cast(_WIDE), (b * 2).cast(_WIDE))
    return F.when(b > 0, F.when(a < 0, -q).otherwise(q))


def tenths_to_double(tenths: Column | str) -> Column:
    """A whole number of tenths as the double nearest to it (k / 10)."""
    return _col(tenths).cast("double") / F.lit(10.0)


def ratio_r1(num: Column | str, den: Column | str) -> Column:
    """r1(num / den) as a double; num and den must be integral."""
    return tenths_to_double(ratio_tenths(num, den))


def percent_r1(part: Column | str, whole: Column | str) -> Column:
    """r1(100 * part / whole) as a double; NULL when whole is 0 or NULL."""
    return ratio_r1(_col(part).cast(_WIDE) * 100, whole)


def count_if(cond: Column) -> Column:
    """Rows where cond is true, as bigint (NULL counts as false)."""
    return F.count_if(cond).cast("bigint")


def floor_div(value: Column | str, width: int) -> Column:
    """floor(value / width) for integers, negative values rounded down (day -1 / 28 -> -1)."""
    v = _col(value)
    return F.floor(v / F.lit(width)).cast("int")


def null_if_marker(c: Column | str) -> Column:
    """The export's '?' missing marker becomes NULL; any other text stays."""
    return F.nullif(_col(c), F.lit(MISSING_MARKER))


#: Whole and decimal numbers as text; a cast alone would also take padded text.
NUMBER_TEXT = {"int": r"^[+-]?\d+\z", "decimal(5,2)": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"}


def number_or_null(c: Column | str, kind: str) -> Column:
    """Text to a number of ``kind``; NULL where it is padded, malformed or out of range."""
    return F.when(_col(c).rlike(NUMBER_TEXT[kind]), _col(c).try_cast(kind))


def _strict(c: Column | str, kind: str) -> Column:
    bad = F.raise_error(F.concat(F.lit(f"not a valid {kind}: "), _col(c))).cast(kind)
    return F.coalesce(number_or_null(c, kind), F.when(_col(c).isNotNull(), bad))


def strict_int(c: Column | str) -> Column:
    """Text to int; other text, padded numbers included, fails the query in any session mode."""
    return _strict(c, "int")


def strict_decimal(c: Column | str) -> Column:
    """Text to decimal(5,2), halves away from zero; other text or overflow fails the query."""
    return _strict(c, "decimal(5,2)")
