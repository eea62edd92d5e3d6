"""Document fingerprints: the smallest hashes of a document's word shingles.

The ``SIZE`` smallest of all distinct shingle hashes are a fair sample of the
shingles.  Fingerprints of parts merge into that of the whole, and two
of them estimate how alike two documents are and how much of one is in the
other.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.text import words

#: Hashes in a fingerprint, and words in a shingle.
SIZE, SHINGLE_WORDS = 128, 5

#: Hashes are spread evenly over this many values.
HASHES = 2.0**64


def fingerprint(text: Column) -> Column:
    """The smallest shingle hashes of ``text`` in ascending order.

    Case does not matter.  A text shorter than a shingle is one shingle; NULL and blank texts have none.
    """

    def smallest(found: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(found) - (SHINGLE_WORDS - 1), F.lit(1)))
        hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(found, at, SHINGLE_WORDS)))
        return F.when(F.size(found) == 0, F.array().cast("array<bigint>")).otherwise(
            F.slice(F.sort_array(F.array_distinct(hashes)), 1, SIZE)
        )

    return F.transform(F.array(words(F.lower(text))), smallest)[0]


def merged(a: Column, b: Column) -> Column:
    """The fingerprint of all shingles of two fingerprints' documents."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def resemblance(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of the shingles, 0 to 1; exact for documents smaller than a fingerprint.

    Two documents without shingles are alike.
    """

    def share(both: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(both, a), b))
        return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))

    return F.transform(F.array(merged(a, b)), share)[0]


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below the fingerprint's size."""
    highest = F.element_at(a, -1).cast("double") + HASHES / 2
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) * HASHES / highest)


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first document's shingles that the second one has, 0 to 1."""
    common = resemblance(a, b) * distinct_shingles(merged(a, b))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a)))


def as_text(a: Column) -> Column:
    """A fingerprint as printable text."""
    lines = F.base64(F.unhex(F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")))
    return F.translate(lines, "\r\n", "")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Each row of ``docs`` with ``next_<column>`` of the row with the next smaller doc_id.

    After the smallest id comes the largest.  The rows are dealt into ranges
    of ids; the first row of each range is also sent to the range before it, so that
    no task sees more than one range.  Rows without an id come last.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile("doc_id", [k / ranges for k in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    bounds = sorted({int(b) for b in bounds})
    place = F.size(F.filter(F.array(*map(F.lit, bounds)).cast("array<bigint>"), lambda b: b <= F.col("doc_id")))
    tops = docs.groupBy(place.alias("part")).agg(F.max("doc_id").alias("top")).orderBy("part").collect()
    tops = [(r["part"], r["top"]) for r in tops]
    guests = [(top, tops[(k + 1) % len(tops)][0]) for k, (_, top) in enumerate(tops)]
    guests = F.broadcast(spark.createDataFrame(guests, "top long, guest_part int"))
    dealt = docs.withColumn("part", place).join(guests, F.col("doc_id") == F.col("top"), "left")
    parts = F.when(F.col("top").isNull(), F.array(F.struct(F.col("part"), F.lit(False).alias("guest")))).otherwise(
        F.array(F.struct(F.col("part"), F.lit(False).alias("guest")), F.struct(F.col("guest_part").alias("part"), F.lit(True).alias("guest")))
    )
    dealt = dealt.select(*docs.columns, F.explode(parts).alias("at"))
    order = Window.partitionBy("at.part").orderBy("at.guest", F.col("doc_id").desc_nulls_last())
    after = [F.lead(c).over(order).alias(f"next_{c}") for c in columns]
    return dealt.select(*docs.columns, "at", *after).where("not at.guest").drop("at")
