"""Near-duplicate documents: tensored MinHash tables, then exact comparison.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``threshold``.  Candidates come from a hash table per
pair of half-keys: two small collections of ``HALVES`` half-keys each give
``HALVES ** 2`` tables, so 40 minhashes do the work of 400.  A pair at the
threshold of 0.75 misses every table with a probability of about 0.0006, a pair at 0.85
with one in a million.  Every candidate is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.graph import connected_components, link_within_buckets
from coursepulse.llm.shared import rows_among, written
from coursepulse.llm.text import list_array, shingle_set, small_batches

#: Half-keys in each of the two collections, and minhashes in each half-key.
HALVES, WIDTH = 10, 2
MINHASHES = 2 * HALVES * WIDTH

#: The fixed permutations: exclusive-or with a mask, then an odd multiplier.
MASKS, FACTORS = np.random.default_rng(7).integers(0, 1 << 63, (2, MINHASHES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Pairs whose minhashes agree in fewer places are dropped before the exact
#: comparison.  At a similarity of 0.75 that loses one link in 350,000, against one in 1,900 that share no table.
LEAST_AGREEING = 17


def minhashes(shingles: np.ndarray) -> np.ndarray:
    """The lowest value of the shingle hashes under each of ``MINHASHES`` fixed permutations."""
    lowest = np.full(MINHASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = (shingles[start : start + 4096] ^ (shingles[start : start + 4096] >> np.uint64(31)))[:, None]
        np.minimum(lowest, ((part ^ MASKS) * FACTORS).min(axis=0), out=lowest)
    return (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s) if len(s) else None for s in sets], pa.binary()),
                    list_array([minhashes(s) if len(s) else np.empty(0, np.int32) for s in sets], np.int32),
                ],
                ["doc_id", "n_shingles", "content", "sketch"],
            )

    return run


def _sets(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = [shingle_set(text, size) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), list_array(sets, np.int64)], ["id", "parts"])

    return run


def _common(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            pairs = list(zip(batch.column("ta").to_pylist(), batch.column("tb").to_pylist(), strict=True))
            sets = {text: shingle_set(text, size) for text in {text for pair in pairs for text in pair}}
            common = [len(np.intersect1d(sets[x], sets[y], assume_unique=True)) for x, y in pairs]
            columns = [batch.column(c) for c in ("a", "b", "both")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(common, pa.int64())], ["a", "b", "both", "common"])

    return run


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.75) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: its group of near duplicates.

    Returns ``doc_id, n_shingles, component_id, kept``.  ``component_id`` is the
    smallest doc_id that links reach, and ``kept`` is true for that document alone.
    Words are lower-cased (A-Z).  A text shorter than a shingle is one shingle.  NULL and
    blank texts have no shingles and are linked with nothing.  Rows without a
    doc_id take the group of an equal text, if there is one, and are kept only
    if there is none.  Rows that repeat a doc_id count as one document.  Other
    columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(
        texts.mapInArrow(
            _sketches(shingle_words), "doc_id long, n_shingles long, content binary, sketch array<int>"
        )
    )
    # Equal sets are one item from here on, however many documents share them.
    items = written(
        sketches.where("doc_id is not null and n_shingles > 0")
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "n_shingles", "sketch")).alias("i"))
        .select("content", F.col("i.doc_id").alias("id"), "i.n_shingles", "i.sketch")
    )
    table = F.explode(F.sequence(F.lit(0), F.lit(HALVES**2 - 1)))
    members = items.select("id", "n_shingles", "sketch", table.alias("t")).select(
        F.xxhash64(
            "t",
            *(F.expr(f"sketch[(t div {HALVES}) * {WIDTH} + {k}]") for k in range(WIDTH)),
            *(F.expr(f"sketch[{HALVES * WIDTH} + (t % {HALVES}) * {WIDTH} + {k}]") for k in range(WIDTH)),
        ).alias("bucket"),
        "id",
        F.lit(True).alias("filed"),
        F.col("n_shingles").cast("int").alias("size"),
    )

    def alike(common: Column, both: Column) -> Column:
        """Whether sets with ``common`` shingles in common and ``both`` in all, counted in each, are similar enough."""
        return common * 100 >= F.lit(100 * threshold) * (both - common)

    def fits(a: Column, b: Column) -> Column:
        return alike(F.least(a["size"] - a["own"], b["size"] - b["own"]), a["size"] + b["size"])

    def texts_of(ids: DataFrame) -> DataFrame:
        return rows_among(texts, "doc_id", ids).dropDuplicates(["doc_id"]).select("doc_id", "text")

    def parts(ids: DataFrame) -> DataFrame:
        sets = texts_of(ids).mapInArrow(_sets(shingle_words), "id long, parts array<long>")
        return sets.withColumn("spare", F.floor(F.size("parts") * (1 - threshold) + 1e-6).cast("int"))

    def verify(pairs: DataFrame) -> DataFrame:
        small = items.select("id", "n_shingles", "sketch")
        agreeing = F.aggregate(F.zip_with("sa", "sb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
        likely = written(
            pairs.join(small.toDF("a", "na", "sa"), "a")
            .join(small.toDF("b", "nb", "sb"), "b")
            .where(agreeing >= LEAST_AGREEING)
            .select("a", "b", "na", "nb")
        )
        # Texts take less room in a shuffle than their sets of hashes.
        chosen = written(texts_of(likely.select(F.explode(F.array("a", "b")))))
        both = likely.join(chosen.toDF("a", "ta"), "a").join(chosen.toDF("b", "tb"), "b")
        compared = both.select("a", "b", (F.col("na") + F.col("nb")).alias("both"), "ta", "tb").mapInArrow(
            _common(shingle_words), "a long, b long, both long, common long"
        )
        return compared.where(alike(F.col("common"), F.col("both"))).select("a", "b")

    groups = connected_components(link_within_buckets(members, verify, fits, ["size"], parts))
    placed = items.join(groups, "id", "left").select("content", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return sketches.join(placed, "content", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, all columns unchanged.

    The first row of a group stays, in the order in which the table is read.  This goes by rows, not by
    doc_id, so repeated rows and copies without an id leave one row too.  Texts without words all stay.
    """
    # Written down, as every row must keep its place while the groups are found.
    rows = written(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place")))
    texts = rows.select(F.col("place").alias("doc_id"), F.col("row.text").alias("text"))
    spare = near_duplicate_groups(texts, **options).where("not kept").select(F.col("doc_id").alias("place"))
    return rows.join(spare, "place", "left_anti").select("row.*")
