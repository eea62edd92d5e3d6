"""Ranked search for words over an index of document blocks.

Each block of the index lists, for every term, the documents that hold it.  A query goes through
a block in two steps.  Its short lists are added up at once into one score so
far per document.  These sums then act as one more list, with known upper bounds, beside the long ones: the
block is walked in ranges of documents, and a range is skipped when the bounds of all lists together cannot
reach the query's k-th best score.  Results are exact.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.shared import written
from coursepulse.llm.text import small_batches

#: Terms are runs of ASCII letters and digits and of all other characters from 128 on; only A-Z are lower-cased.
FOLDED = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()

#: Documents in a block, and in a range that is skipped or scored as one.
BLOCK_DOCS, RANGE = 2048, 128

#: Lists of a query that hold less than one in ``SHORT`` documents of the block are added up first.
SHORT = 16

#: Bytes of query text that are searched for in one pass over the index.
QUERY_BYTES = 8 << 20

#: A block of the index: its numbers of documents and terms, then packed arrays.  ``starts`` says where each
#: term's list begins in ``places`` (documents of the block) and ``counts``; ``terms`` are separated by blanks.
ARRAYS = {"docs": "<i8", "sizes": "<i4", "starts": "<i4", "places": "<u2", "counts": "<u4"}
INDEX_SCHEMA = "n_docs long, n_terms long, terms binary, " + ", ".join(f"{name} binary" for name in ARRAYS)


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, with repeats; NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches, BLOCK_DOCS):
        batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
        numbers = defaultdict()
        numbers.default_factory = numbers.__len__
        found = [np.fromiter(map(numbers.__getitem__, terms(t)), np.int32) for t in batch.column(1).to_pylist()]
        sizes = np.array([len(f) for f in found], np.int64)
        kept = np.flatnonzero(sizes)
        if not len(kept):
            continue
        place = np.repeat(np.arange(len(kept)), sizes[kept])
        lists, counts = np.unique(np.concatenate(found) * np.int64(len(kept)) + place, return_counts=True)
        starts = np.searchsorted(lists, np.arange(len(numbers) + 1) * len(kept))
        columns = batch.column(0).to_numpy()[kept], sizes[kept], starts, lists % len(kept), counts
        packed = [c.astype(t).tobytes() for c, t in zip(columns, ARRAYS.values(), strict=True)]
        row = len(kept), int(sizes.sum()), b" ".join(numbers), *packed
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["n_docs", "n_terms", "terms", *ARRAYS])


def index_documents(docs: DataFrame) -> DataFrame:
    """The index over the whole texts of ``docs(doc_id, text)``, written to the shared folder.

    Texts without terms and rows without a doc_id are left out.  Rows that repeat are documents of
    their own.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return written(texts.where("doc_id is not null").mapInArrow(_index, INDEX_SCHEMA))


def _documents_with(wanted: set[bytes]):
    """In how many documents of each block the wanted terms are."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, starts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sizes = np.diff(np.frombuffer(starts, ARRAYS["starts"]))
                held = [(t, int(n)) for t, n in zip(words.split(b" "), sizes, strict=True) if t in wanted]
                found, counts = zip(*held, strict=True) if held else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(counts, pa.int64())], ["term", "df"])

    return run


class _Block:
    """One block of the index, with the scores of its terms as queries ask for them."""

    def __init__(self, row: dict, weights: dict[bytes, int], total: int, length: int):
        self.docs, sizes, self.starts, self.places, self.counts = (np.frombuffer(row[c], t) for c, t in ARRAYS.items())
        self.row_of = {t: k for k, t in enumerate(row["terms"].split(b" ")) if t in weights}
        self.weights = weights
        # Python's integers, as the products can outgrow 64 bits.
        self.m = np.array([50 + 50 * n * total // length for n in sizes.tolist()], np.int64)
        self.lists, self.dense = {}, {}

    def scored(self, term: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold ``term`` and what it adds to their scores."""
        if term not in self.lists:
            k = self.row_of[term]
            part = slice(self.starts[k], self.starts[k + 1])
            places, tf = self.places[part], self.counts[part].astype(np.int64)
            self.lists[term] = places, self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * self.m[places]))
        return self.lists[term]

    def spread(self, places: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores by range and document, and the highest of each range."""
        out = np.zeros(-(-len(self.docs) // RANGE) * RANGE, np.int64)
        np.add.at(out, places, scores)
        out = out.reshape(-1, RANGE)
        return out, out.max(1)

    def long(self, term: bytes) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.dense:
            self.dense[term] = self.spread(*self.scored(term))
        return self.dense[term]

    def search(self, query: list[bytes], best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best``, the scores and documents found so far, with those of this block."""
        held = [t for t in query if t in self.row_of]
        if not held:
            return best
        short = [t for t in held if len(self.scored(t)[0]) * SHORT < len(self.docs)]
        lists = [self.long(t) for t in set(held).difference(short)]
        if short:
            lists.append(self.spread(*(np.concatenate(x) for x in zip(*map(self.scored, short), strict=True))))
        bounds = reduce(np.add, (top for _, top in lists))
        scores, docs = best
        for r in range(len(bounds)):
            least = scores[-1] if len(scores) == k else 1
            if bounds[r] < least:
                continue
            found = reduce(np.add, (values[r] for values, _ in lists))
            good = np.flatnonzero(found >= least)
            if len(good):
                scores, docs = np.r_[scores, found[good]], np.r_[docs, self.docs[good + r * RANGE]]
                order = np.lexsort((docs, -scores))[:k]
                scores, docs = scores[order], docs[order]
        return scores, docs


def _search(queries: list[list[bytes]], weights: dict[bytes, int], total: int, length: int, k: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            for n in range(batch.num_rows):
                block = _Block({c: batch.column(c)[n].as_py() for c in batch.schema.names}, weights, total, length)
                best = [block.search(q, b, k) for q, b in zip(queries, best, strict=True)]
        numbers = np.repeat(np.arange(len(queries)), [len(s) for s, _ in best])
        scores, docs = (np.concatenate([none, *x]) for x in zip(*best, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (numbers, docs, scores)], ["query", "doc_id", "score"])

    return run


def _query_blocks(items: DataFrame) -> Iterator[list[tuple[int, list[bytes]]]]:
    """The queries as (item_id, distinct terms), in lists of about ``QUERY_BYTES`` at most."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).toLocalIterator():
        found = list(dict.fromkeys(terms(text)))
        if found:
            block.append((item_id, found))
            size += sum(map(len, found))
        if size > QUERY_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search(index: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents for the text of every row of ``items(item_id, text)``.

    Returns ``item_id, rank, doc_id, score``, ranks from 1 and equal scores by doc_id.  Rare terms and short
    documents weigh more; a term counts once per item.  Documents without a score above 0 are left out, so
    items without terms, or with unknown ones only, have no rows.  Rows that repeat an item_id
    are searched for one by one.

    Each pass over the index takes a bounded block of queries, which the driver reads in turn.
    """
    spark = index.sparkSession
    total, length = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    results = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _query_blocks(items) if total else ():
        wanted = {t for _, q in block for t in q}
        held = index.select("terms", "starts").mapInArrow(_documents_with(wanted), "term binary, df long")
        known = held.groupBy("term").agg(F.sum("df").alias("df")).collect()
        weights = {bytes(r["term"]): math.floor(1000 * math.log((2 * total + 2) / (2 * r["df"] + 1))) for r in known}
        queries = [[t for t in q if weights.get(t)] for _, q in block]
        found = index.mapInArrow(_search(queries, weights, total, length, k), "query long, doc_id long, score long")
        # The best of many tasks are first narrowed in parts, so that no query's rows meet in one task at once.
        for keys in (["query", F.pmod(F.xxhash64("doc_id"), F.lit(64))], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ids = spark.createDataFrame([(n, item_id) for n, (item_id, _) in enumerate(block)], "query long, item_id long")
        results = results.union(found.join(ids, "query").select("item_id", "rank", "doc_id", "score"))
    return results
