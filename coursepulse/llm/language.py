"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to ``ORDER`` bytes long.  A byte is
coded in the longest context that has seen it; each shorter context costs an
escape, and bytes that the longer context would have coded itself are left out
there.  With the counts frozen, every (context, byte) has a fixed code length,
so a text's length in bits under each language is a sum of table lookups.  The
language that codes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.text import small_batches

#: Context bytes, and kinds of bytes: letters, white space, digits, other ASCII, and 35 for the rest.
ORDER, KINDS = 2, 64

UNKNOWN = "und"

#: A text is in a language if it takes at most this many times the bits of the language's training texts, and
#: chance gets this many standard deviations on top, which matters for short texts.
MOST_BITS, CHANCE = 2.0, 6.0

#: The languages, a column of code lengths for each, and the mean and standard deviation of the bits per byte of its training texts.
Model = tuple[list[str], np.ndarray, np.ndarray]


def _kinds() -> np.ndarray:
    kinds = np.empty(256, np.uint32)
    for b in range(256):
        c = chr(b).lower()
        kinds[b] = 29 + b % 35 if b > 127 else ord(c) - 97 if "a" <= c <= "z" else 26 if c.isspace() else 27 if c.isdigit() else 28
    return kinds


BYTE_KINDS = _kinds()


def _contexts(text: str) -> np.ndarray:
    """Each byte with the ``ORDER`` bytes before it, as one number; a text starts after white space."""
    data = np.frombuffer(b" " * ORDER + text.encode("utf-8", "replace"), np.uint8)
    kinds = BYTE_KINDS[data]
    key = kinds[: len(kinds) - ORDER]
    for k in range(1, ORDER + 1):
        key = key * KINDS + kinds[k : len(kinds) - ORDER + k]
    return key


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in small_batches(batches):
        for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            counts = totals.setdefault(lang, np.zeros(KINDS ** (ORDER + 1), np.int64))
            np.add.at(counts, _contexts(text), 1)
    for lang, counts in totals.items():
        keys = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(keys), pa.string()), pa.array(keys.astype(np.int32)), pa.array(counts[keys])],
            ["lang", "context", "n"],
        )


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each byte kind after each context, from the counts of all (context, byte)."""
    counts = counts.reshape((KINDS,) * (ORDER + 1)).astype(np.float64)
    shorter = np.full(KINDS, 1 / KINDS)
    for order in range(ORDER + 1):
        n = counts.sum(axis=tuple(range(ORDER - order)))
        seen = n > 0
        total, kinds = n.sum(-1, keepdims=True), seen.sum(-1, keepdims=True)
        rest = np.where(seen, 0, shorter).sum(-1, keepdims=True)
        escape = np.where(rest > 0, kinds, 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            known = n / (total + escape)
            novel = escape / (total + escape) * shorter / rest
        shorter = np.where(total == 0, shorter, np.where(seen, known, novel))
    return -np.log2(shorter).ravel()


def fit_languages(labelled: DataFrame, sample_docs: int = 2000) -> Model:
    """Code lengths per language from ``labelled(doc_id, text, lang)``.

    Counts come from at most ``sample_docs`` whole documents of each language, chosen by a
    hash of their ids.  Rows without text or label are left out.  Returns the
    languages in order, a table with one column per language, and the usual bits per byte.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    rows = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").where("text is not null and lang is not null")
    # Twice as many as needed are drawn before ranking, so no task ranks all documents of a common language.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) * F.col("count") < 2_000_000 * sample_docs
    drawn = rows.select("doc_id", "lang").join(rows.groupBy("lang").count(), "lang").where(draw)
    ids = drawn.select("doc_id", "lang").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample_docs)
    sample = rows.join(F.broadcast(ids.select("doc_id", "lang").distinct()), ["doc_id", "lang"], "left_semi")
    counted = sample.select("lang", "text").mapInArrow(_count, "lang string, context int, n long")
    table = counted.groupBy("lang", "context").agg(F.sum("n").alias("n")).toArrow()
    labels, contexts, n = (table[c].to_numpy(zero_copy_only=False) for c in ("lang", "context", "n"))
    languages = sorted(set(labels.tolist()))
    lengths = np.empty((KINDS ** (ORDER + 1), len(languages)), np.float32)
    usual = np.zeros((2, len(languages)))
    for k, lang in enumerate(languages):
        own = labels == lang
        lengths[:, k] = code_lengths(np.bincount(contexts[own], n[own], KINDS ** (ORDER + 1)))
        bits = lengths[contexts[own], k].astype(np.float64)
        mean = np.average(bits, weights=n[own])
        usual[:, k] = mean, np.sqrt(np.average((bits - mean) ** 2, weights=n[own]))
    return languages, lengths, usual


def _bits(text: str, lengths: np.ndarray) -> tuple[int, np.ndarray]:
    """Bytes of the text, and its length in bits under each language."""
    keys, bits = _contexts(text), np.zeros(lengths.shape[1])
    for start in range(0, len(keys), 1 << 16):
        bits += lengths[keys[start : start + (1 << 16)]].sum(axis=0, dtype=np.float64)
    return len(keys), bits


def _identify(text: str | None, languages: list[str], lengths: np.ndarray) -> tuple[str, float]:
    if not text or not languages or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    _, bits = _bits(text, lengths)
    best = int(bits.argmin())
    return languages[best], float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum())


def _recognised(text: str | None, model: Model) -> bool:
    languages, lengths, (mean, deviation) = model
    if not text or not any(map(str.isalpha, text)):
        return False
    if not languages:
        return True
    size, bits = _bits(text, lengths)
    best = int(bits.argmin())
    return bool(bits[best] <= MOST_BITS * mean[best] * size + CHANCE * deviation[best] * size**0.5)


def _predict(languages: list[str], lengths: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [_identify(text, languages, lengths) for text in batch.column(1).to_pylist()]
            names, scores = ([f[k] for f in found] for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
            )

    return run


def identify_languages(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, lang_pred, score``.

    ``score`` is the share of the winning language if all were equally likely
    beforehand.  A text that is NULL or has no letter, or any text when no
    language was learned, is ``und`` with a score of 0.  Equal code lengths go to the
    first language in alphabetical order.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_predict(*model[:2]), "doc_id long, lang_pred string, score double")


def drop_unidentified(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without the rows that are in none of the model's languages, all columns unchanged.

    These are texts without a letter, and texts that even the best language codes
    in far more bits per byte than its training texts, such as other languages or random
    letters.  When no language was learned, every text with a letter stays.
    """
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            known = [_recognised(text, model) for text in batch.column(at).to_pylist()]
            yield batch.filter(pa.array(known, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
