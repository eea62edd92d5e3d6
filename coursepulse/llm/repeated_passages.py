"""Repeated passages: seed on winnowed anchors, extend, cut what repeats.

A passage repeats when ``window`` consecutive words of a document occur
anywhere else.  Each window is given the lowest hash of its short word runs as
its anchor, so equal windows always share an anchor and neighbouring windows
mostly have the same one.  Only anchors that several places share are looked
at further.  Each such place is first extended to the whole stretch of windows
under its anchor; equal stretches repeat as a whole.  Where stretches differ,
one place of each is extended word by word to find the windows that still agree.
Copies of a passage are counted, never paired, so a passage in a third of all
documents costs one row per copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.shared import written
from coursepulse.llm.text import BASE, list_array, runs_hash, small_batches, word_hashes

#: Words in the runs that anchors are chosen from; documents seldom share so many by chance.
SEED_WORDS = 8

STRETCHES = "row_id long, start int, windows int, anchor long, stretch long"


def _window_anchors(hashes: np.ndarray, window: int) -> np.ndarray:
    """The lowest seed hash within each window, by doubling the span of the minimum."""
    seeds = runs_hash(hashes, min(SEED_WORDS, window))
    span = window - min(SEED_WORDS, window) + 1
    width, lowest = 1, seeds
    while 2 * width <= span:
        lowest = np.minimum(lowest[:-width], lowest[width:])
        width *= 2
    return np.minimum(lowest[: len(seeds) - span + 1], lowest[span - width :][: len(seeds) - span + 1])


def _stretches(hashes: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows, anchor and hash of each stretch of windows with one anchor."""
    anchors = _window_anchors(hashes, window)
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    ends = np.r_[starts[1:], len(anchors)]
    whole = runs_hash(hashes, window)
    with np.errstate(over="ignore"):
        # A stretch is set by its windows: the first one and the last one, and how many lie between.
        steps = np.add.reduceat(whole * np.uint64(BASE) ^ (whole >> np.uint64(29)), starts)
        digest = (whole[starts] * np.uint64(BASE) + whole[ends - 1]) * np.uint64(BASE) + steps
    return starts, ends - starts, anchors[starts], digest + (ends - starts).astype(np.uint64)


def _repeats_inside(hashes: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that occur more than once in this document."""
    whole = runs_hash(hashes, window)
    ordered = np.sort(whole)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.empty(0, np.int64)
    order = np.argsort(whole, kind="stable")
    same = whole[order][1:] == whole[order][:-1]
    return np.sort(order[np.r_[False, same] | np.r_[same, False]])


def _as_ranges(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted numbers as ranges: first ones and lengths."""
    if not len(starts):
        return starts, starts
    first = np.flatnonzero(np.r_[True, np.diff(starts) > 1])
    return starts[first], np.diff(np.r_[first, len(starts)])


def _find_stretches(window: int):
    """The stretches of each text, and with neither anchor nor hash those that repeat inside it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            parts = []
            for row_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                hashes = word_hashes(text, lower=False)
                if len(hashes) < window:
                    continue
                starts, counts, anchors, digests = _stretches(hashes, window)
                parts.append((np.full(len(starts), row_id), starts, counts, anchors, digests, np.zeros(len(starts), bool)))
                inside = _as_ranges(_repeats_inside(hashes, window))
                blank = np.zeros(len(inside[0]), np.uint64)
                parts.append((np.full(len(blank), row_id), *inside, blank, blank, np.ones(len(blank), bool)))
            if parts:
                ids, starts, counts, anchors, digests, inner = map(np.concatenate, zip(*parts, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()),
                        pa.array(starts.astype(np.int32)),
                        pa.array(counts.astype(np.int32)),
                        pa.array(anchors.view(np.int64), mask=inner),
                        pa.array(digests.view(np.int64), mask=inner),
                    ],
                    ["row_id", "start", "windows", "anchor", "stretch"],
                )

    return run


def _extend(window: int):
    """The hash of each single window of the given stretches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            stretches, offsets, wholes = [], [], []
            for text, places in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                whole = runs_hash(word_hashes(text, lower=False), window).view(np.int64)
                for place in places:
                    stretches.append(np.full(place["windows"], place["stretch"]))
                    offsets.append(np.arange(place["windows"], dtype=np.int32))
                    wholes.append(whole[place["start"] : place["start"] + place["windows"]])
            if stretches:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (stretches, offsets, wholes)], ["stretch", "offset", "whole"]
                )

    return run


def _cut(window: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            totals, removed, kept = [], [], []
            for text, ranges in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or "").encode("utf-8", "surrogatepass").split()
                covered = np.zeros(len(words) + 1, np.int64)
                for r in ranges or []:
                    covered[r["start"]] += 1
                    covered[r["start"] + r["windows"] + window - 1] -= 1
                keep = np.flatnonzero(np.cumsum(covered[:-1]) == 0)
                totals.append(len(words))
                removed.append(len(words) - len(keep))
                kept.append(b" ".join([words[i] for i in keep] if ranges else words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(totals, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
                    pa.array([k.decode("utf-8", "surrogatepass") for k in kept], pa.string()),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    return run


def repeated_windows(docs: DataFrame, window: int = 35) -> DataFrame:
    """Ranges of repeated windows: ``row_id, ranges(start, windows)`` for ``docs(row_id, text)``."""
    places = written(docs.select("row_id", "text").mapInArrow(_find_stretches(window), STRETCHES))
    seeds = (
        places.where("anchor is not null")
        .groupBy("anchor")
        .agg(F.count("*").alias("n"), F.min("stretch").alias("low"), F.max("stretch").alias("high"))
        .where("n > 1")
        .select("anchor", (F.col("low") != F.col("high")).alias("differ"))
    )
    shared = written(places.join(seeds, "anchor"))
    by_stretch = written(
        shared.groupBy("stretch").agg(
            F.count("*").alias("copies"), F.max("differ").alias("differ"), F.min(F.struct("row_id", "start", "windows")).alias("p")
        )
    )
    whole = by_stretch.where("copies > 1").select("stretch", F.lit(None).cast("array<int>").alias("offsets"))
    to_extend = (
        by_stretch.where("differ")
        .groupBy("p.row_id")
        .agg(F.collect_list(F.struct("stretch", "p.start", "p.windows")).alias("places"))
    )
    single = docs.join(to_extend, "row_id").select("text", "places").mapInArrow(
        _extend(window), "stretch long, offset int, whole long"
    )
    single = written(single)
    agreeing = single.groupBy("whole").agg(F.min("stretch").alias("low"), F.max("stretch").alias("high")).where("low <> high")
    parts = (
        single.join(agreeing.select("whole"), "whole", "left_semi")
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_set("offset")).alias("offsets"))
        .join(whole.select("stretch"), "stretch", "left_anti")
    )
    # Offsets that follow one another become one range; a whole stretch is one range already.
    found = shared.join(whole.union(parts), "stretch").select(
        "row_id",
        F.explode(
            F.when(F.col("offsets").isNull(), F.array(F.struct("start", "windows"))).otherwise(
                F.transform("offsets", lambda o: F.struct((F.col("start") + o).alias("start"), F.lit(1).alias("windows")))
            )
        ).alias("r"),
    )
    inside = places.where("anchor is null").select("row_id", F.struct("start", "windows"))
    return found.union(inside).groupBy("row_id").agg(F.collect_list("r").alias("ranges"))


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Cut every word of ``docs(doc_id, text)`` that a repeated window covers.

    Words are compared unchanged and windows are judged on the input, so all
    copies of a passage go, in the same document too.  Returns one row per document: ``doc_id,
    n_words, n_removed, kept_sha256, kept_text``, with the kept words joined by
    single spaces.  NULL and blank texts have no words.  Each row counts as a
    document of its own, so rows that repeat a doc_id are copies of each
    other.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("row_id", F.xxhash64("doc_id", "text"))
    ranges = repeated_windows(texts, window)
    return texts.join(ranges, "row_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
