"""Lines that repeat across documents, exactly or nearly.

How much two near lines may differ grows with the shorter one:

* from 10 characters on by one edit, from 40 on by two,
* from 12 words on by whole words, about one in ten (``WORD_BANDS``).

Equal lines are one from the start.  Different lines that meet in one of these ways are compared in full:

* Short lines one edit apart are equal once the right character is left out of either.
* Lines of few words within two edits agree in one of three segments, moved by a few places at most.
  So each is filed under its segments, by length, and looks up those of its own substrings that
  could match a segment of a line as long or slightly shorter.
* A few changed words destroy a known number of a long line's phrases at most.  So two near lines share one of
  their rarest phrases, if each is filed under one more than that number.  As rare ones
  go first, lines that only share a common passage don't meet.

Keys are computed with numpy (``line_keys``), all else as built-in expressions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm import line_keys
from coursepulse.llm.graph import connected_components, link_within_buckets
from coursepulse.llm.shared import each_once, rows_among, written

#: Characters from which on a line has near lines at all, and from which on they may differ by ``EDITS`` edits.
SHORT, LONG, EDITS = 10, 40, 2

#: (first, last, run): lines of this many words may differ in one word less than they have runs of ``run`` words.
WORD_BANDS = [(12, 23, 6), (24, 39, 8), (40, None, 10)]

#: Words in a phrase.  A changed word destroys as many phrases of a line, an edit that splits or joins words one more.
PHRASE = 3

#: From so many words on, a line has more phrases than ``EDITS`` edits can destroy.
MANY_WORDS = 24


def _lookups(edits: int) -> list[tuple[int, int, int]]:
    """(length difference, segment, shift) of the substrings that a line looks up.

    An edit before a segment moves it by at most one place, and so does one
    after it; only shifts that leave enough edits on both sides can match.
    """
    found = []
    for less in range(edits + 1):
        for k in range(edits + 1):
            low, high = max(-k, less - (edits - k)), min(k, less + (edits - k))
            found += [(less, k, shift) for shift in range(low, high + 1)]
    return found


def _by_characters(lines: DataFrame) -> DataFrame:
    """Keys of lines that a few edits can make equal."""
    keys = line_keys.character_keys(LONG, LONG, EDITS, _lookups(EDITS), MANY_WORDS + EDITS)
    return lines.select("line_id", "line").mapInArrow(keys, line_keys.KEY_COLUMNS)


def line_table(docs: DataFrame) -> DataFrame:
    """Every non-blank line of ``docs(doc_id, text)``: ``row_id, doc_id, position, line, line_id``.

    Arrays are exploded as outer ones here and below: for others, Spark adds a filter that computes the array again.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return (
        texts.select(F.xxhash64("doc_id", "text").alias("row_id"), "doc_id", F.split("text", "\n").alias("lines"))
        .select("row_id", "doc_id", F.posexplode_outer("lines").alias("position", "line"))
        .withColumn("line", F.trim("line"))
        .where("line <> ''")
        .withColumn("line_id", F.xxhash64("line"))
    )


def _word_count(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _allowed_words(words: Column) -> Column:
    """How many words may differ if the shorter line has ``words`` words."""
    allowed = F.lit(0)
    for first, _, run in WORD_BANDS:
        allowed = F.when(words >= first, F.floor(words / run).cast("int") - 1).otherwise(allowed)
    return allowed


def _destroyed(words: np.ndarray) -> np.ndarray:
    """How many phrases of a line of so many words the allowed changes can destroy."""
    found = np.where(words >= MANY_WORDS, EDITS * (PHRASE + 1), 0)
    for first, last, run in WORD_BANDS:
        found = np.where((words >= first) & (words <= (last or words)), np.maximum(found, (words // run - 1) * PHRASE), found)
    return found


def _commonness(lines: DataFrame) -> np.ndarray:
    """For each slot of phrase hashes, how much fuller than usual it is, as a power of two."""
    found = lines.select("line_id", "line").mapInArrow(line_keys.phrase_counts(PHRASE, WORD_BANDS[0][0]), "slot int, n long")
    counts = np.zeros(line_keys.SLOTS)
    for slot, n in found.groupBy("slot").agg(F.sum("n")).toPandas().itertuples(index=False):
        counts[slot] = n
    return np.log2(counts / max(counts.mean(), 1) + 1).astype(np.uint8)


def _by_words(lines: DataFrame) -> DataFrame:
    """Keys of the rarest phrases of every line of many words, one more than the changes allowed can destroy."""
    keys = line_keys.phrase_keys(PHRASE, WORD_BANDS[0][0], _commonness(lines), _destroyed)
    return lines.select("line_id", "line").mapInArrow(keys, line_keys.KEY_COLUMNS)


def _fits(a: Column, b: Column) -> Column:
    """Whether two lines can be near: no near lines fail this, and it spares comparing texts that only share a phrase.

    Of the bits that tell odd numbers of words, a changed word flips two, and an edit that splits or joins words three.  An edit
    flips two of those for characters, which lines of few words have.
    """

    def flipped(*columns: str) -> Column:
        return sum((F.bit_count(a[c].bitwiseXOR(b[c])) for c in columns), F.lit(0))

    words = F.least(a["words"], b["words"])
    changed, apart = _allowed_words(words), F.abs(a["words"] - b["words"])
    edited = (apart <= EDITS) & (flipped(*line_keys.PARITY) <= EDITS * 3) & ((words >= MANY_WORDS) | (flipped("letters") <= EDITS * 2))
    return edited | ((apart <= changed) & (flipped(*line_keys.PARITY) <= changed * 2))


def _word_codes(line: Column) -> Column:
    """``line`` with one character for each word, so that an edit is a changed word; two words share one by a chance of one in a million."""
    code = F.transform(F.split(line, " "), lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(1 << 20)) + (1 << 16)), 8, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-32")


def near_line_groups(lines: DataFrame) -> DataFrame:
    """Groups of different lines that are near one another: ``line_id, group_id``, for ``lines(line_id, line)``, where repeats count once.

    A line of less than ``SHORT`` characters has no near lines: there, one edit can change all it says.
    """
    once = each_once(lines.select("line_id", "line").where(F.length("line") >= SHORT), "line_id")
    # Numbers in the order of the rows take less room in a shuffle than hashes.
    numbered = written(once.select(F.monotonically_increasing_id().alias("number"), "line_id", "line"))
    sized = numbered.select(F.col("number").alias("line_id"), "line")
    few_words = _word_count(F.col("line")) < MANY_WORDS + EDITS
    keys = _by_characters(sized.where((F.length("line") <= LONG) | few_words)).union(_by_words(sized))

    def verify(pairs: DataFrame) -> DataFrame:
        texts = rows_among(sized, "line_id", pairs.select(F.explode(F.array("a", "b"))))
        texts = texts.select("line_id", "line", F.length("line").alias("size"), _word_count(F.col("line")).alias("words"))
        texts = written(texts.withColumn("codes", F.when(F.col("words") >= WORD_BANDS[0][0], _word_codes(F.col("line")))))
        edits = F.levenshtein("la", "lb", EDITS)
        few = (edits >= 0) & (edits <= F.when(F.least("sa", "sb") < LONG, 1).otherwise(EDITS))
        allowed = _allowed_words(F.least("wa", "wb"))
        alike = (allowed > 0) & (F.call_function("levenshtein", F.col("ca"), F.col("cb"), allowed) >= 0)
        both = pairs.join(texts.toDF("a", "la", "sa", "wa", "ca"), "a").join(texts.toDF("b", "lb", "sb", "wb", "cb"), "b")
        return both.where(few | F.coalesce(alike, F.lit(False))).select("a", "b")

    marks = sized.mapInArrow(line_keys.line_marks(MANY_WORDS + EDITS), ", ".join(f"{c} long" for c in line_keys.MARK_COLUMNS))
    links = link_within_buckets(keys, verify, _fits, line_keys.MARK_COLUMNS[1:], marks=marks)
    groups = written(connected_components(links).toDF("number", "group_id"))
    return numbered.select("number", "line_id").join(groups, "number").select("line_id", "group_id")


def duplicate_lines(docs: DataFrame) -> DataFrame:
    """The lines of each document that an earlier one repeats.

    Returns one row per distinct row of ``docs(doc_id, text)``: ``row_id, doc_id, n_lines,
    n_removed, removed`` with the positions (from 0) of the lines that are not
    the first of their group; documents come in the order of their ids.  Lines are
    compared without outer blanks, and blank lines never count.  A NULL or
    blank text has no lines.  Rows that repeat doc_id and text count once.  Other
    columns are ignored.
    """
    lines = line_table(docs)
    near = near_line_groups(lines)
    placed = lines.select("row_id", "doc_id", "position", "line_id")
    first = F.min(F.struct("doc_id", "row_id", "position"))
    repeated = written(placed.groupBy("line_id").agg(first.alias("first"), F.count("*").alias("n")).join(near, "line_id", "left"))
    exact = repeated.where("group_id is null and n > 1").select("line_id", "first")
    grouped = repeated.where("group_id is not null")
    heads = grouped.groupBy("group_id").agg(F.min("first").alias("head"))
    heads = grouped.join(heads, "group_id").select("line_id", F.col("head").alias("first"))
    spare = (
        placed.join(exact.union(heads), "line_id")
        .where("row_id <> first.row_id or position <> first.position")
        .groupBy("row_id")
        .agg(F.sort_array(F.collect_set("position")).alias("removed"))
    )
    text = F.col("text").cast("string")
    all_rows = docs.select(
        F.xxhash64(F.col("doc_id").cast("long"), text).alias("row_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.size(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.trim(x) != "")).cast("long").alias("n_lines"),
    ).distinct()
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return all_rows.join(spare, "row_id", "left").select(
        "row_id", "doc_id", "n_lines", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed")
    )


def remove_duplicate_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that an earlier document repeats, all other columns unchanged.

    This holds for every document, however many of its lines repeat; a whole copy is left with an empty text.
    """
    cuts = duplicate_lines(docs).where("n_removed > 0").select("row_id", "removed")
    key = F.xxhash64(docs["doc_id"].cast("long"), docs["text"].cast("string"))
    lines = F.split(docs["text"], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), cuts["removed"])
    text = F.when(cuts["row_id"].isNull(), docs["text"]).otherwise(F.array_join(F.transform(kept, lambda at: F.get(lines, at)), "\n"))
    columns = [text.alias(c) if c.lower() == "text" else docs[c] for c in docs.columns]
    return docs.join(cuts, key == cuts["row_id"], "left").select(*columns)
