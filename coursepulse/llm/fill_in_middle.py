"""Fill-in-the-middle texts: a document cut at two characters, with its parts in another order.

Cuts are counted in characters, but texts are stored as UTF-8.  A rolling hash
splits the bytes into chunks whose ends depend on the content alone, so passages
that documents share become the same chunks.  What a chunk adds to its text (its number
of characters, and whether it holds a marker) is worked out once per content and
remembered.  Adding up the chunks' counts leads to the chunk that holds a cut, and only there are
single characters looked at.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.text import small_batches

#: Marks in front of the parts; a text that holds one of them stays plain.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = re.compile(b"<[PSM]>")

#: Chunks end where the top ``END_BITS`` bits of the hash of ``2 ** DOUBLINGS`` bytes are zero, but not within ``LEAST`` bytes of such a place.
DOUBLINGS, END_BITS, LEAST = 4, 9, 64

#: Longer chunks are not remembered, so that a worker's memory of chunks stays under 64 MB.
LONGEST, REMEMBERED = 4096, 1 << 14

BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 32, 256, dtype=np.uint32)
BLOCK = 1 << 20


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of ``text`` end; the last one ends with the text."""
    data, width, found = np.frombuffer(text, np.uint8), 1 << DOUBLINGS, []
    for start in range(0, max(len(data) - width + 1, 0), BLOCK):
        rolling = BYTE_CODES[data[start : start + BLOCK + width - 1]]
        for step in (1 << k for k in range(DOUBLINGS)):
            rolling = rolling[step:] + (rolling[:-step] << np.uint32(step))
        found.append(np.flatnonzero(rolling >> np.uint32(32 - END_BITS) == 0) + start + width)
    ends = np.concatenate(found) if found else np.empty(0, np.int64)
    ends = ends[np.diff(ends, prepend=0) >= LEAST]
    return [*ends[ends < len(data)].tolist(), len(data)]


def _starts(chunk: bytes) -> np.ndarray:
    """For every byte, whether a character begins there."""
    return np.frombuffer(chunk, np.int8) >= -64


def _summary(chunk: bytes) -> tuple[int, bool]:
    """How many characters begin in a chunk, and whether it holds a whole marker."""
    return int(np.count_nonzero(_starts(chunk))), MARKER.search(chunk) is not None


_remembered_summary = lru_cache(REMEMBERED)(_summary)


class ChunkedText:
    """A text as chunks with their counts of characters."""

    def __init__(self, text: bytes):
        self.text = text
        self.ends = chunk_ends(text)
        begins = [0, *self.ends[:-1]]
        chunks = (text[a:b] for a, b in zip(begins, self.ends, strict=True))
        parts = [_remembered_summary(c) if len(c) <= LONGEST else _summary(c) for c in chunks]
        self.counts = list(accumulate((n for n, _ in parts), initial=0))
        # A marker of three bytes can also lie across the end of a chunk.
        self.marked = any(m for _, m in parts) or any(MARKER.search(text[max(e - 2, 0) : e + 2]) for e in self.ends)

    def __len__(self) -> int:
        return self.counts[-1]

    def place(self, characters: int) -> int:
        """The byte at which the text has had this many characters."""
        if characters >= len(self):
            return len(self.text)
        k = bisect_right(self.counts, characters) - 1
        begin = self.ends[k - 1] if k else 0
        return begin + int(np.flatnonzero(_starts(self.text[begin : self.ends[k]]))[characters - self.counts[k]])


def _rearranged(text: bytes, doc_id: int | None, seed: int, plain: int, suffix_first: int) -> tuple:
    """(characters, form, characters of the prefix, of the middle, output) of one text."""
    chunked = ChunkedText(text)
    n = len(chunked)
    if doc_id is None or n == 0 or chunked.marked:
        return n, "plain", None, None, text
    drawn = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[k : k + 8], 16) for k in range(0, 32, 8))
    if h3 % 100 >= 100 - plain:
        return n, "plain", None, None, text
    first, last = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b = chunked.place(first), chunked.place(last)
    parts = {PREFIX: text[:a], SUFFIX: text[b:], MIDDLE: text[a:b]}
    form, order = ("spm", (SUFFIX, PREFIX, MIDDLE)) if h4 % 100 < suffix_first else ("psm", (PREFIX, SUFFIX, MIDDLE))
    return n, form, first, last - first, b"".join(mark.encode() + parts[mark] for mark in order)


def rearrange(docs: DataFrame, seed: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Move the middle of each text of ``docs(doc_id, text)`` to its end.

    Returns ``doc_id, n_chars, form, prefix_chars, middle_chars, output``.  The form
    ``psm`` has the prefix first and ``spm`` the suffix, in ``suffix_first`` percent of the rearranged texts.
    ``plain`` percent of all texts stay as they are, and so do empty texts, texts that hold
    a marker, and rows without a doc_id, as cuts are drawn from ``seed`` and doc_id.  A NULL text
    counts as empty.  Rows that repeat are cut alike.  Other columns are ignored.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(0).to_pylist(), strict=True)
            rows = [_rearranged(text or b"", doc_id, seed, plain, suffix_first) for text, doc_id in texts]
            n, form, prefix, middle, output = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(form, pa.string()), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["doc_id", "n_chars", "form", "prefix_chars", "middle_chars", "output"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_chars long, form string, prefix_chars long, middle_chars long, output string"
    return texts.mapInArrow(run, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``rearrange`` turned into ``output``."""

    def part(mark: str, following: str | None) -> Column:
        rest = F.split_part(output, F.lit(mark), F.lit(2))
        return F.split_part(rest, F.lit(following), F.lit(1)) if following else rest

    psm = F.concat(part(PREFIX, SUFFIX), part(MIDDLE, None), part(SUFFIX, MIDDLE))
    spm = F.concat(part(PREFIX, MIDDLE), part(MIDDLE, None), part(SUFFIX, PREFIX))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)
