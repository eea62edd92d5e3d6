"""Keys under which near lines meet, computed with numpy for many lines at once.

All lines of a batch lie in one array of characters.  Running sums of a polynomial over it give
the hash of any substring from two of its entries, so a key costs the same however long its text is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coursepulse.llm.text import BASE

#: Phrases are counted in so many slots by their hashes, and told apart by so many bits.
SLOTS, HASH_BITS = 1 << 17, 43

#: Characters and lines that are worked on at a time; a longer line is worked on alone.
BATCH_CHARACTERS, BATCH_LINES = 1 << 19, 1 << 13

KEY_COLUMNS = "bucket long, id long, filed boolean"

#: Columns of 64 bits each that tell the words of a line.
PARITY = ["parity0", "parity1", "parity2", "parity3"]
MARK_COLUMNS = ["id", "words", "letters", *PARITY]

SPACE = 32


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of ``BASE`` from 0 to ``size``, and those of its inverse."""
    found = []
    for factor in (BASE, pow(BASE, -1, 1 << 64)):
        power = np.full(size + 1, factor, np.uint64)
        power[0] = 1
        found.append(np.cumprod(power, dtype=np.uint64))
    return found[0], found[1]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with all bits depending on all others."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(29))


def _bits(hashes: np.ndarray) -> np.ndarray:
    """One of 64 bits for each hash."""
    return np.uint64(1) << (hashes >> np.uint64(58))


class Lines:
    """A batch of lines: ``start``, ``size`` in characters, ``words`` (one more than spaces), ``first_word`` and hashes."""

    def __init__(self, lines: pa.Array):
        lines = lines.cast(pa.large_string())
        _, offsets, data = lines.buffers()
        ends = np.frombuffer(offsets, np.int64)[lines.offset : lines.offset + len(lines) + 1]
        raw = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]
        ends = ends - ends[0]
        first = (raw & 0xC0) != 0x80
        if not first.all():
            # The up to four bytes of a character make one number.
            at, padded = np.flatnonzero(first), np.append(raw, np.zeros(3, np.uint8))
            more, codes = np.ones(len(at), bool), raw[at].astype(np.uint64)
            for k in range(1, 4):
                byte = padded[at + k]
                more &= (byte & 0xC0) == 0x80
                codes |= np.where(more, byte, 0).astype(np.uint64) << np.uint64(8 * k)
            ends = np.append(0, np.cumsum(first))[ends]
        else:
            codes = raw.astype(np.uint64)
        self.start, self.end = ends[:-1], ends[1:]
        self.size = self.end - self.start
        self.codes = mixed((codes + np.uint64(1)) * np.uint64(BASE))
        self.power, self.inverse = _powers(1 << max(len(codes), BATCH_CHARACTERS).bit_length())
        self.sums = np.append(np.uint64(0), np.cumsum(self.codes * self.power[: len(codes)], dtype=np.uint64))
        spaces = np.flatnonzero(codes == SPACE)
        self.first_word = np.arange(len(lines)) + np.searchsorted(spaces, self.start)
        self.words = np.diff(np.append(self.first_word, len(lines) + len(spaces)))
        starts, stops = np.sort(np.append(self.start, spaces + 1)), np.sort(np.append(self.end, spaces))
        self.word_hashes = mixed(self.hashes(starts, stops))

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the characters from each ``start`` to ``end``, wherever they lie."""
        return (self.sums[end] - self.sums[start]) * self.inverse[start]

    def parity(self) -> list[np.ndarray]:
        """256 bits in four numbers, each telling whether an odd number of the line's words has it; a changed word flips two at most."""
        part = (self.word_hashes & np.uint64(3)).astype(np.int8)
        bits = _bits(self.word_hashes)
        return [np.bitwise_xor.reduceat(np.where(part == k, bits, np.uint64(0)), self.first_word) for k in range(len(PARITY))]

    def letters(self) -> np.ndarray:
        """The same for the characters of a line, in 64 bits."""
        return np.bitwise_xor.reduceat(_bits(self.codes), self.start)

    def phrases(self, size: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Line and hash of every run of ``size`` words in lines of at least ``least_words``."""
        line = np.repeat(np.arange(len(self.words)), self.words)
        n = max(len(line) - size + 1, 0)
        at = np.flatnonzero((line[:n] == line[len(line) - n :]) & (self.words >= least_words)[line[:n]])
        total = np.zeros(len(at), np.uint64)
        for k in range(size):
            total = total * np.uint64(BASE) + self.word_hashes[at + k]
        return line[at], mixed(total)


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Lines]]:
    """Ids and lines, few enough at a time for the memory of a task; the columns are ``id, line``, without blank lines."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = int(np.searchsorted(ends, before + BATCH_CHARACTERS, "right"))
            stop = min(max(stop, start + 1), start + BATCH_LINES)
            yield batch.column(0).slice(start, stop - start), Lines(batch.column(1).slice(start, stop - start))
            start = stop


def _rows(ids: pa.Array, line: np.ndarray, bucket: np.ndarray, filed: np.ndarray) -> pa.RecordBatch:
    """Rows of ``KEY_COLUMNS``: each has the place of a line in the batch and a bucket."""
    columns = [bucket.view(np.int64), ids.to_numpy()[line], filed]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["bucket", "id", "filed"])


def line_marks(few_words: int):
    """For ``mapInArrow``: what tells most different lines apart, as ``MARK_COLUMNS``, all long.

    Only lines of fewer than ``few_words`` words have ``letters`` other than 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lines in _batches(batches):
            letters = np.where(lines.words < few_words, lines.letters(), np.uint64(0))
            columns = [lines.words, letters, *lines.parity()]
            yield pa.RecordBatch.from_arrays([ids, *(pa.array(c.view(np.int64)) for c in columns)], MARK_COLUMNS)

    return run


def phrase_counts(size: int, least_words: int):
    """For ``mapInArrow``: how many phrases of ``size`` words each slot has, as ``slot int, n long``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for _, lines in _batches(batches):
            phrases = lines.phrases(size, least_words)[1]
            counts += np.bincount((phrases % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(counts[slots])], ["slot", "n"])

    return run


def phrase_keys(size: int, least_words: int, levels: np.ndarray, destroyed: Callable[[np.ndarray], np.ndarray]):
    """For ``mapInArrow``: the rarest phrases of every line, one more than ``destroyed`` tells for its number of words.

    ``levels`` has the commonness of each slot, below 32.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lines in _batches(batches):
            line, phrases = lines.phrases(size, least_words)
            level = levels[(phrases % np.uint64(SLOTS)).astype(np.int64)].astype(np.uint64)
            # One number to sort by: line, commonness, hash.
            ranked = (line.astype(np.uint64) << np.uint64(48)) | (level << np.uint64(HASH_BITS)) | (phrases >> np.uint64(64 - HASH_BITS))
            ranked.sort()
            ranked = ranked[np.diff(ranked, prepend=~ranked[:1]) != 0]
            line = (ranked >> np.uint64(48)).astype(np.int64)
            wanted = np.arange(len(line)) - np.searchsorted(line, line) <= destroyed(lines.words)[line]
            yield _rows(ids, line[wanted], ranked[wanted] << np.uint64(16), np.ones(wanted.sum(), bool))

    return run


def _without_one(lines: Lines, short: int) -> tuple[np.ndarray, np.ndarray]:
    """Line and key of every line of up to ``short`` characters, as it is and without each of them."""
    chosen = np.flatnonzero(lines.size <= short)
    line = np.repeat(chosen, lines.size[chosen] + 1)
    start, end = lines.start[line], lines.end[line]
    at = np.arange(len(line)) - np.searchsorted(line, line) + start
    after = np.minimum(at + 1, end)
    rest = (lines.sums[at] - lines.sums[start]) + (lines.sums[end] - lines.sums[after]) * lines.inverse[1]
    return line, mixed(rest * lines.inverse[start])


def _segments(lines: Lines, chosen: np.ndarray, edits: int, less: int, k: int, shift: int) -> np.ndarray:
    """Keys of the substrings of the ``chosen`` lines that could match segment ``k`` of a line with ``less`` characters fewer."""
    size = lines.size[chosen] - less
    longer = edits + 1 - size % (edits + 1)  # segments from this one on have one character more
    start = lines.start[chosen] + k * (size // (edits + 1)) + np.maximum(k - longer, 0) + shift
    found = lines.hashes(start, start + size // (edits + 1) + (k >= longer))
    return mixed(found + (size * (edits + 1) + k).astype(np.uint64) * np.uint64(BASE))


def character_keys(short: int, long: int, edits: int, places: list[tuple[int, int, int]], few_words: int):
    """For ``mapInArrow``: the keys of lines that may differ in characters.

    Lines of up to ``short`` characters are filed without each of them.  Those of at least ``long``, with fewer than ``few_words`` words,
    look up the ``places``: (length difference, segment, shift), and are filed under those without difference and shift.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, lines in _batches(batches):
            line, bucket = _without_one(lines, short)
            yield _rows(ids, line, bucket, np.ones(len(line), bool))
            chosen = np.flatnonzero((lines.size >= long) & (lines.words < few_words))
            for less, k, shift in places:
                bucket = _segments(lines, chosen, edits, less, k, shift)
                yield _rows(ids, chosen, bucket, np.full(len(chosen), less == 0 and shift == 0))

    return run
