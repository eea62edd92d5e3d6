"""Words, word hashes and batches shared by the text operators.

A word is a maximal run of characters other than the space and the control
characters 9 to 13.  In Python this is exactly ``bytes.split()`` on UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_GAP = r"[ \x09-\x0D]+"

#: An odd 64-bit multiplier; sequences of word hashes are hashed as polynomials in it.
BASE = 0x9E3779B97F4A7C15


def words(text: Column) -> Column:
    """The words of a text as an array column; NULL and blank texts have none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def word_hashes(text: str | None, lower: bool) -> np.ndarray:
    """64-bit hash of each word, in order; ``lower`` folds A-Z first."""
    data = (text or "").encode("utf-8", "surrogatepass")
    found = (data.lower() if lower else data).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))


def runs_hash(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes, by doubling the run length."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total, done, block, width = None, 0, hashes, 1
    rest = size
    with np.errstate(over="ignore"):
        while rest:
            if rest & 1:
                part = block[done : done + n]
                total = part.copy() if total is None else total * np.uint64(pow(BASE, width, 1 << 64)) + part
                done += width
            rest >>= 1
            if rest:
                block = block[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + block[width:]
                width *= 2
    return total


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the lower-cased word shingles.

    A text with fewer words than ``size`` has its whole sequence as its only
    shingle; a text without words has none.
    """
    hashes = word_hashes(text, lower=True)
    if len(hashes) == 0:
        return hashes
    return np.unique(runs_hash(hashes, min(size, len(hashes))))


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in slices, so that few texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def list_array(parts: list[np.ndarray], dtype: type) -> pa.ListArray:
    """One list per part, from numpy arrays without Python objects per element."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.empty(0, dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(dtype)))
