"""Word bigram or trigram model with interpolated modified Kneser-Ney smoothing.

Spark counts the words, word pairs and, for trigrams, word triples of the training documents.  Words
are numbered, frequent ones first, so that runs of words take few bytes when they are
shuffled.  The counts are stored as lookup tables in the shared folder, one file per shard,
and workers map those files into memory to score texts, so a worker
holds in memory only what it looks up.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.shared import written
from coursepulse.llm.text import BASE, small_batches, word_hashes
from coursepulse.session import checkpoint_dir

#: Stand-in for the hash of the end of a text, which counts as a word.
END = np.uint64(0x85EBCA6B27D4EB4F)

#: Numbers of the begin of a text and of words that the model has not met; met words follow.
BEGIN, UNKNOWN, FIRST = 0, 1, 2

#: Words with more than this share of all tokens have what follows them spread over all shards; there are at most 1,000.
FREQUENT = 0.001

#: Tokens that are counted at a time.
CHUNK = 1_000_000

#: A table entry has so many bits for its value and the others to tell keys apart.  With 8 to 16 entries in a
#: bucket, one in 16 million keys that are not stored is taken for one that is.
VALUE_BITS = 4
LARGE = (1 << VALUE_BITS) - 1

#: Rows between the steps: columns of numbers for one shard.  ``kind`` tells what they count.
PACKED = "kind int, shard int, size int, columns array<binary>"
TRIPLES, PAIRS, CONTEXTS, WORDS, SIZES = range(5)


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = (before ^ (before >> np.uint64(32))) * np.uint64(BASE) + word
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return mixed ^ (mixed >> np.uint64(32))


def _shard(key: np.ndarray, shards: int) -> np.ndarray:
    return ((key >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)


def _runs(ordered: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]]) if len(ordered) else np.empty(0, np.int64)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Where each different key stands in ``keys``, and the sums of its ``values``."""
    order = np.argsort(keys)
    first = _runs(keys[order])
    return order[first], *(np.add.reduceat(v[order].astype(np.int64), first) if len(first) else first for v in values)


def _kinds(n: np.ndarray) -> list[np.ndarray]:
    """Whether a count is 1, 2, and 3 or more."""
    return [n == 1, n == 2, n >= 3]


def _sizes(n: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(n == k).sum() for k in (1, 2, 3, 4)], np.int64)


def _discounts(n: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2, and 3 or more, from how many counts are 1, 2, 3 and 4."""
    n1, n2, n3, n4 = (max(x, 0) for x in n)
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    raw = [1 - 2 * y * n2 / n1 if n1 else 0.5, 2 - 3 * y * n3 / n2 if n2 else 1.0, 3 - 4 * y * n4 / n3 if n3 else 1.5]
    return np.array([0.0, *(min(max(d, 0.1), k - 0.1) for k, d in enumerate(raw, 1))])


def _packed(kind: int, shard: np.ndarray, first: np.ndarray, *others: np.ndarray) -> pa.RecordBatch:
    """One row for each shard.  Rows are sorted by the first column, of which the steps are kept; equal bytes stand together."""
    order = np.argsort((shard.astype(np.uint64) << np.uint64(32)) | first.astype(np.uint64))
    shard, columns = shard[order], [c[order].astype(np.int64) for c in (first, *others)]
    starts = _runs(shard)
    ends = np.append(starts, len(shard))[1:]
    rows = []
    for start, end in zip(starts, ends, strict=True):
        parts = [np.diff(columns[0][start:end], prepend=0), *(c[start:end] for c in columns[1:])]
        rows.append([pa.compress(p.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) for p in parts])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.full(len(rows), kind, np.int32)),
            pa.array(shard[starts].astype(np.int32)),
            pa.array((ends - starts).astype(np.int32)),
            pa.array(rows, pa.list_(pa.binary())),
        ],
        ["kind", "shard", "size", "columns"],
    )


def _unpacked(table: pa.Table, kind: int, width: int) -> list[np.ndarray]:
    """The columns of all rows of a kind."""
    columns = [[np.empty(0, np.uint64)] for _ in range(width)]
    for k, size, parts in zip(table["kind"].to_pylist(), table["size"].to_pylist(), table["columns"], strict=True):
        if k == kind:
            for i, (column, part) in enumerate(zip(columns, parts, strict=True)):
                planes = np.frombuffer(pa.decompress(part.as_buffer(), size * 4, "zstd"), np.uint8).reshape(4, size)
                numbers = np.ascontiguousarray(planes.T).view("<u4")[:, 0].astype(np.uint64)
                column.append(numbers if i else np.cumsum(numbers, dtype=np.uint64))
    return [np.concatenate(c) for c in columns]


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tokens = [word_hashes(t, lower=True) for part in small_batches([batch]) for t in part.column(0).to_pylist()]
        words, n = np.unique(np.concatenate([*tokens, np.full(len(tokens), END)]), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])


def _save(folder: str, name: str, columns: list[np.ndarray]) -> None:
    """Write columns of unsigned numbers after their widths and lengths, each from a multiple of 8 bytes on; the file appears under its name only when it is complete."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    part = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.array([len(columns), *(x for c in columns for x in (c.itemsize, len(c)))], "<i8").tobytes())
        for column in columns:
            out.write(np.ascontiguousarray(column).tobytes() + bytes(-column.nbytes % 8))
    store.move(part, f"{path}/{name}")


@lru_cache(maxsize=4096)
def _mapped(folder: str, name: str) -> list[np.ndarray] | None:
    """The columns of a stored file, mapped into memory; a file that is not on a mounted folder is fetched first."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if not store.get_file_info(path).size:
        return None
    if isinstance(store, fs.LocalFileSystem):
        data = np.memmap(path, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as copy, store.open_input_stream(path) as source:
            while block := source.read(1 << 22):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, np.uint8, "r")
    data = data.view(np.ndarray)
    count = int(data[:8].view("<i8")[0])
    at, columns = 8 + 16 * count, []
    for width, length in data[8:at].view("<i8").reshape(count, 2).tolist():
        columns.append(data[at : at + width * length].view(f"<u{width}"))
        at += width * length + -width * length % 8
    return columns


def _smallest(n: np.ndarray) -> np.ndarray:
    return n.astype(np.min_scalar_type(int(n.max(initial=0))))


def _save_table(folder: str, name: str, keys: np.ndarray, values: np.ndarray, *figures: np.ndarray) -> None:
    """Store a value from 1 on for each key: in buckets by the upper bits, where an entry has the lower bits and a small value.

    Larger values stand apart, with whole keys.
    """
    bits = max(len(keys).bit_length() - 4, 1)
    small = np.minimum(values, LARGE).astype(np.uint64)
    entries = ((keys << np.uint64(VALUE_BITS)) & np.uint64(0xFFFFFFFF)) | small
    entries = np.sort(((keys >> np.uint64(64 - bits)) << np.uint64(32)) | entries)
    starts = np.searchsorted(entries, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
    large = np.flatnonzero(values >= LARGE)
    large = large[np.argsort(keys[large])]
    _save(folder, name, [starts.astype("<u4"), entries.astype("<u4"), keys[large], _smallest(values[large]), *figures])


def _in_groups(shard: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard and where it stands."""
    order = np.argsort(shard.astype(np.min_scalar_type(int(shard.max(initial=0)))), kind="stable")
    starts = _runs(shard[order])
    for start, end in zip(starts, np.append(starts, len(order))[1:], strict=True):
        yield int(shard[order[start]]), order[start:end]


def _look_up(folder: str, kind: str, shard: np.ndarray, keys: np.ndarray, width: int = 1) -> np.ndarray:
    """The stored value of each key, or the row of ``width`` figures that it stands for; 0 where there is none."""
    found = np.zeros((len(keys), width), np.int64)
    for number, rows in _in_groups(shard):
        stored = _mapped(folder, f"{kind}-{number}")
        if stored is None or not len(stored[1]):
            continue
        starts, entries, large, values, *figures = stored
        key = keys[rows]
        bucket = (key >> np.uint64(64 - (len(starts) - 1).bit_length() + 1)).astype(np.int64)
        tag = ((key << np.uint64(VALUE_BITS)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)
        low, end = starts[bucket].astype(np.int64), starts[bucket + 1].astype(np.int64)
        size = end - low
        # Halve each bucket until its first entry that is not below the key is left.
        while size.any():
            half = size >> 1
            below = (size > 0) & (entries[np.minimum(low + half, len(entries) - 1)] < tag)
            low = np.where(below, low + half + 1, low)
            size = np.where(below, size - half - 1, half)
        entry = entries[np.minimum(low, len(entries) - 1)]
        value = np.where((low < end) & ((entry ^ tag) <= LARGE), entry & np.uint32(LARGE), 0).astype(np.int64)
        more = np.flatnonzero(value == LARGE)
        if len(more):
            at = np.minimum(np.searchsorted(large, key[more]), len(large) - 1)
            value[more] = np.where(large[at] == key[more], values[at], 0)
        found[rows] = figures[0].reshape(-1, width)[value] if figures else value[:, None]
    return found if width > 1 else found[:, 0]


def _number_words(folder: str, shards: int, least: float):
    """Number the words of a shard by how often they occur, and store the numbers and counts; returns the frequent ones."""

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        words, count = table["word"].to_numpy().view(np.uint64), table["count"].to_numpy()
        order = np.lexsort((words, -count))
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        by_word = np.argsort(words)
        _save(folder, f"words-{shard}", [words[by_word], _smallest(rank[by_word])])
        _save(folder, f"counts-{shard}", [_smallest(count[order])])
        return pa.table({"number": pa.array(FIRST + shard + shards * np.flatnonzero(count[order] > least), pa.int64())})

    return run


def _numbers(folder: str, shards: int, words: np.ndarray) -> np.ndarray:
    """The numbers of words, given by their hashes."""
    numbers = np.full(len(words), UNKNOWN, np.uint64)
    for shard, rows in _in_groups(_shard(words, shards)):
        stored = _mapped(folder, f"words-{shard}")
        if stored is not None:
            at = np.minimum(np.searchsorted(stored[0], words[rows]), len(stored[0]) - 1)
            number = FIRST + shard + shards * stored[1][at].astype(np.int64)
            numbers[rows] = np.where(stored[0][at] == words[rows], number, UNKNOWN)
    return numbers


@dataclass(frozen=True)
class Shards:
    """Where counts are stored: what follows a word is in one shard, but for frequent words.

    After a frequent word the words before it tell the shard too, and after two frequent words also the next one.
    """

    count: int
    frequent: np.ndarray

    def is_frequent(self, word: np.ndarray) -> np.ndarray:
        """Looked up in one flag per number, as frequent words have low ones; the last flag is for all others."""
        return self.frequent[np.minimum(word, np.uint64(len(self.frequent) - 1)).astype(np.int64)]

    def of_triples(self, older: np.ndarray, before: np.ndarray, context: np.ndarray, triple: np.ndarray) -> np.ndarray:
        spread = self.is_frequent(before)
        key = np.where(spread, np.where(self.is_frequent(older), triple, context), _pair(before, before))
        return _shard(key, self.count)

    def of_contexts(self, older: np.ndarray, before: np.ndarray, context: np.ndarray) -> np.ndarray:
        """Counts that several shards have a part of are added up in files numbered after those of the shards."""
        spread = self.is_frequent(before)
        own = _shard(np.where(spread, context, _pair(before, before)), self.count)
        return np.where(spread & self.is_frequent(older), own + self.count, own)

    def of_pairs(self, before: np.ndarray, pair: np.ndarray) -> np.ndarray:
        return np.where(self.is_frequent(before), _shard(pair, self.count) + self.count, _shard(_pair(before, before), self.count))


def _count_runs(order: int, folder: str, shards: Shards):
    """The pairs or triples of the texts, dealt to shards."""

    def packed(tokens: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.r_[0, np.cumsum([len(t) for t in tokens])[:-1]]
        words, place = np.unique(np.concatenate(tokens), return_inverse=True)
        word = _numbers(folder, shards.count, words)[place]
        before = np.r_[np.uint64(BEGIN), word[:-1]]
        before[starts] = BEGIN
        if order == 2:
            return _packed(PAIRS, _shard(_pair(before, word), shards.count), before, word, np.ones(len(word), np.int64))
        older = np.r_[np.uint64(BEGIN), before[:-1]]
        older[starts] = BEGIN
        context = _pair(older, before)
        return _packed(TRIPLES, shards.of_triples(older, before, context, _pair(context, word)), before, older, word)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, size = [], 0
        for batch in small_batches(batches):
            for text in batch.column(0).to_pylist():
                tokens.append(np.r_[word_hashes(text, lower=True), END])
                size += len(tokens[-1])
                if size >= CHUNK:
                    yield packed(tokens)
                    tokens, size = [], 0
        if tokens:
            yield packed(tokens)

    return run


def _about_pairs(shards: int, before: np.ndarray, after: np.ndarray, n: np.ndarray) -> list[pa.RecordBatch]:
    """What smoothing needs to know about the words of complete pairs, and how many pairs are rare."""
    at, *figures = _summed(before, n, *_kinds(n))
    behind, met = _summed(after, np.ones(len(after), np.int64))
    none = np.zeros(len(behind), np.int64)
    word = np.r_[before[at], after[behind]]
    columns = [*(np.r_[f, none] for f in figures), np.r_[np.zeros(len(at), np.int64), met]]
    # The begin of a text has no number in any shard, so its figures go with the first one.
    shard = np.where(word == BEGIN, 0, (word.astype(np.int64) - FIRST) % shards)
    return [_packed(WORDS, shard, word, *columns), _packed(SIZES, np.full(4, PAIRS), np.arange(4), _sizes(n))]


def _save_contexts(folder: str, name: str, context: np.ndarray, figures: list[np.ndarray]) -> None:
    """Store what follows contexts met more than once; of the others, that they are known as pairs says all.

    Few combinations of figures make up most contexts, so each is stored once, the usual ones first.
    """
    often = figures[0] > 1
    context, figures = context[often], [f[often] for f in figures]
    _, first, kind, uses = np.unique(reduce(_pair, [f.astype(np.uint64) for f in figures]), return_index=True, return_inverse=True, return_counts=True)
    by_use = np.argsort(-uses)
    value = np.empty(len(by_use), np.int64)
    value[by_use] = np.arange(1, len(by_use) + 1)
    rows = np.vstack([np.zeros((1, len(figures)), np.int64), np.column_stack(figures)[first[by_use]]])
    _save_table(folder, name, context, value[kind], _smallest(rows.ravel()))


def _store_triples(folder: str, shards: Shards):
    """Add up a shard's triples and store them, their contexts and the pairs that end them.

    Such a pair counts once for each word before it.  Pairs that begin a text have no
    word before them and keep their full count.  Pairs and contexts that other shards have too are returned.
    """

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        before, older, after = _unpacked(table, TRIPLES, 3)
        context = _pair(older, before)
        triple = _pair(context, after)
        at, n = _summed(triple, np.ones(len(triple), np.int64))
        older, before, after, context, triple = (x[at] for x in (older, before, after, context, triple))
        inner = before != BEGIN
        _save_table(folder, f"triples-{shard}", triple[inner], n[inner])
        found = [_packed(SIZES, np.full(4, TRIPLES), np.arange(4), _sizes(n[inner]))]

        at, *figures = _summed(context[inner], n[inner], *_kinds(n[inner]))
        at = np.flatnonzero(inner)[at]
        place = shards.of_contexts(older[at], before[at], context[at])
        own = place < shards.count
        _save_contexts(folder, f"contexts-{shard}", context[at[own]], [f[own] for f in figures])
        found.append(_packed(CONTEXTS, place[~own] - shards.count, older[at[~own]], before[at[~own]], *(f[~own] for f in figures)))

        pair = _pair(before, after)
        at, n = _summed(pair, np.where(before == BEGIN, n, 1))
        pair, before, after = pair[at], before[at], after[at]
        place = shards.of_pairs(before, pair)
        own = place < shards.count
        _save_table(folder, f"pairs-{shard}", pair[own], n[own])
        found.append(_packed(PAIRS, place[~own] - shards.count, before[~own], after[~own], n[~own]))
        return pa.Table.from_batches(found + _about_pairs(shards.count, before[own], after[own], n[own]))

    return run


def _store_shared(folder: str, shards: int):
    """Add up and store the pairs and contexts that several shards have counted."""

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        older, before, *figures = _unpacked(table, CONTEXTS, 6)
        context = _pair(older, before)
        at, *figures = _summed(context, *figures)
        _save_contexts(folder, f"contexts-{shards + shard}", context[at], figures)
        before, after, n = _unpacked(table, PAIRS, 3)
        pair = _pair(before, after)
        at, n = _summed(pair, n)
        _save_table(folder, f"pairs-{shards + shard}", pair[at], n)
        return pa.Table.from_batches(_about_pairs(shards, before[at], after[at], n))

    return run


def _rare(sizes: pa.Table, kind: int) -> np.ndarray:
    """The discounts of pairs or triples, from how many are rare in each shard."""
    own = sizes.filter(pa.array([s == kind for s in sizes["shard"].to_pylist()], pa.bool_()))
    return _discounts(_unpacked(own, SIZES, 2)[1].reshape(-1, 4).sum(axis=0).tolist())


def _store_words(folder: str, shards: int):
    """Store what follows each word of a shard and how many words it was met after; returns how many were met after 1, 2, 3, 4 and over 2."""

    def run(table: pa.Table) -> pa.Table:
        shard = table["shard"][0].as_py()
        word, *figures = _unpacked(table, WORDS, 6)
        at, *figures = _summed(word, *figures)
        word = word[at]
        if len(word) and word[0] == BEGIN:
            _save(folder, "begin", [f[:1].astype("<u8") for f in figures])
            word, figures = word[1:], [f[1:] for f in figures]
        # Every word was met after another or a begin, so the numbers of a shard have no gaps.
        _save(folder, f"figures-{shard}", [_smallest(f) for f in figures])
        met = figures[-1]
        return pa.table({"met": pa.array([[*_sizes(met).tolist(), int((met > 2).sum()), int(met.sum())]], pa.list_(pa.int64()))})

    return run


@dataclass(frozen=True)
class WordModel:
    """Where a fitted model is stored, and its few global figures."""

    folder: str
    shards: Shards
    discount: np.ndarray
    lower: np.ndarray
    types: int
    unseen: float
    tokens: int
    vocabulary: int
    triple_discount: np.ndarray | None = None


def fit_bigrams(docs: DataFrame) -> WordModel:
    """The model of order 2, see ``fit_words``."""
    return fit_words(docs, order=2)


def fit_words(docs: DataFrame, order: int = 3) -> WordModel:
    """Count the whole ``text`` of all rows of ``docs`` and store the model in the shared folder.

    A word's probability depends on the ``order - 1`` words before it; ``order`` is 2 or 3.
    A-Z are lower-cased.  A NULL text counts as an empty one, which has just an end.
    """
    if order not in (2, 3):
        raise ValueError(f"order must be 2 or 3, not {order}")
    spark = docs.sparkSession
    texts = docs.select(F.col("text").cast("string").alias("text"))
    counts = written(texts.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("count")))
    tokens, vocabulary = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    if vocabulary > 3_500_000_000:
        raise ValueError(f"{vocabulary} different words are more than can be numbered in 32 bits")
    number = max(int(spark.conf.get("spark.sql.shuffle.partitions")), tokens // 4_000_000 + 1)
    folder = f"{checkpoint_dir(spark)}/llm-model-{uuid.uuid4().hex}"
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    shard = F.pmod(F.shiftrightunsigned("word", 32), F.lit(number)).cast("int").alias("shard")
    numbered = counts.select(shard, "word", "count").groupBy("shard").applyInArrow(_number_words(folder, number, FREQUENT * tokens), "number long")
    frequent = [BEGIN, *(r["number"] for r in numbered.collect())]
    flags = np.zeros(max(frequent) + 2, bool)
    flags[frequent] = True
    shards = Shards(number, flags)

    found = texts.mapInArrow(_count_runs(order, folder, shards), PACKED)
    about = []
    if order == 3:
        found = written(found.groupBy("shard").applyInArrow(_store_triples(folder, shards), PACKED))
        about.append(found)
    shared = found.where(F.col("kind").isin(PAIRS, CONTEXTS))
    about.append(written(shared.groupBy("shard").applyInArrow(_store_shared(folder, number), PACKED)))
    about = reduce(DataFrame.union, about)
    met = about.where(F.col("kind") == WORDS).groupBy("shard").applyInArrow(_store_words(folder, number), "met array<long>")
    n1, n2, n3, n4, over_two, types = np.sum([r["met"] for r in met.collect()] or [[0] * 6], axis=0).tolist()
    sizes = about.where(F.col("kind") == SIZES).toArrow()
    lower, discount, triple_discount = _discounts([n1, n2, n3, n4]), _rare(sizes, PAIRS), _rare(sizes, TRIPLES) if order == 3 else None
    # What the discounts take off the words' own shares goes to all words alike, and to one unknown word.
    unseen = float(lower[1] * n1 + lower[2] * n2 + lower[3] * over_two) / types / (vocabulary + 1) if types else 1.0
    return WordModel(folder, shards, discount, lower, types, unseen, int(tokens), int(vocabulary), triple_discount)


def _about_words(model: WordModel, word: np.ndarray) -> tuple[np.ndarray, ...]:
    """How often the model has met words, given by their numbers, what follows them, the share that they
    leave to shorter runs, and their own probability without the words before."""
    figures = np.zeros((6, len(word)), np.int64)
    known = np.flatnonzero(word >= FIRST)
    number = word[known].astype(np.int64) - FIRST
    for shard, rows in _in_groups(number % model.shards.count):
        rank = number[rows] // model.shards.count
        columns = [*_mapped(model.folder, f"counts-{shard}"), *_mapped(model.folder, f"figures-{shard}")]
        figures[:, known[rows]] = [c[rank] for c in columns]
    begin = _mapped(model.folder, "begin")
    if begin is not None:
        figures[1:, word == BEGIN] = np.array(begin, np.int64)
    count, follow, *kinds, met = figures
    taken = sum(d * k for d, k in zip(model.discount[1:], kinds, strict=True))
    backoff = np.divide(taken, follow, out=np.ones(len(word)), where=follow > 0)
    own = (met - model.lower[np.minimum(met, 3)]) / max(model.types, 1) + model.unseen
    return count, follow, backoff, own


def _with_triples(model: WordModel, older: np.ndarray, before: np.ndarray, word: np.ndarray, known: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities given two words before, where these are ``known`` as a pair, from those given one."""
    rows = np.flatnonzero(known)
    older, before, word = older[rows], before[rows], word[rows]
    context = _pair(older, before)
    triple = _pair(context, word)
    found = _look_up(model.folder, "contexts", model.shards.of_contexts(older, before, context), context, 4)
    # Pairs that were met once are followed by one word, once.
    found[found[:, 0] == 0] = [1, 1, 0, 0]
    n = _look_up(model.folder, "triples", model.shards.of_triples(older, before, context, triple), triple)
    taken = found[:, 1:] @ model.triple_discount[1:]
    longer = shorter.copy()
    longer[rows] = (n - model.triple_discount[np.minimum(n, 3)] + taken * shorter[rows]) / found[:, 0]
    return longer


def _score(model: WordModel):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1024):
            tokens = [np.r_[word_hashes(t, lower=True), END] for t in batch.column(1).to_pylist()]
            if not tokens:
                continue
            sizes = np.array([len(t) for t in tokens])
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            hashes, place = np.unique(np.concatenate(tokens), return_inverse=True)
            numbers = np.r_[_numbers(model.folder, model.shards.count, hashes), np.uint64(BEGIN)]
            place_before = np.r_[-1, place[:-1]]
            place_before[starts] = -1
            word, before = numbers[place], numbers[place_before]
            count, follow, backoff, lower = _about_words(model, numbers)
            pair = _pair(before, word)
            if model.triple_discount is None:
                shard = _shard(pair, model.shards.count) + model.shards.count
            else:
                shard = model.shards.of_pairs(before, pair)
            n = _look_up(model.folder, "pairs", shard, pair)
            total = follow[place_before]
            own = np.divide(n - model.discount[np.minimum(n, 3)], total, out=np.zeros(len(n)), where=total > 0)
            probability = own + backoff[place_before] * np.where(count > 0, lower, model.unseen)[place]
            if model.triple_discount is not None:
                older, known = np.r_[np.uint64(BEGIN), before[:-1]], np.r_[False, n[:-1] > 0]
                older[starts], known[starts] = BEGIN, False
                probability = _with_triples(model, older, before, word, known, probability)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.vocabulary + 1)))
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64)[place], base[place], np.log10(probability))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *map(pa.array, sums)],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    return run


def score_documents(docs: DataFrame, model: WordModel) -> DataFrame:
    """Score each whole text of ``docs(doc_id, text)`` by the model.

    Returns ``doc_id, n_tokens, n_known, base_score, score``: the tokens with the end of
    the text, how many the model has met, and log10 probabilities of the text by smoothed single
    words and by the model.  NULL and blank texts are an end alone.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    return texts.mapInArrow(_score(model), schema)


def perplexity(log10_probability: float, tokens: int) -> float:
    """Perplexity per token of a text with this log10 probability."""
    return 10 ** (-log10_probability / max(tokens, 1))
