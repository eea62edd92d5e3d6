"""Packing token sequences into few training sequences of a fixed length.

How pieces fit together depends only on their lengths, and there are at most
``capacity`` different ones.  So the documents are tokenized and counted by
length in Spark, the driver plans with those at most ``capacity`` counts, and
Spark then gives every piece its place.  The plan first fixes sets that are
provably at least as good as any other choice (the dominance rule of Martello
and Toth) and places the rest by best fit, longest first.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursepulse.llm.shared import written
from coursepulse.llm.text import small_batches

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Words whose ids a worker remembers at a time.
REMEMBERED = 1_000_000


class WordEncoder:
    """Token ids of single words, equal to the tokenizer's own and remembered for all tasks of a worker.

    The tokenizer never joins characters across white space, so each word is
    encoded once.  A word of letters alone, with full stops or commas at
    most behind, is merged by the faster of two public libraries, which gets the end of a word as a
    space; every other word goes to the tokenizer itself.
    """

    def __init__(self, definition: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        # The definition writes bytes that are no printable Latin-1 characters as those from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        to_byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab().items():
            if token not in special:
                ends = token.endswith("</w>")
                ranks[bytes(to_byte[c] for c in token.removesuffix("</w>")) + b" " * ends] = rank
        self.merges = Encoding("words", pat_str=r"[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        letters = text.rstrip(".,")
        if letters.isalpha() and (letters.isascii() or (is_normalized("NFC", letters) and letters.lower() == letters)):
            end = text[len(letters) :]
            ids = self.merges.encode_ordinary(f"{letters.lower()} {end} " if end else f"{letters.lower()} ")
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        known, words = self.known, text.encode("utf-8", "replace").split()
        found = list(map(known.get, words))
        if None in found:
            if len(known) > REMEMBERED:
                known.clear()
            for k, ids in enumerate(found):
                if ids is None:
                    word = words[k]
                    found[k] = known.get(word) or known.setdefault(word, self._encode(word))
        return b"".join(found)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def _pieces(definition: str, end_id: int, capacity: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, size = _encoder(definition), 4 * capacity
        end = np.array([end_id], "<u4").tobytes()
        for batch in small_batches(batches, 128):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = encoder.encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)))
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return run


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """The token pieces of every text: ``doc_id, piece, start, length, ids_crc32``.

    ``end_id`` follows each document's ids; only a document of more than ``capacity`` ids is
    cut.  The tokenizer file is read by the driver and sent along.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_pieces(definition, end_id, capacity), PIECES)


def plan_lengths(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Returns ranges ``(length, first, count, sequence, per_sequence, offset)``: of the pieces of
    this length, those numbered from ``first`` on fill ``per_sequence`` places
    each in the sequences from ``sequence`` on, starting at ``offset``.  Many
    sequences with the same content are one entry, so the work depends on the
    number of different lengths and not on the number of pieces.
    """
    left = {n: c for n, c in counts.items() if c > 0}
    used = dict.fromkeys(left, 0)
    places: list[tuple[int, int, int, int, int, int]] = []
    sequences = 0

    def put(length: int, count: int, sequence: int, each: int, offset: int) -> None:
        places.append((length, used[length], count, sequence, each, offset))
        used[length] += count
        left[length] -= count
        if not left[length]:
            del left[length]

    # Dominance: a piece that fits with nothing, or has a partner that fills the sequence, or
    # that fits with only one more piece (then the longest such), is settled for good.
    lengths = sorted(left)
    for length in reversed(lengths):
        while length in left:
            room = capacity - length
            others = [n for n in lengths[: bisect_left(lengths, room + 1)] if n in left and (n != length or left[n] > 1)]
            if others and others[-1] != room and (others[0] + (others[0] if left[others[0]] > 1 else (others + others)[1]) <= room):
                break  # two or more pieces may go with it: left to best fit
            if not others:
                count = left[length]
                put(length, count, sequences, 1, 0)
            elif others[-1] == length:
                count = left[length] // 2
                put(length, 2 * count, sequences, 2, 0)
            else:
                partner = others[-1]
                count = min(left[length], left[partner])
                put(length, count, sequences, 1, 0)
                put(partner, count, sequences, 1, length)
            sequences += count
            lengths = [n for n in lengths if n in left] if len(left) < len(lengths) // 2 else lengths

    # Best fit, longest first.  Open sequences with equal room and neighbouring numbers are one entry.
    rooms: list[tuple[int, int, int]] = []  # room, first sequence, number of sequences
    for length in sorted(left, reverse=True):
        while length in left:
            at = bisect_left(rooms, (length, -1, -1))
            if at == len(rooms):
                each = capacity // length
                full = left[length] // each
                if full:
                    put(length, full * each, sequences, each, 0)
                    insort(rooms, (capacity - each * length, sequences, full))
                    sequences += full
                if length in left:
                    rest = left[length]
                    put(length, rest, sequences, rest, 0)
                    insort(rooms, (capacity - rest * length, sequences, 1))
                    sequences += 1
                break
            room, first, number = rooms.pop(at)
            each = min(room // length, left[length])
            take = min(number, left[length] // each)
            put(length, take * each, first, each, capacity - room)
            if room - each * length:
                insort(rooms, (room - each * length, first, take))
            if take < number:
                insort(rooms, (room, first + take, number - take))
    return places


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes, without gaps.

    Pieces of one length are interchangeable.  They are numbered in salted
    parts, so a length that a third of all pieces share is spread over many tasks.
    """
    parts = 64
    salted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)).cast("int"))
    salted = written(salted)
    sizes = salted.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    schema = "length long, first long, count long, sequence long, each long, at long"
    places = salted.sparkSession.createDataFrame(plan_lengths(counts, capacity), schema)
    rank = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")) - 1
    numbered = salted.withColumn("rank", rank).join(sizes.drop("count"), ["length", "part"]).withColumn("rank", F.col("rank") + F.col("before"))
    # Each length has its ranges in one array, looked up per piece: no row is multiplied.
    ranges = places.groupBy("length").agg(F.sort_array(F.collect_list(F.struct("first", "count", "sequence", "each", "at"))).alias("ranges"))
    step = F.col("rank") - F.col("p.first")
    return (
        numbered.join(F.broadcast(ranges), "length")
        .withColumn("p", F.filter("ranges", lambda r: (r["first"] <= F.col("rank")) & (F.col("rank") < r["first"] + r["count"]))[0])
        .select(
            "doc_id",
            "piece",
            "start",
            F.col("length"),
            "ids_crc32",
            (F.col("p.sequence") + F.floor(step / F.col("p.each"))).cast("long").alias("sequence_id"),
            (F.col("p.at") + F.pmod(step, F.col("p.each")) * F.col("length")).cast("long").alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack them into sequences of at most ``capacity`` tokens.

    One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  NULL and
    empty texts are the end id alone.  Repeated rows are packed once each;
    other columns are ignored.  The tokenizer file defaults to
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(tokenized_pieces(docs, file, end_id, capacity), capacity)
