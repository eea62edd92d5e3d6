"""Encoding texts into the pieces of a SentencePiece vocabulary, and back.

The best segmentation has the highest sum of piece scores.  It is found in one
pass over the characters that remembers only as many places as the longest piece
has characters.  As soon as all paths still in play go through the same
boundary, the ids before it are final and leave the memory, so a text of any length
needs the same.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.text import list_array, small_batches

SPACE = "▁"

#: Segments whose ids a worker remembers at a time.
REMEMBERED = 1_000_000

#: The segments that this worker has met and the tree of pieces, by vocabulary, for all its tasks.
_MET: dict[str, tuple[dict[str, bytes], dict]] = {}


@dataclass
class Vocabulary:
    """Scores and ids of the pieces (with plain spaces), and the ids of the 256 single bytes."""

    pieces: dict[str, tuple[float, int]]
    bytes_from: int
    size: int
    known: dict[str, bytes] = field(default_factory=dict, repr=False)
    name: str = field(default_factory=lambda: uuid4().hex)

    def __post_init__(self) -> None:
        self.longest = max(map(len, self.pieces), default=1)
        self.byte_score = 10 * min((s for s, _ in self.pieces.values()), default=0.0) - 10
        self.endings = _endings(self.pieces)
        # Where no piece has a space after another character, or a line break, every path has a boundary there.
        closed = not any(" " in p.lstrip(" ") or "\n" in p for p in self.pieces)
        self.segments = re.compile(r"\n| *[^ \n]+| +" if closed else r"(?s).+")

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "endings": {}}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        if self.name not in _MET:
            _MET.clear()
            _MET[self.name] = {}, _endings(self.pieces)
        self.known, self.endings = _MET[self.name]


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has a piece for every byte."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    usual = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    pieces = {model.id_to_piece(i).replace(SPACE, " "): (model.get_score(i), i) for i in usual}
    return Vocabulary(pieces, model.piece_to_id("<0x00>"), model.get_piece_size())


def _endings(pieces: dict[str, tuple[float, int]]) -> dict:
    """The pieces as a tree read from their last character; the empty key holds the score and id."""
    root: dict = {}
    for piece, found in pieces.items():
        node = root
        for c in reversed(piece):
            node = node.setdefault(c, {})
        node[""] = found
    return root


def _common_boundary(backs: list[int], longest: int) -> int:
    """The last place that the best paths to all of the last ``longest`` places go through."""
    at = len(backs) - 1
    live = set(range(max(0, at - longest + 1), at + 1))
    while len(live) > 1:
        if at in live:
            live.remove(at)
            live.add(backs[at])
        at -= 1
    return live.pop()


def _path(backs: list[int], ids: list[tuple[int, ...]], end: int) -> list[int]:
    """The ids of the best path from the first place to ``end``."""
    steps = []
    while end > 0:
        steps.append(ids[end])
        end = backs[end]
    return [i for step in reversed(steps) for i in step]


def best_pieces(text: Iterable[str], vocabulary: Vocabulary) -> Iterator[int]:
    """Ids of the segmentation with the highest total score; of equal ones, that with the longer last piece.

    A character that no piece covers is written as its UTF-8 bytes.
    """
    endings, longest = vocabulary.endings, vocabulary.longest
    # By place since the last final boundary: the character before it, the best score, the place before and the ids between.
    chars, scores, backs, ids = [""], [0.0], [0], [()]
    look = 2 * longest
    for c in text:
        chars.append(c)
        at = start = len(scores)
        best, back, between = -math.inf, at - 1, ()
        node = endings
        while start and (node := node.get(chars[start])):
            start -= 1
            if (found := node.get("")) and scores[start] + found[0] >= best:
                best, back, between = scores[start] + found[0], start, (found[1],)
        if c not in vocabulary.pieces:
            spelled = tuple(vocabulary.bytes_from + b for b in c.encode("utf-8", "replace"))
            score = scores[at - 1] + vocabulary.byte_score * len(spelled)
            if score > best:
                best, back, between = score, at - 1, spelled
        scores.append(best)
        backs.append(back)
        ids.append(between)
        if at >= look:
            if final := _common_boundary(backs, longest):
                yield from _path(backs, ids, final)
                del chars[:final], scores[:final], ids[:final]
                backs = [b - final for b in backs[final:]]
            look = len(scores) + longest
    yield from _path(backs, ids, len(scores) - 1)


def encode(text: str, vocabulary: Vocabulary) -> np.ndarray:
    """Ids of a text, which gets a leading space as all SentencePiece texts do."""
    known = vocabulary.known
    if len(known) > REMEMBERED:
        known.clear()
    parts = vocabulary.segments.findall(" " + text) if text else []
    rare = {}
    for part in set(parts).difference(known):
        ids = np.fromiter(best_pieces(part, vocabulary), np.int32).tobytes()
        (known if len(part) <= 64 else rare)[part] = ids
    found = map(known.__getitem__, parts) if not rare else (known[p] if p in known else rare[p] for p in parts)
    return np.frombuffer(b"".join(found), np.int32)


def decoder(vocabulary: Vocabulary) -> list[bytes]:
    """The bytes of each id; control pieces have none."""
    table = [b""] * vocabulary.size
    for piece, (_, i) in vocabulary.pieces.items():
        table[i] = piece.encode("utf-8")
    for b in range(256):
        table[vocabulary.bytes_from + b] = bytes([b])
    return table


def _encode_batches(vocabulary: Vocabulary):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoder(vocabulary)
        for batch in small_batches(batches, 128):
            ids, exact = [], []
            for text in batch.column(1).to_pylist():
                ids.append(encode(text or "", vocabulary))
                back = b"".join(map(table.__getitem__, ids[-1].tolist()))[1:]
                exact.append(back == (text or "").encode("utf-8", "replace"))
            sizes = pa.array([len(i) for i in ids], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, list_array(ids, np.int32), pa.array(exact, pa.bool_())], ["doc_id", "n_ids", "ids", "exact"]
            )

    return run


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per row of ``docs(doc_id, text)``: ``doc_id, n_ids, ids, exact``.

    ``exact`` tells whether the ids decode to the very same text.  NULL and empty texts have no
    ids.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_encode_batches(vocabulary), "doc_id long, n_ids long, ids array<int>, exact boolean")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """The texts of ``encoded(doc_id, ids)``: ``doc_id, text``.  NULL ids give an empty text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoder(vocabulary)
        for batch in small_batches(batches, 128):
            texts = [b"".join(map(table.__getitem__, ids or []))[1:].decode("utf-8", "replace") for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")


def default_vocabulary() -> Vocabulary:
    """The vocabulary ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
