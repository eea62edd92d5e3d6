"""Fill-in-the-middle texts, shards and word search against plain versions of themselves.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from coursepulse.llm import fill_in_middle, lexical_search, sharding

SCHEMA = "doc_id long, text string, shard string, form string, score long"


def prose(seed: int, words: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choices(["stone", "Él", "ﬁsh", "of", "the", "the", "Über", "x9", "river-bank", "𝄞", "and"], k=words))


@pytest.fixture(scope="module")
def rows() -> list[tuple[int | None, str | None]]:
    texts = [prose(k, 5 + 9 * k) for k in range(40)] + [prose(3, 32)] * 5 + ["the the the"] * 60
    texts += [None, "", " \n", "a", "é", "<P> is a marker", "almost <S", "a" * 3000, prose(99, 60_000), prose(1, 400) + " rare"]
    found = [(7 * k, t) for k, t in enumerate(texts)]
    return found + [(None, "no id but the text"), (None, None), found[4], found[4]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "own", None, 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rearranged(doc_id, text):
    text = text or ""
    drawn = hashlib.sha256(f"5:{doc_id}".encode()).hexdigest()
    h = [int(drawn[8 * k : 8 * k + 8], 16) for k in range(4)]
    if doc_id is None or text == "" or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    before, middle, after = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return doc_id, len(text), "spm", a, b - a, f"<S>{after}<P>{before}<M>{middle}"
    return doc_id, len(text), "psm", a, b - a, f"<P>{before}<S>{after}<M>{middle}"


def test_rearranged_texts_match_plain_cuts_and_come_back(docs, rows, no_docs):
    got = fill_in_middle.rearrange(docs, seed=5)
    back = got.select("doc_id", fill_in_middle.restored(F.col("output"), F.col("form")))
    assert Counter(map(tuple, got.collect())) == Counter(rearranged(*r) for r in rows)
    assert Counter(map(tuple, back.collect())) == Counter((i, t or "") for i, t in rows)
    assert {r.form for r in got.collect()} == {"plain", "psm", "spm"}
    assert fill_in_middle.rearrange(no_docs).collect() == []


def test_shared_passages_become_the_same_chunks(monkeypatch):
    shared = prose(8, 2000).encode()
    cuts = [{t[a:b] for a, b in zip([0, *e], e)} for t in (shared, b"other words first " + shared) for e in [fill_in_middle.chunk_ends(t)]]
    assert len(cuts[0]) > 10 and len(cuts[0] - cuts[1]) <= 1
    ends = fill_in_middle.chunk_ends(shared)
    assert ends[-1] == len(shared) and min(b - a for a, b in zip(ends, ends[1:-1])) >= fill_in_middle.LEAST
    monkeypatch.setattr(fill_in_middle, "BLOCK", 100)
    assert fill_in_middle.chunk_ends(shared) == ends


def test_markers_are_seen_across_chunks(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "chunk_ends", lambda text: [*range(2, len(text), 2), len(text)])
    for lead in ("", "a", "ab"):
        assert fill_in_middle.ChunkedText(f"{lead}<M>é".encode()).marked
    assert not fill_in_middle.ChunkedText(b"< M> <M <MM>").marked


@pytest.mark.parametrize("bucket_bytes", [1 << 30, 20_000])
def test_shards_hold_every_row_once(docs, rows, tmp_path, bucket_bytes):
    got = sharding.write_shards(docs, str(tmp_path / "out"), shards=7, bucket_bytes=bucket_bytes)
    assert got.columns == ["doc_id", "text", "form", "score", "shard", "slot"]
    found = got.collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter(rows)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) == set(range(7)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    # The 60 copies of one text are spread over the shards, and neighbours are not in their old order.
    assert len({r.shard for r in found if r.text == "the the the"}) > 4
    ids = [r.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot)) if r.doc_id is not None]
    assert sum(b - a == 7 for a, b in zip(ids, ids[1:])) < 10


def test_same_seed_gives_the_same_shards(docs, no_docs, tmp_path):
    one, two, other = (
        sorted((r.shard, r.slot, r.doc_id or -1) for r in sharding.write_shards(docs, str(tmp_path / n), 3, seed).collect())
        for n, seed in (("a", 1), ("b", 1), ("c", 2))
    )
    assert one == two != other
    assert sharding.write_shards(no_docs, str(tmp_path / "none")).collect() == []


def ranked(rows, items, k):
    word = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

    def terms(text):
        return word.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))

    docs = [(i, Counter(terms(t))) for i, t in rows if i is not None and terms(t)]
    total, length = len(docs), sum(sum(c.values()) for _, c in docs)
    df = Counter(w for _, c in docs for w in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in docs:
            m = 50 + 50 * sum(c.values()) * total // length
            weight = {w: math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1))) for w in set(terms(text)) & set(c)}
            scores.append((-sum(x * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w, x in weight.items()), doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        found += [(item_id, n, doc_id, -score) for n, (score, doc_id) in enumerate(best, 1)]
    return Counter(found)


ITEMS = [(1, "The RIVER, the bank"), (2, "rare"), (2, "rare Über"), (3, None), (4, "unknown ..."), (5, ""), (None, "a ﬁsh of x9"), (6, "the")]


@pytest.mark.parametrize("k", [3, 50])
def test_search_matches_scores_of_all_documents(spark, docs, rows, no_docs, monkeypatch, k):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 30)
    items = spark.createDataFrame([(*i, "x") for i in ITEMS], "item_id long, text string, score string")
    index = lexical_search.index_documents(docs)
    assert Counter(map(tuple, lexical_search.search(index, items, k).collect())) == ranked(rows, ITEMS, k)
    assert lexical_search.search(lexical_search.index_documents(no_docs), items).collect() == []
    assert lexical_search.search(index, items.limit(0)).collect() == []


def test_blocks_and_skipped_ranges_lose_nothing(docs, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_DOCS", 40)
    monkeypatch.setattr(lexical_search, "RANGE", 4)
    blocks = list(lexical_search._index(docs.select("doc_id", "text").where("doc_id is not null").toArrow().to_batches()))
    parts = [b.select(["terms", "starts"]) for b in blocks]
    total, length = (sum(b[c][0].as_py() for b in blocks) for c in ("n_docs", "n_terms"))
    query = [b"the", b"river", b"bank", b"rare"]
    df = Counter()
    for part in lexical_search._documents_with(set(query))(parts):
        for term, n in zip(*part.to_pydict().values()):
            df[term] += n
    weights = {t: math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for t, n in df.items()}
    (found,) = lexical_search._search([query], weights, total, length, 5)(blocks)
    expected = ranked(rows, [(0, "the river bank rare")], 5)
    assert len(blocks) > 2 and {(0, d, s) for _, d, s in zip(*found.to_pydict().values())} == {(i, d, s) for i, _, d, s in expected}
