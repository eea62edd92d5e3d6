"""Each text operator against a plain version of itself, on small rows with odd ones among them.

All texts, numbers and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coursepulse.llm import (
    duplicate_lines,
    exact_search,
    fingerprints,
    graph,
    language,
    language_model,
    near_duplicates,
    packing,
    pieces,
    pseudonyms,
    repeated_passages,
)

SCHEMA = "doc_id long, text string, extra string, id long"


def prose(seed: int, words: int, line: int = 12) -> str:
    r = random.Random(seed)
    found = ["".join(r.choices("abcdefgh", k=r.randint(2, 6))) for _ in range(words)]
    return "\n".join(" ".join(found[i : i + line]) for i in range(0, words, line))


def edited(text: str, seed: int, changes: int) -> str:
    r, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[r.randrange(len(words))] = f"new{r.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    long, other = prose(1, 300), prose(2, 200)
    found = [long, long, edited(long, 3, 4), edited(long, 4, 20), other, other + " " + prose(5, 40), prose(6, 80) + "\n" + long[:600]]
    found += [None, "", " \t\n ", "one", "one", "one two three", "Ünï çödé ﬁ 12.5 — x", "same same " * 60, "a" * 5000, prose(7, 3000)]
    rows = [(10 * k, t) for k, t in enumerate(found)]
    return rows + [(None, long), (None, None), rows[4]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_reach_the_smallest_id(spark):
    links = [(k, k + 1) for k in range(1, 20)] + [(50, 40), (40, 45), (7, 7)]
    got = dict(map(tuple, graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {k: 1 for k in range(1, 21)} | {40: 40, 45: 40, 50: 40}


def test_near_duplicate_groups_match_all_pairs(docs, texts, no_docs):
    def shingles(text):
        words = re.split("[ \t-\r]+", (text or "").strip(" \t\n"))
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words != [""] else set()

    sets = {i: shingles(t) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in product(sets, sets):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows if r.doc_id is not None} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }
    assert near_duplicates.near_duplicate_groups(no_docs).collect() == []
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    # The copy without an id goes and so does the repeated row; the row without text stays.
    assert Counter(r.doc_id for r in left.collect()) == Counter([*(i for i in sets if group[i] == i), None])


def test_repeated_passages_match_all_windows(docs, texts, no_docs):
    words = [(t or "").encode().split() for _, t in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for (doc_id, _), w in zip(texts, words, strict=True):
        keep = [True] * len(w)
        for i in range(len(w) - 34):
            if windows[tuple(w[i : i + 35])] > 1:
                keep[i : i + 35] = [False] * 35
        kept = b" ".join(x for x, k in zip(w, keep, strict=True) if k)
        expected.append((doc_id, len(w), keep.count(False), hashlib.sha256(kept).hexdigest(), kept.decode()))
    got = [tuple(r) for r in repeated_passages.remove_repeated_passages(docs).collect()]
    assert Counter(got) == Counter(expected)
    assert repeated_passages.remove_repeated_passages(no_docs).collect() == []


def test_packing_has_no_gaps_and_keeps_all_tokens(docs, texts, no_docs):
    from os import environ

    from tokenizers import Tokenizer

    file = f"{environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    tokenizer, rows = Tokenizer.from_file(file), packing.pack_documents(docs, file, capacity=256).collect()
    expected = Counter()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for k, at in enumerate(range(0, len(ids), 256)):
            expected[doc_id, k, at, len(ids[at : at + 256]), zlib.crc32(ids[at : at + 256].tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for found in places.values():
        ends = np.cumsum([n for _, n in sorted(found)])
        assert [o for o, _ in sorted(found)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert packing.pack_documents(no_docs, file).collect() == []


def test_plan_needs_few_more_sequences_than_tokens_do():
    r = random.Random(5)
    counts = Counter(min(4096, int(r.paretovariate(0.8) * 150)) for _ in range(20_000))
    places = packing.plan_lengths(dict(counts), 4096)
    used = defaultdict(int)
    for length, _, count, sequence, each, _ in places:
        for k in range(count):
            used[sequence + k // each] += length
    assert sum(p[2] for p in places) == 20_000 and max(used.values()) <= 4096
    assert len(used) <= 1.01 * sum(n * c for n, c in counts.items()) / 4096 + 1
    assert packing.plan_lengths({3000: 2, 1096: 1, 1000: 1}, 4096)[0][:3] == (3000, 0, 1)


def test_lines_within_two_edits_are_repeats(spark, no_docs):
    line = "the quick brown fox jumps over the lazy dog again"
    near, far = line.replace("quick", "quack").replace("dog", "dogs"), line.replace("quick", "slow")
    rows = [(1, f"{line}\nshort"), (2, f"{near}\n\nshort\n{far}"), (3, f" {near} \nshart"), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.n_lines, r.removed) for r in duplicate_lines.duplicate_lines(docs).collect()}
    assert got == {1: (2, []), 2: (3, [0, 2]), 3: (2, [0]), 4: (0, []), 5: (0, [])}
    left = {r.doc_id: r.text for r in duplicate_lines.remove_duplicate_lines(docs).collect()}
    assert left == {1: rows[0][1], 2: f"\n{far}", 3: "shart", 4: None, 5: ""}
    assert duplicate_lines.duplicate_lines(no_docs).collect() == []


def test_near_lines_may_differ_more_the_longer_they_are(spark):
    r = random.Random(5)
    words = ["".join(r.choices("abcdefgh", k=6)) for _ in range(135)]
    lines = ["(c) 2023 Example", "(c) 2024 Example", "(c) 1987 Example"]
    for size, changes in ((12, 1), (24, 2), (39, 3), (65, 5), (135, 12)):
        for n in (changes, changes + 1):
            own = [f"{size}{n}{w}" for w in words[:size]]
            spread = [k * size // n for k in range(n)]
            other = [w for k, w in enumerate(own) if k not in spread[1::2]]
            other = [f"new {w}" if w == own[0] and n > 2 else "changed" if w in [own[k] for k in spread[::2]] else w for w in other]
            lines += [" ".join(own), " ".join(other)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(lines)], SCHEMA)
    got = {x.doc_id for x in duplicate_lines.duplicate_lines(docs).where("n_removed > 0").collect()}
    assert got == {1, *range(4, len(lines), 4)}


def test_repeated_lines_go_however_many_a_document_has(spark):
    rows = [(1, "first line\nsecond line\nthird"), (2, "first line\nown words\nsecond line"), (3, "third\nsecond line")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)
    assert {r.doc_id: r.text for r in duplicate_lines.remove_duplicate_lines(docs).collect()} == {1: rows[0][1], 2: "own words", 3: ""}
    assert {r.doc_id for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()} == {1, 2}


def test_search_matches_all_products(spark):
    r = np.random.default_rng(3)
    vectors = [(int(i), v.tolist()) for i, v in enumerate(r.integers(-50, 50, (400, 8)))]
    vectors += [(1000 + k, vectors[7][1]) for k in range(9)] + [(2000, None), (None, [1] * 8), (2001, []), (2050, [1, 2])]
    vectors += [(2100, [9] * 8), (2100, [3] * 8), (2100, [7] * 8)]
    df = spark.createDataFrame(vectors, "vec_id long, v array<long>")
    got = defaultdict(list)
    for x in sorted(exact_search.top_inner_products(df, F.col("vec_id") % 50 == 0).collect()):
        got[x.query_id].append((-x.score, x.vec_id))
    full = {i: np.array(v) for i, v in sorted(vectors[:-3] + [(2100, [3] * 8)], key=str) if i is not None and v and len(v) == 8}
    assert got == {q: sorted((-int(full[q] @ v), i) for i, v in full.items() if i != q)[:5] for q in full if q % 50 == 0}


def test_pieces_are_the_best_segmentation_and_decode_exactly(docs, texts):
    small = pieces.Vocabulary({" ": (-1.0, 0), "a": (-2.0, 1), "b": (-2.5, 2), "ab": (-4.0, 3), "ba": (-3.0, 4), "aba": (-5.5, 5), " a": (-2.2, 6)}, 10, 266)
    score = {i: s for s, i in small.pieces.values()}

    def best(text):
        if not text:
            return 0.0
        return max(small.pieces[text[:n]][0] + best(text[n:]) for n in range(1, 4) if text[:n] in small.pieces)

    for text in map("".join, product("ab ", repeat=6)):
        assert sum(score[i] for i in pieces.best_pieces(text, small)) == pytest.approx(best(text))
    vocabulary = pieces.default_vocabulary()
    encoded = pieces.encode_documents(docs, vocabulary)
    assert all(r.exact for r in encoded.collect())
    back = Counter(map(tuple, pieces.decode_documents(encoded, vocabulary).collect()))
    assert back == Counter((i, t or "") for i, t in texts)


def test_model_probabilities_add_up_and_beat_single_words(spark, no_docs):
    r = random.Random(9)
    follow = {w: r.sample("abcdefghij", 3) for w in "abcdefghij"}

    def chain(n):
        words = ["a"]
        while len(words) < n:
            words.append(r.choice(follow[words[-1]]))
        return " ".join(words)

    model = language_model.fit_bigrams(spark.createDataFrame([(chain(60),) for _ in range(50)], "text string"))
    # After "a" comes one of the known words, the end, or a word never seen.
    ends = [(k, f"a {w}") for k, w in enumerate("abcdefghij")] + [(10, "a"), (11, "a zzz")]
    scores = {x.doc_id: x for x in language_model.score_documents(spark.createDataFrame(ends, "doc_id long, text string"), model).collect()}
    after = language_model.score_documents(spark.createDataFrame([(k, t + " b") for k, t in ends], "doc_id long, text string"), model)
    assert after.count() == 12 and scores[11].n_known == 2
    held = language_model.score_documents(spark.createDataFrame([(1, chain(200)), (2, None)], "doc_id long, text string"), model)
    held = {x.doc_id: x for x in held.collect()}
    assert held[1].score > held[1].base_score + 50 and held[2].n_tokens == 1
    assert language_model.perplexity(held[1].score, held[1].n_tokens) < 5
    empty = language_model.fit_bigrams(no_docs)
    assert language_model.score_documents(no_docs, empty).collect() == []


def test_trigrams_use_two_words_of_context(spark, no_docs):
    # After "b" comes "c" or "a", depending on the word before it.
    train = spark.createDataFrame([(" ".join("abcb"[(k + i) % 4] for i in range(40 + k % 7)),) for k in range(60)], "text string")
    new = spark.createDataFrame([(1, "a b c b " * 10), (2, "a"), (3, None), (4, "zz a b zz")], "doc_id long, text string")
    two, three = ({x.doc_id: x.score for x in language_model.score_documents(new, language_model.fit_words(train, n)).collect()} for n in (2, 3))
    assert three[1] > two[1] + 4 and all(np.isfinite(x) and x < 0 for x in three.values())
    assert language_model.score_documents(no_docs, language_model.fit_words(no_docs)).collect() == []


def test_code_lengths_are_a_complete_code():
    counts = np.zeros(language.KINDS ** (language.ORDER + 1), np.int64)
    np.add.at(counts, language._contexts("the cat sat on the mat, 12 times" * 3), 1)
    shares = np.exp2(-language.code_lengths(counts)).reshape(-1, language.KINDS).sum(1)
    assert shares == pytest.approx(1)


def test_languages_are_told_apart(spark, docs, no_docs):
    def text(seed, letters):
        r = random.Random(seed)
        return " ".join("".join(r.choices(letters, k=5)) for _ in range(30))

    rows = [(k, text(k, "abcd"), "xx") for k in range(20)] + [(k, text(k, "cdef"), "yy") for k in range(20, 40)]
    model = language.fit_languages(spark.createDataFrame([*rows, (99, None, "zz"), (98, "abc", None)], "doc_id long, text string, lang string"))
    new = [(1, text(101, "abcd")), (2, text(102, "cdef")), (3, None), (4, "12 - ²"), (None, "ab ba")]
    new = spark.createDataFrame(new, "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(new, model).collect()}
    assert got == {1: "xx", 2: "yy", 3: "und", 4: "und", None: "xx"}
    assert language.drop_unidentified(new, model).count() == 3
    assert language.identify_languages(no_docs, model).collect() == []


def test_texts_in_no_learned_language_are_dropped(spark):
    def text(seed, letters):
        r = random.Random(seed)
        return " ".join("".join(r.choices(letters, k=5)) for _ in range(30))

    schema = "doc_id long, text string, lang string"
    clean = spark.createDataFrame([(k, text(k, "abcd"), "xx") for k in range(20)], schema)
    new = spark.createDataFrame([(1, text(101, "abcd"), None), (2, text(102, "stuvwxyz"), None), (3, "12 - 3", None)], schema)
    assert [r.doc_id for r in language.drop_unidentified(new, language.fit_languages(clean)).collect()] == [1]
    assert {r.doc_id for r in language.drop_unidentified(new, language.fit_languages(new)).collect()} == {1, 2}


def test_pseudonyms_keep_format_and_links(spark, no_docs):
    values = ["4111 1111 1111 1111", "+1 (212) 555-0199", "1984-02-29", "10.0.0.1", "ann.lee@example.org", "123-45-6789"]
    rows = [(k, f"Say {v}, twice {v}.") for k, v in enumerate(values)] + [(6, "v1.2 in 1789-07-14 of 2024-13-01 is 42"), (7, None), (8, "")]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for k, v in enumerate(values):
        first, second = re.fullmatch("Say (.+), twice (.+)[.]", out[k]).groups()
        assert first == second != v
        assert re.sub("[a-z0-9]+", "x", first) == re.sub("[a-z0-9]+", "x", v) or k == 4
    digits = [int(c) for c in re.sub("[^0-9]", "", out[0][4:23])]
    assert sum(d if k % 2 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0
    assert [out[k] for k in (6, 7, 8)] == [rows[6][1], None, ""]
    assert pseudonyms.pseudonymize(no_docs, "key").columns == no_docs.columns


def test_pseudonyms_cover_short_addresses_and_phones_of_all_countries(spark):
    # Made up for the test.
    values = ["8.8.8.8", "+33 6 12 34 56 78", "+49 30 1234567", "+442079460000"]
    rows = [(k, v) for k, v in enumerate(values)] + [(k + 10, f"In 2024: {v}") for k, v in enumerate(values)]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for k, v in enumerate(values):
        assert out[k] != v and out[k + 10] == f"In 2024: {out[k]}"
        assert k == 0 or re.sub("[0-9]", "0", out[k]) == re.sub("[0-9]", "0", v)


def test_phones_keep_their_pseudonym_beside_other_numbers(spark):
    # Made up for the test.
    values = ["+49 30 1234567", "+33 6 12 34 56 78", "+44 20 7946 0000", "+61 412 345 678", "+442079460000", "+1 212 555 0199"]
    rows = [(k, v) for k, v in enumerate(values)] + [(k + 10, f"{v} 10 times") for k, v in enumerate(values)]
    rows += [(20, "0a" * 100), (21, f"key {'0a' * 100}.")]
    out = {r.doc_id: r.text for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    assert all(out[k] != v and out[k + 10] == f"{out[k]} 10 times" for k, v in enumerate(values))
    assert out[20] != rows[-2][1] and out[21] == f"key {out[20]}."


def test_enciphering_is_a_permutation(spark):
    every = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v"))
    assert every.select(pseudonyms.encipher(F.col("v"), "key", pseudonyms.DIGITS)).distinct().count() == 1000


def test_fingerprints_merge_and_estimate(spark, docs, texts):
    a, b = prose(20, 900), prose(21, 900)
    rows = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, both string")
    f = {c: fingerprints.fingerprint(F.col(c)) for c in rows.columns}
    got = rows.select(
        fingerprints.resemblance(f["a"], f["both"]), fingerprints.containment(f["a"], f["both"]), fingerprints.distinct_shingles(f["both"]),
        fingerprints.resemblance(fingerprints.merged(f["a"], f["b"]), f["both"]), fingerprints.resemblance(f["a"], f["b"]),
    ).first()
    assert got[0] == pytest.approx(0.5, abs=0.15) and got[1] > 0.8 and got[2] == pytest.approx(1796, rel=0.3)
    assert got[3] > 0.95 and got[4] == 0
    ids = [i for i, _ in texts if i is not None]
    after = {r.doc_id: r.next_doc_id for r in docs.select("doc_id").withColumn("doc_id", F.col("doc_id")).transform(
        lambda d: fingerprints.with_next(d.distinct().where("doc_id is not null"), ["doc_id"])).collect()}
    ids = sorted(set(ids), reverse=True)
    assert after == dict(zip(ids, ids[1:] + ids[:1], strict=True))
