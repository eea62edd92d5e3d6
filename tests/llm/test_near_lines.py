"""Near lines against a comparison of all pairs, in plain Python.  All lines are made up for the test."""

from __future__ import annotations

import os
import random
from itertools import combinations

from coursepulse.llm import duplicate_lines, graph, shared


def _within(a, b, edits: int) -> bool:
    """Whether so many edits turn ``a`` into ``b``; both are texts or lists of words."""
    same = len(os.path.commonprefix([a, b]))
    a, b = a[same:], b[same:]
    if not a or not b:
        return len(a) + len(b) <= edits
    return edits > 0 and (_within(a[1:], b[1:], edits - 1) or _within(a[1:], b, edits - 1) or _within(a, b[1:], edits - 1))


def _near(a: str, b: str) -> bool:
    size, words = min(len(a), len(b)), min(a.count(" "), b.count(" ")) + 1
    run = 6 if words < 24 else 8 if words < 40 else 10
    changed = words // run - 1 if words >= 12 else 0
    return size >= 10 and (_within(a, b, 1 if size < 40 else 2) or (changed > 0 and _within(a.split(" "), b.split(" "), changed)))


def _lines() -> list[str]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(60)]
    common = rng.choices(vocabulary, k=20)
    lines = ["", "same same same same same same same same same same same same same same", "ab", "ac"]
    for n in range(70):
        words = rng.choices(vocabulary, k=rng.choice([2, 5, 11, 12, 17, 18, 23, 24, 25, 31, 39, 40, 52]))
        # Every third line holds a passage that many different lines share.
        words = words[: len(words) // 2] + (common if n % 3 == 0 else []) + words[len(words) // 2 :]
        lines.append(" ".join(words))
        for _ in range(3):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randint(0, 1)] = [rng.choice(vocabulary)] * rng.randint(0, 1) or copy[at : at + 1]
            lines.append(" ".join(copy))
            text = list(" ".join(words))
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(text))
                text[at : at + rng.randint(0, 1)] = rng.choice(["", " ", "x"])
            lines.append("".join(text).strip())
    return sorted(set(lines))


def test_groups_equal_those_of_all_pairs(spark):
    lines = _lines()
    root = list(range(len(lines)))

    def find(n: int) -> int:
        while root[n] != n:
            n = root[n]
        return n

    links = [(a, b) for a, b in combinations(range(len(lines)), 2) if abs(len(lines[a]) - len(lines[b])) < 60 and _near(lines[a], lines[b])]
    for a, b in links:
        root[find(a)] = find(b)
    want = {}
    for n in range(len(lines)):
        want.setdefault(find(n), set()).add(n)
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    got = {}
    for line, group in duplicate_lines.near_line_groups(table).collect():
        got.setdefault(group, set()).add(line)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in want.values() if len(g) > 1)
    assert len(links) > 200


def test_a_common_passage_does_not_bring_lines_together(spark):
    rng = random.Random(6)
    passage = " ".join(f"common{n}" for n in range(15))
    own = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(20)) for _ in range(400)]
    table = spark.createDataFrame([(n, f"{w} {passage}", len(w) + len(passage) + 1, 35, 0) for n, w in enumerate(own)], "line_id long, line string, size int, words int, parity long")
    crowd = duplicate_lines._by_words(table).groupBy("bucket").count().agg({"count": "max"}).first()[0]
    assert crowd < 10


def test_long_lines_that_share_phrases_are_not_compared_in_full(spark, monkeypatch):
    rng = random.Random(7)
    phrases = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(3)) for _ in range(400)]
    lines = [" ".join(rng.sample(phrases, 60)) for _ in range(120)]
    compared = []

    def written(df):
        table = shared.written(df)
        if table.columns == ["a", "b"]:
            compared.append(table)
        return table

    monkeypatch.setattr(graph, "written", written)
    table = spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    assert duplicate_lines.near_line_groups(table).count() == 0
    # Nearly all of the 7,140 pairs share one of their rarest phrases.
    assert sum(t.count() for t in compared) < 100
