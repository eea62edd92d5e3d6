"""Items that are somewhat like a large group and linked with none of it.  All texts are made up for the tests."""

from __future__ import annotations

import random

from coursepulse.llm import graph, near_duplicates, shared


def test_documents_somewhat_like_a_group_are_not_compared_with_all_of_it(spark, monkeypatch):
    rng = random.Random(3)
    base = [f"w{n}" for n in range(150)]

    def changed(places):
        return " ".join(f"x{rng.randrange(10**9)}" if n in places else w for n, w in enumerate(base))

    near = [changed({rng.randrange(10, 140)}) for _ in range(80)]
    far = [changed({rng.randrange(10, 20) + k for k in range(0, 125, 25)}) for _ in range(80)]
    docs = spark.createDataFrame(list(enumerate(near + far)), "doc_id long, text string")
    compared = []

    def written(df):
        table = shared.written(df)
        if table.columns == ["a", "b"]:
            compared.append(table)
        return table

    monkeypatch.setattr(graph, "written", written)
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert groups == {n: 0 if n < 80 else n for n in range(160)}
    # The far ones make 6,400 pairs with the group and 3,160 with one another.
    assert max(table.count() for table in compared) < 2500
