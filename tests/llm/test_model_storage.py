"""How the counts of the word model are stored and looked up.  All texts and numbers are made up for the tests."""

from __future__ import annotations

from pathlib import Path

import numpy as np

from coursepulse.llm import language_model


def test_triples_take_few_bytes_on_disk(spark, monkeypatch):
    words = np.random.default_rng(3).integers(0, 3000, (400, 250))
    texts = spark.createDataFrame([(" ".join(f"w{x}" for x in row),) for row in words], "text string")
    between = []

    def written(df):
        table = language_model_written(df)
        between.extend(Path(f.removeprefix("file:")) for f in table.inputFiles())
        return table

    language_model_written = language_model.written
    monkeypatch.setattr(language_model, "written", written)
    model = language_model.fit_words(texts)
    assert model.tokens == 400 * 251
    stored = [*Path(model.folder.removeprefix("file://")).iterdir(), *between]
    # Nearly every pair and triple is a different one here: 200,000 counts and as many contexts.
    assert sum(f.stat().st_size for f in stored) < 20 * model.tokens


def test_tables_return_the_value_of_every_key(tmp_path):
    rng = np.random.default_rng(5)
    keys = np.unique(rng.integers(0, 1 << 64, 20_000, dtype=np.uint64))
    values = np.where(rng.random(len(keys)) < 0.1, rng.integers(10, 1 << 40, len(keys)), rng.integers(1, 20, len(keys)))
    folder = f"file://{tmp_path}"
    for shard in range(3):
        language_model._save_table(folder, f"some-{shard}", keys[shard::4], values[shard::4])
    shard = np.arange(len(keys)) % 4
    assert (language_model._look_up(folder, "some", shard, keys) == np.where(shard < 3, values, 0)).all()
    assert not language_model._look_up(folder, "some", np.zeros(1000, np.int64), keys[1:4001:4]).any()


def test_packed_columns_come_back_by_shard():
    shard, first, other = np.array([7, 2, 7, 7]), np.array([5, 1, 0, 4_000_000_000]), np.array([1, 2, 3, 4])
    batch = language_model._packed(language_model.PAIRS, shard, first, other)
    table = language_model.pa.Table.from_batches([batch])
    assert table["shard"].to_pylist() == [2, 7]
    assert [c.tolist() for c in language_model._unpacked(table.slice(1), language_model.PAIRS, 2)] == [[0, 5, 4_000_000_000], [3, 1, 4]]
    assert not len(language_model._unpacked(table, language_model.WORDS, 6)[0])
