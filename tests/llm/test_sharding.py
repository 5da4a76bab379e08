"""The shuffle is a permutation with an inverse, and shards are even, gapless and reproducible."""

import zlib

import numpy as np
import pytest

from cellscope.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 17, 64, 1000, 70_001])
def test_permutation_and_inverse(n):
    rows = np.arange(n)
    places = sharding.places(rows, n, seed=4)
    assert sorted(places) == list(rows)
    assert (sharding.numbers(places, n, seed=4) == rows).all()


def test_shuffle_looks_random():
    """Neighbours end up in the same of 16 shards as often as chance has it, and seeds differ."""
    places = sharding.places(np.arange(100_000), 100_000)
    assert abs(np.mean(places[1:] % 16 == places[:-1] % 16) - 1 / 16) < 0.005
    assert abs(np.corrcoef(places, np.arange(100_000))[0, 1]) < 0.02
    assert np.mean(places == sharding.places(np.arange(100_000), 100_000, seed=1)) < 0.001


def test_document_shards(spark):
    # Made up: null and repeated ids, null, empty and long texts, and an extra column.
    rows = [(i, f"text {i}") for i in range(1000)] + [(7, "text 7")] * 300 + [(None, "x"), (None, None), (3, None), (4, ""), (5, "é" * 99_999)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as shard")
    got = sharding.document_shards(documents).collect()
    again = sharding.document_shards(documents.repartition(5)).collect()
    assert sorted(map(repr, got)) == sorted(map(repr, again))
    want = sorted((repr(i), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert sorted((repr(r["doc_id"]), r["size"], r["text_crc32"]) for r in got) == want
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(slots) == 16 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.document_shards(documents.limit(0)).count() == 0


def test_rows_are_found_in_written_shards(spark, tmp_path):
    """A reader computes which row lies in a slot, without any table."""
    rows = spark.range(500).selectExpr("id", "repeat('x', int(id)) as text")
    path = str(tmp_path / "shards")
    sharding.write(sharding.assign(rows, ["id"], shards=7, seed=2), path)
    for shard in (0, 6):
        read = spark.read.parquet(f"{path}/shard={shard}").orderBy("slot").collect()
        places = np.arange(len(read)) * 7 + shard
        assert [r["id"] for r in read] == list(sharding.numbers(places, 500, seed=2))
        assert all(len(r["text"]) == r["id"] for r in read)
