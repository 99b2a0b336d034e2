"""Shards against a plain version of jump consistent hashing."""

from __future__ import annotations

import zlib
from collections import defaultdict

import pytest

from tripfold.llm import jobs
from tripfold.llm.shards import shard_rows, with_shards

KEYS = [0, 1, -1, 2**63 - 1, -(2**63), 2**32, 2**32 - 1, *range(2, 400), *range(-(2**60), 2**60, 2**54 + 1)]


def jump(key: int, shards: int) -> int:
    shard, after, state = -1, 0, key % 2**64
    while after < shards:
        shard = after
        state = (state * 2862933555777941757 + 1) % 2**64
        after = int((shard + 1) * (2.0**31 / ((state >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 8, 1000])
def test_equals_the_published_method(spark, shards):
    found = with_shards(spark.createDataFrame([(k,) for k in KEYS], "id long"), "id", shards).collect()
    assert all((r.shard, r.grown_shard) == (jump(r.id, shards), jump(r.id, shards + 1)) for r in found)
    assert all(r.grown_shard in (r.shard, shards) for r in found)


def test_keys_that_move_more_often_than_followed_at_once(spark, monkeypatch):
    monkeypatch.setattr("tripfold.llm.shards.MOVES", 2)
    found = with_shards(spark.createDataFrame([(k,) for k in KEYS], "id long"), "id", 50).collect()
    assert all((r.shard, r.grown_shard) == (jump(r.id, 50), jump(r.id, 51)) for r in found)


def test_slots_have_no_gaps(spark):
    rows = [(i if i % 3 else 5, f"t{i}", i, "x", i, None) for i in range(3000)] + [(None, None, None, None, None, None)] * 40
    table = spark.createDataFrame(rows, "id long, text string, Slot int, file string, at int, `a.b` string").repartition(9)
    found = shard_rows(table, "id", 8)
    assert found.columns == ["id", "text", "file", "at", "a.b", "shard", "grown_shard", "slot"]
    slots, found = defaultdict(list), found.collect()
    for r in found:
        assert r.shard == jump(r.id or 0, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert sorted(r.text or "" for r in found) == sorted(r[1] or "" for r in rows)
    assert shard_rows(table.limit(0), "id", 8).count() == 0


def test_shards_of_a_folder(spark, odd_dir):
    texts = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    found = jobs.document_shards(spark, odd_dir).collect()
    expected = {(i, len(t) + 1, zlib.crc32(t), "key", jump(i, 8), jump(i, 9)) for i, t in texts.items()}
    assert {(r.doc_id, r["size"], r.text_crc32, r.law, r.shard, r.grown_shard) for r in found} == expected
