"""Shard packing: balance, group rules and slots."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm.sharding import best_fit_decreasing, pack_shards


def plain_best_fit(sizes, capacity):
    free, out = [], [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        fits = [(f, s) for s, f in enumerate(free) if f >= sizes[i]]
        if not fits:
            fits = [(capacity, len(free))]
            free.append(capacity)
        out[i] = min(fits)[1]
        free[out[i]] -= sizes[i]
    return out


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_equals_a_linear_search(seed):
    rnd = random.Random(seed)
    sizes = [rnd.randint(0, 60) for _ in range(300)]
    assert best_fit_decreasing(sizes, 60) == plain_best_fit(sizes, 60)


def test_best_fit_with_set_shards_places_everything():
    assert best_fit_decreasing([9, 9, 9, 1], 5, 2) == [1, 0, 1, 0]
    assert best_fit_decreasing([], 5, 2) == []


def pack(spark, rows, shards=4):
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string")
    packed = pack_shards(df.repartition(3), shards, "doc_id", F.octet_length("text"),
                         F.col("text")).collect()
    slots, sizes, groups = defaultdict(list), defaultdict(int), defaultdict(set)
    for r in packed:
        slots[r.shard].append(r.slot)
        sizes[r.shard] += len((r.text or "").encode())
        groups[r.text].add(r.shard)
    assert sorted(r.doc_id for r in packed) == sorted(r[0] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    return sizes, groups


def test_shards_are_balanced_and_keep_groups(spark):
    rnd = random.Random(3)
    texts = [f"{i} " + "x" * rnd.randint(0, 90) for i in range(2000)]
    rows = [(i, t, "") for i, t in enumerate(texts + texts[:200] + [None, None, ""])]
    sizes, groups = pack(spark, rows)
    assert max(sizes.values()) - min(sizes.values()) <= 0.01 * sum(sizes.values()) / 4
    assert all(len(s) == 1 for s in groups.values())


def test_a_group_larger_than_a_shard_is_cut(spark):
    rows = [(i, "same text again" if i % 2 else f"text number {i}", "") for i in range(4000)]
    sizes, groups = pack(spark, rows)
    assert max(sizes.values()) - min(sizes.values()) <= 0.02 * sum(sizes.values()) / 4
    assert sum(len(s) > 1 for s in groups.values()) == 1
    df = spark.createDataFrame(rows, "doc_id long, text string, cut string")
    cut = pack_shards(df, 4, "doc_id", F.octet_length("text"), F.col("text")).where("cut")
    assert {r.text for r in cut.collect()} == {"same text again"} and cut.count() == 2000


@pytest.mark.parametrize("capacity", [3000, 20_000])
def test_a_capacity_opens_as_few_shards_as_needed(spark, capacity):
    rnd = random.Random(capacity)
    sizes = [rnd.randint(1, 900) for _ in range(300)]
    rows = spark.createDataFrame([(i, n, i // 2) for i, n in enumerate(sizes)], "id long, n int, pair long")
    packed = pack_shards(rows, None, "id", F.col("n"), F.col("pair"), capacity).collect()
    held, shards = defaultdict(int), defaultdict(set)
    for r in packed:
        held[r.shard] += r.n
        shards[r.pair].add(r.shard)
    assert len(packed) == 300 and max(held.values()) <= capacity and not any(r.cut for r in packed)
    assert all(len(s) == 1 for s in shards.values()) and set(held) == set(range(len(held)))
    # One by one, best fit opens as many.
    pairs = [a + b for a, b in zip(sizes[::2], sizes[1::2])]
    assert len(held) <= max(plain_best_fit(pairs, capacity)) + 1
    with pytest.raises(ValueError, match="either"):
        pack_shards(rows, 3, "id", F.col("n"), F.col("pair"), capacity)


def test_empty_table_and_only_nulls(spark):
    assert pack(spark, []) == ({}, {})
    assert set(pack(spark, [(1, None, ""), (2, None, "")])[1]) == {None}
