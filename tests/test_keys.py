"""Positional keys and running totals against brute force, under any partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from starloom.operators.keys import (
    DuplicateKeyError,
    guarded_positional_key,
    positional_key,
    running_total,
)


def _rows(n: int, seed: int = 7):
    rnd = random.Random(seed)
    # Positions are unique but not dense; groups are skewed (one group holds half the rows).
    positions = rnd.sample(range(10 * n), n)
    return [(p, "hot" if rnd.random() < 0.5 else rnd.choice("abcdef"), rnd.randint(0, 9))
            for p in positions]


@pytest.mark.parametrize("parts", [1, 3, 17])
@pytest.mark.parametrize("block", [1, 4, 1 << 20])
def test_running_count_and_sum_match_brute_force(spark, parts, block):
    data = _rows(300)
    df = spark.createDataFrame(data, "pos long, g string, w int").repartition(parts)
    got = running_total(df, "rn", "pos", block_rows=block)
    got = running_total(got, "ex", "pos", weight=F.col("w"), inclusive=False,
                        block_rows=block)
    got = running_total(got, "gm", "pos", weight=F.col("w"), partition_by=["g"], how="max",
                        block_rows=block)
    result = {r["pos"]: (r["rn"], r["ex"], r["gm"]) for r in got.collect()}
    ordered = sorted(data)
    total, best = 0, {}
    for i, (pos, g, w) in enumerate(ordered):
        best[g] = max(best.get(g, w), w)
        assert result[pos] == (i + 1, total, best[g]), pos
        total += w


def test_exclusive_max_is_null_for_first_row(spark):
    df = spark.createDataFrame([(0, 5), (1, 3), (2, 9)], "pos long, v int")
    got = running_total(df, "m", "pos", weight=F.col("v"), inclusive=False, how="max",
                        block_rows=2)
    assert sorted((r["pos"], r["m"]) for r in got.collect()) == [(0, None), (1, 5), (2, 5)]


def test_positional_key_prepends_and_is_gap_free(spark):
    df = spark.createDataFrame([(10, "x"), (3, "y"), (7, "z")], "_ord long, v string")
    got = positional_key(df, "k", block_rows=2)
    assert got.columns == ["k", "_ord", "v"]
    assert sorted((r["k"], r["v"]) for r in got.collect()) == [(1, "y"), (2, "z"), (3, "x")]


def test_dense_key_is_position_plus_one(spark):
    df = spark.createDataFrame([(1, "b"), (0, "a")], "_ord long, v string")
    got = positional_key(df, "k", dense=True)
    assert sorted(tuple(r) for r in got.collect()) == [(1, 0, "a"), (2, 1, "b")]


def test_guarded_key_fails_on_repeat_counting_null(spark):
    df = spark.createDataFrame([(0, None), (1, None), (2, "a")], "_ord long, id string")
    with pytest.raises(DuplicateKeyError, match="'id'.*1 rows"):
        guarded_positional_key(df, "id", "k", dense=True)
