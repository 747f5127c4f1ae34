"""Shards of near-equal size for a table whose rows form indivisible groups.

Best-fit decreasing: items are placed largest first, each into the shard with the least space
left that still holds it. Packing every group by itself would pass them all through one task,
so light groups travel in bundles picked by hash, whose number depends on the shard count only;
groups heavier than a bundle are packed by themselves. A group too large for one shard is cut
into pieces, since no packing could keep it whole.
"""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table

BUNDLES_PER_SHARD = 256


class SpaceTree:
    """A balanced search tree (a treap) of (free space, shard) pairs."""

    def __init__(self, pairs: Iterable[tuple[int, int]] = ()):
        self._random, self._root = random.Random(0), None
        for pair in pairs:
            self.add(pair)

    def _split(self, node, key):
        """Trees of the pairs below ``key`` and of the others. A node is a list of pair,
        priority, left and right tree."""
        if node is None:
            return None, None
        side = 3 if node[0] < key else 2
        low, high = self._split(node[side], key)
        node[side] = low if side == 3 else high
        return (node, high) if side == 3 else (low, node)

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, pair: tuple[int, int]) -> None:
        low, high = self._split(self._root, pair)
        self._root = self._join(self._join(low, [pair, self._random.random(), None, None]), high)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least free space of at least ``size``."""
        low, high = self._split(self._root, (size, -1))
        first = high
        while first is not None and first[2] is not None:
            first = first[2]
        if first is not None:
            high = self._split(high, (first[0][0], first[0][1] + 1))[1]
        self._root = self._join(low, high)
        return first and first[0]

    def take_largest(self) -> tuple[int, int]:
        last = self._root
        while last[3] is not None:
            last = last[3]
        self._root = self._split(self._root, last[0])[0]
        return last[0]


def best_fit_decreasing(sizes: list[int], capacity: int, shards: int | None = None) -> list[int]:
    """The shard of each item. Without ``shards``, a new one opens whenever no open shard has
    room (larger items get one of their own); with it, that many are open from the start and an
    item that fits nowhere goes where most space is left.
    """
    space = SpaceTree((capacity, s) for s in range(shards or 0))
    opened, out = shards or 0, [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = space.take(sizes[i])
        if found is None and shards:
            found = space.take_largest()
        elif found is None:
            found, opened = (capacity, opened), opened + 1
        out[i] = found[1]
        space.add((found[0] - sizes[i], found[1]))
    return out


def pack_shards(rows: DataFrame, shards: int | None, id_column: str, size: Column,
                group: Column, capacity: int | None = None) -> DataFrame:
    """``rows`` with ``shard`` (from 0), ``slot`` (gapless from 0 in each shard) and ``cut``.

    Either ``shards`` says how many there are, and their sizes come out near equal, or ``capacity`` says
    how much one holds, and as few are opened as best-fit needs. Rows with equal ``group`` values (null is
    one) share a shard unless together they exceed an even share or the capacity: no packing keeps
    such a group whole, so it is cut and its rows say so. Placement works on sums: at most about
    ``3 * shards * BUNDLES_PER_SHARD`` rows of them, whatever the input. Slots are numbered inside a bundle or piece only. Null
    sizes count 0; ids should be unique for slots to be repeatable. ``rows`` is written once to
    the shared folder, so pass only the columns that the result needs; columns named
    ``_pack_*``, ``shard``, ``slot`` or ``cut`` are replaced.
    """
    spark = rows.sparkSession
    columns = [c for c in rows.columns if c not in ("shard", "slot", "cut") and c[:6] != "_pack_"]
    if (shards is None) == (capacity is None):
        raise ValueError("pass either the number of shards or the capacity of one")
    staged = stage_table(rows.select(
        *[rows[c] for c in columns], F.coalesce(size, F.lit(0)).cast("long").alias("_pack_size"),
        F.xxhash64(group).alias("_pack_group")), "shard-rows")
    weight = F.sum("_pack_size").alias("n")
    # Pieces of a cut group must fit, so even a small table has bundles well below the capacity.
    bundles = BUNDLES_PER_SHARD * (shards or -(-(staged.agg(weight).first().n or 1) // capacity))
    staged = staged.withColumn("_pack_bundle", F.pmod("_pack_group", F.lit(bundles)))
    by_bundle = staged.groupBy("_pack_bundle").agg(weight).collect()
    total = sum(r.n for r in by_bundle)
    capacity, light = capacity or -(-total // shards), -(-total // bundles)

    # Groups above the mean bundle: fewer than there are bundles.
    crowded = spark.createDataFrame([(r[0],) for r in by_bundle if r.n > light],
                                    "_pack_bundle long")
    heavy = dict(staged.join(F.broadcast(crowded), "_pack_bundle", "left_semi")
                 .groupBy("_pack_group").agg(weight).where(F.col("n") > light).collect())
    cuts = spark.createDataFrame([(g, -(-n // light), n > capacity) for g, n in heavy.items()],
                                 "_pack_group long, _pack_pieces long, cut boolean")
    single = F.col("_pack_pieces").isNull()
    cells = (staged.join(F.broadcast(cuts), "_pack_group", "left")
             .withColumn("_pack_owner", F.when(single, F.col("_pack_bundle"))
                         .otherwise(F.col("_pack_group")))
             .withColumn("_pack_piece", F.when(single, F.lit(-1)).otherwise(
                 F.pmod(F.xxhash64(id_column), F.col("_pack_pieces")))))
    counted = sorted(cells.groupBy("_pack_owner", "_pack_piece")
                     .agg(weight, F.count("*").alias("rows")).collect())

    # Pieces of a group that fits one shard are one item again.
    items: dict[tuple, list] = {}
    for owner, piece, n, count in counted:
        whole = piece < 0 or heavy[owner] <= capacity
        items.setdefault((owner, piece < 0, -1 if whole else piece), []).append(
            (owner, piece, n, count))
    placed = best_fit_decreasing([sum(c[2] for c in cs) for cs in items.values()],
                                 capacity, shards)
    filled, places = [0] * (max(placed, default=0) + 1), []
    for shard, members in zip(placed, items.values()):
        for owner, piece, _, count in members:
            places.append((owner, piece, shard, filled[shard]))
            filled[shard] += count
    where = spark.createDataFrame(
        places, "_pack_owner long, _pack_piece long, shard int, _pack_first long")
    rank = F.row_number().over(Window.partitionBy("_pack_owner", "_pack_piece").orderBy(id_column))
    return (cells.join(F.broadcast(where), ["_pack_owner", "_pack_piece"])
            .withColumn("slot", F.col("_pack_first") + rank - 1)
            .select(*columns, "shard", "slot", F.coalesce("cut", F.lit(False)).alias("cut")))
