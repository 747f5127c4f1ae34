"""Similar documents by the Jaccard similarity of their word n-grams, exactly.

Two sets that are similar enough must share one of their first few members under any common
order of all members (the prefix), and several of a few more (the wide prefix). One order puts
the members that many documents hold last: documents that share enough of their wide prefix
under it meet where they share a prefix member. There, a second and a third order give two more
prefixes, and only pairs that share a member of each are compared in full.

Documents meet at the smallest id among those that share a member, so a group of near copies
gathers at a few places, however many members it shares. At each place a search runs from
document to document and drops those it has linked; it reports a link for each, never all pairs.
Exact copies of a set take part once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from .components import connected
from .text_arrays import gather, slices, split_words, text_column

SHINGLE = 5
SIMILAR = 80
#: Members held by this many documents of a slice are counted over all documents.
FREQUENT = 4
#: How many of them are ordered by count; all others come first.
ORDERED = 100_000
#: Bits cut off members while candidates are sought: a clash only adds a pair to compare.
SHORTENED = 16
#: Members that meet in one task; larger meetings are held block against block.
BLOCK_MEMBERS = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of each text as sorted 64-bit hashes.

    Words end at ASCII white space; A-Z is lower-cased. A text of fewer words is one shingle,
    one without words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = pd.util.hash_array(np.array(words.vocabulary.to_pylist() or [""], object),
                                categorize=False)[words.codes]
    runs = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        runs = mix(runs + hashes[i:i + len(runs)])
    out = []
    for a, b in zip(words.starts.tolist(), words.starts[1:].tolist()):
        if b - a >= size or a == b:
            out.append(np.unique(runs[a:b - size + 1]) if b > a else runs[:0])
        else:
            whole = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                whole = mix(whole + h)
            out.append(mix(whole + np.uint64(b - a)))
    return out


def prefix_length(n: np.ndarray | int, similar: int = SIMILAR) -> np.ndarray | int:
    """Two similar sets share one of so many first members under any common order."""
    return n - (similar * n + 99) // 100 + 1


def wide_prefix_length(n: np.ndarray | int) -> np.ndarray | int:
    return n // 4 + 1


#: A set of ``n`` and any similar one share at least this many members of their wide prefixes.
WIDELY_SHARED = "greatest(1, n div 4 - n div 5)"


def sharing(members: DataFrame) -> DataFrame:
    """Rows of wide prefixes that another set shares, for sets that share enough of them.

    ``code`` is twice the number that is enough, plus 1 in the plain prefix: three numbers a row
    keep the largest shuffle of the join narrow. ``place`` is the least id with the member.
    """
    return (members.selectExpr("id", "code", "member",
                               "min(id) OVER (PARTITION BY member) AS place",
                               "max(id) OVER (PARTITION BY member) AS last")
            .where("place < last")
            .selectExpr("id", "code", "member", "place",
                        "count(*) OVER (PARTITION BY id) AS shared")
            .where("shared >= code div 2"))


def frequent_members(docs: DataFrame) -> np.ndarray:
    """Shingles that many documents hold, rarest first. Any list gives right results; a good
    one keeps documents apart that share only a common passage."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(text_column(batch))
            held, n = np.unique(np.concatenate(sets), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(held[n >= FREQUENT].view(np.int64)), pa.array(n[n >= FREQUENT])],
                names=["member", "n"])

    rows = (docs.select("text").mapInArrow(count, "member long, n long")
            .groupBy("member").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "member").limit(ORDERED).toArrow())
    return rows["member"].to_numpy()[::-1].astype(np.int64).view(np.uint64)


def common_last(frequent: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sort keys that put ``frequent`` members last, in their order."""
    order = np.argsort(frequent)
    known = frequent[order]

    def key(members: np.ndarray) -> np.ndarray:
        out = members >> np.uint64(1)
        if len(known):
            at = np.minimum(np.searchsorted(known, members), len(known) - 1)
            last = known[at] == members
            out[last] = np.uint64(1 << 63) + order[at[last]].astype(np.uint64)
        return out

    return key


#: Further orders of the same members, one by one multiplier each.
OTHER_ORDERS = tuple(lambda x, m=m: mix(x * np.uint64(m)) for m in (3, 5))


class Sets:
    """Sets of small numbers in a row."""

    def __init__(self, members: np.ndarray, lengths: np.ndarray):
        self.members, self.lengths = members, lengths
        self.starts = np.cumsum(lengths) - lengths

    def __getitem__(self, i: int) -> np.ndarray:
        return self.members[self.starts[i]:self.starts[i] + self.lengths[i]]

    def take(self, rows: np.ndarray) -> Sets:
        return Sets(self.members[gather(self.starts, self.lengths, rows)], self.lengths[rows])

    def shared(self, marked: np.ndarray) -> np.ndarray:
        """How many marked members each set (none is empty) holds."""
        return np.add.reduceat(marked[self.members], self.starts, dtype=np.int64)


def links(sets: list[np.ndarray], orders: Iterable[Callable], similar: int = SIMILAR
          ) -> list[tuple[int, int]]:
    """Links that connect exactly the similar sets, one fewer than the members of each group."""
    lengths = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    row = np.repeat(np.arange(len(sets)), lengths)
    distinct, number = np.unique(flat, return_inverse=True)
    everything = Sets(number, lengths)
    short = prefix_length(lengths, similar)
    prefixes = []
    for order in orders:
        ranked = number[np.lexsort((order(flat), row))]
        prefixes.append(Sets(ranked[gather(everything.starts, short, np.arange(len(sets)))], short))

    marked = np.zeros(len(distinct), bool)

    def share(one: np.ndarray, others: Sets) -> np.ndarray:
        marked[one] = True
        out = others.shared(marked)
        marked[one] = False
        return out

    found = []
    left = np.arange(1, len(sets))
    rest = [p.take(left) for p in prefixes]
    open_, first = [0], 0
    while len(left):
        if not open_:
            open_, left, rest = [left[0]], left[1:], [p.take(np.arange(1, len(left))) for p in rest]
            continue
        at = open_.pop()
        maybe = (100 * lengths[left] >= similar * lengths[at]) & (
            100 * lengths[at] >= similar * lengths[left])
        for prefix, others in zip(prefixes, rest):
            if maybe.any():
                maybe &= share(prefix[at], others) > 0
        maybe = np.flatnonzero(maybe)
        if not len(maybe):
            continue
        both = share(everything[at], everything.take(left[maybe]))
        linked = maybe[100 * both >= similar * (lengths[at] + lengths[left[maybe]] - both)]
        if len(linked):
            found += [(at, other) for other in left[linked].tolist()]
            open_ += left[linked].tolist()
            stay = np.delete(np.arange(len(left)), linked)
            left, rest = left[stay], [p.take(stay) for p in rest]
    return found


def similar_groups(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``id_column``, ``n_shingles`` and ``component_id`` for every row: the least id reachable
    over links between documents whose shingle sets have a Jaccard similarity of at least 0.8.

    Ids are unique integers. Null, empty and blank texts have no shingles and link with nothing.
    Similarity is exact up to collisions of 64-bit hashes. Work follows the number of documents
    that share a prefix member; only a meeting of over ``BLOCK_MEMBERS`` costs more, each of its
    blocks being held against each other one.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), "text")
    frequent = frequent_members(docs)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = common_last(frequent)
        for batch in slices(batches):
            sets = shingle_sets(text_column(batch))
            heads = [s[np.argsort(key(s))[:wide_prefix_length(len(s))]]
                     for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets]),
                 pa.ListArray.from_arrays(
                     pa.array(np.cumsum([0, *map(len, heads)]), pa.int32()),
                     pa.array((np.concatenate(heads) >> np.uint64(SHORTENED)).view(np.int64)))],
                names=["id", "n", "set", "prefix"])

    described = stage_table(docs.mapInArrow(
        describe, "id long, n long, set binary, prefix array<long>"), "shingles")
    first = stage_table(described.where("n > 0").groupBy("set").agg(F.min("id").alias("id")),
                        "distinct-sets")
    # The distinct sets grow with the documents, so they are never sent whole to every executor.
    members = (described.join(first.select("id").hint("shuffle_hash"), "id", "left_semi")
               .select("id", "n", F.posexplode("prefix").alias("at", "member"))
               .selectExpr("id", "member", f"int(2 * {WIDELY_SHARED} + "
                           f"int(at < n - ({SIMILAR} * n + 99) div 100 + 1)) AS code"))
    # Once the sets without a chance are gone, fewer members are shared: look again.
    meetings = (sharing(sharing(members))
                .where("code % 2 = 1").select("place", "id", "code").distinct())
    meetings = stage_table(meetings, "meetings")
    crowded = (meetings.groupBy("place").agg(F.sum("code").alias("size"))
               .selectExpr("place", f"int(ceil(10 * size / {BLOCK_MEMBERS})) AS blocks"))
    seats = meetings.join(crowded, "place").selectExpr(
        "id", "place", "blocks", "int(pmod(xxhash64(id), blocks)) AS block").selectExpr(
        "id", "place", "block", "explode(sequence(0, blocks - 1)) AS other").selectExpr(
        "id", "struct(place, least(block, other) AS a, greatest(block, other) AS b) AS place")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = (common_last(frequent), *OTHER_ORDERS)
        for ids, sets in _meetings(batches):
            if len(ids) > 1:
                found = np.array(links(sets, orders), np.int64).reshape(-1, 2)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

    # Texts are far larger than the seats at any size: move them once, unsorted.
    found = (docs.join(seats.hint("shuffle_hash"), "id").repartition("place").sortWithinPartitions("place")
             .select(F.xxhash64("place").alias("place"), "id", "text")
             .mapInArrow(compare, "a long, b long"))
    groups = connected(found)
    named = first.join(groups, first.id == groups.node, "left").select(
        "set", F.coalesce("component", "id").alias("component"))
    return described.join(named, "set", "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"))


def _meetings(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Ids and sets of each run of rows with equal ``place``."""
    place, ids, sets = None, [], []
    for batch in slices(batches):
        places = batch.column("place").to_numpy()
        own = shingle_sets(text_column(batch))
        cuts = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), len(places)]
        for a, b in zip(cuts, cuts[1:]):
            if places[a] != place and ids:
                yield np.concatenate(ids), sets
                ids, sets = [], []
            place = places[a]
            ids.append(batch.column("id").to_numpy()[a:b])
            sets = sets + own[a:b]
    if ids:
        yield np.concatenate(ids), sets
