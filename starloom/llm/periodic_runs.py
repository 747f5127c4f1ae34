"""Runs: stretches of a text's words that repeat with a fixed period.

The search is built on internal pattern matching. Blocks of 2, 4, 8, ... words are named by sorting
all suffixes of the words; a run of period q holds a block of a quarter to half that many words that
occurs again q words on. So each block that occurs twice asks for its occurrences in the windows that
follow it: range successors over the suffix array, answered by a wavelet tree. Several occurrences in
one window form an arithmetic progression, which yields only as many candidate periods as there are
runs. The names then tell how far each candidate reaches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .text_arrays import Words, gather, slices, split_words, text_column

#: Least words of a run.
LEAST_WORDS = 12
SLICE_BYTES = 4 << 20
#: Level of the smallest blocks, of four words.
SMALLEST = 2


class SuffixNames:
    """Suffix order of a sequence of non-negative numbers, and names of its blocks.

    ``names[k][i]`` is where the suffixes that start like the one at ``i``, in 2**k places, begin in
    the order; ``ends[k]`` is how many of them there are, for names that several share.
    """

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.order = np.argsort(codes, kind="stable")
        slots, keys = np.arange(n), codes[self.order]
        name = np.full(n + 1, -1, np.int64)
        self.names, self.shared = [], []
        while True:
            new = np.concatenate(([True], keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, bool)
            heads = np.flatnonzero(new)
            size = np.diff(np.append(heads, len(keys)))
            name[self.order[slots]] = np.repeat(slots[heads], size)
            several = np.repeat(size > 1, size)
            slots = slots[several]
            # Names, each with a last entry of its own for the end of the sequence.
            self.names.append(name.astype(np.int32))
            self.shared.append((slots, np.repeat(size, size)[several]))
            if not len(slots):
                break
            step = 1 << (len(self.names) - 1)
            at = self.order[slots]
            keys = name[at] * (n + 1) + name[np.minimum(at + step, n)] + 1
            by = np.argsort(keys)
            self.order[slots], keys = at[by], keys[by]

    def common(self, a: np.ndarray, b: np.ndarray, backward: bool = False) -> np.ndarray:
        """For places ``a < b``: how many equal words follow (``backward``: precede) both."""
        a, b, start = a.copy(), b.copy(), a
        end = len(self.order)
        for k in reversed(range(len(self.names))):
            if backward:
                x, y = np.maximum(a - (1 << k), 0), b - (1 << k)
                same = (a >= 1 << k) & (self.names[k][x] == self.names[k][np.maximum(y, 0)])
                step = -1 << k
            else:
                same = self.names[k][a] == self.names[k][np.minimum(b, end)]
                step = 1 << k
            a += same * step
            b += same * step
        return np.abs(a - start)


class PositionTree:
    """A wavelet tree over a permuted list of places, for the next place within a range of it."""

    def __init__(self, places: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(places.max(initial=0)).bit_length()))):
            high = (places >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate(([0], np.cumsum(~high, dtype=np.int64)))))
            places = np.concatenate((places[~high], places[high]))

    def successor(self, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The least place from ``least`` on among entries ``low`` to ``high - 1``; -1: none."""
        smaller, a, b = np.zeros_like(low), low, high
        for bit, zeros in self.levels:
            right, za, zb = (least >> bit & 1).astype(bool), zeros[a], zeros[b]
            smaller = smaller + np.where(right, zb - za, 0)
            a = np.where(right, zeros[-1] + a - za, za)
            b = np.where(right, zeros[-1] + b - zb, zb)
        found = (smaller < high - low) & (least >> (self.levels[0][0] + 1) == 0)
        rank, a, b, place = smaller, low, high, np.zeros_like(low)
        for bit, zeros in self.levels:
            za, zb = zeros[a], zeros[b]
            right = rank >= zb - za
            rank = rank - np.where(right, zb - za, 0)
            place = place + (right.astype(np.int64) << bit)
            a = np.where(right, zeros[-1] + a - za, za)
            b = np.where(right, zeros[-1] + b - zb, zb)
        return np.where(found, place, -1)


def _candidates(names: SuffixNames, tree: PositionTree, level: int, block: np.ndarray,
                low: np.ndarray, high: np.ndarray, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks and candidate periods from ``nearest`` to below ``nearest + 2**level``."""
    size, name = 1 << level, names.names[level]
    first = tree.successor(low, high, block + nearest)
    hit = (first >= 0) & (first < block + nearest + size)
    block, low, high, first = block[hit], low[hit], high[hit], first[hit]
    end = block + nearest + size
    second = tree.successor(low, high, first + 1)
    two = (second >= 0) & (second < end)
    step = np.where(two, second - first, 0)
    third = np.minimum(second + step, len(name) - 1)
    many = two & (third < end) & (name[third] == name[block])
    few = two & ~many
    found = [(block[~many], (first - block)[~many]), (block[few], (second - block)[few])]

    # Three or more: the block itself has period ``step``. Either both stretches of that period, here
    # and there, are one, or the longer period aligns their ends, or it lies across their border.
    block, first, step, end = block[many], first[many], step[many], end[many]

    def stretch(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (at - names.common(at, at + step, backward=True),
                at + step + names.common(at, at + step))

    (a, b), (c, d) = stretch(block), stretch(first)
    longest = np.minimum.reduce([b - a, d - c, (d - a) // 2, end - 1 - block])
    across = np.where((a != c) & (b >= c), (longest - (first - block)) // step + 1, 0)
    across = np.maximum(across, 0)
    which = np.repeat(np.arange(len(block)), across)
    nth = np.arange(len(which)) - np.repeat(np.cumsum(across) - across, across)
    found += [(block, step), (block, c - a), (block, d - b),
              (block[which], (first - block)[which] + nth * step[which])]
    return tuple(np.concatenate(x) for x in zip(*found))


def find_runs(words: Words, least: int = LEAST_WORDS) -> np.ndarray:
    """All runs in order: rows of first word, length and period, counted over all texts' words.

    A run is a longest stretch inside one text whose words equal those one period on, of at least
    two periods and ``least`` words (12 or more), listed under its smallest period only.
    """
    if least < LEAST_WORDS:
        raise ValueError(f"runs of fewer than {LEAST_WORDS} words are not searched for")
    n = len(words.codes)
    text = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
    # Words of different texts get different numbers, so nothing repeats across texts.
    names = SuffixNames(text * max(1, len(words.vocabulary)) + words.codes)
    if len(names.names) <= SMALLEST:
        return np.zeros((0, 3), np.int64)
    slots = names.shared[SMALLEST][0]
    tree = PositionTree(names.order[slots])
    found = []
    for level in range(SMALLEST, len(names.names)):
        shared, count = names.shared[level]
        block = names.order[shared]
        size = 1 << level
        mine = block % (2 if level == SMALLEST else size) == 0
        block, count = block[mine], count[mine]
        low = np.searchsorted(slots, names.names[level][block])
        nearest = [2 * size, 3 * size] if level > SMALLEST else [1, 1 + size, 2 * size, 3 * size]
        found += [_candidates(names, tree, level, block, low, low + count, x) for x in nearest]
    at, period = (np.concatenate(x) for x in zip(*found))
    good = (period > 0) & (at + period < n)
    at, period = np.unique(np.stack((at[good], period[good]), 1), axis=0).T
    start = at - names.common(at, at + period, backward=True)
    length = at + period + names.common(at, at + period) - start
    good = length >= np.maximum(least, 2 * period)
    runs = np.unique(np.stack((start, length, period), 1)[good], axis=0)
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse_runs(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text",
                  least: int = LEAST_WORDS) -> DataFrame:
    """Per row: ``id_column``, ``runs`` (``start``, ``length`` and ``period`` in words, by start and
    then period) and ``collapsed``, the words outside the repetitions, joined by blanks.

    Of each run the first period stays; a word goes if any run repeats it. Words are the longest
    pieces without ASCII white space. Null and empty texts have no runs and collapse to the empty
    text. One pass, no shuffle; each row is judged by itself; other columns are not read.
    """
    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column_name, SLICE_BYTES):
            words = split_words(text_column(batch, text_column_name))
            runs = find_runs(words, least)
            change = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change[:-1]) == 0
            starts = np.concatenate(([0], np.cumsum(kept)))[words.starts]
            lists = pa.ListArray.from_arrays(
                pa.array(starts, pa.int32()), words.vocabulary.take(pa.array(words.codes[kept])))
            row = np.searchsorted(words.starts, runs[:, 0], "right") - 1
            spans = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - words.starts[row]), pa.array(runs[:, 1]), pa.array(runs[:, 2])],
                names=["start", "length", "period"])
            bounds = np.searchsorted(row, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
                 pc.binary_join(lists, pa.scalar(" ", pa.large_string())).cast(pa.string())],
                names=[id_column, "runs", "collapsed"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column_name).mapInArrow(
        collapse, f"`{id_column}` {kind}, runs array<struct<start:long,length:long,period:long>>, "
                  "collapsed string")
