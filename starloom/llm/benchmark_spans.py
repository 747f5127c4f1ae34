"""Benchmark passages in training texts, found with an FM-index.

Each slice of documents is one shard with an index of its own: the words' suffix order, the
word before each suffix (the transform) in a wavelet tree, and sampled suffix positions. Test
windows are searched backwards, all at once; what they find is located, merged into spans and
reported per document.

Words that no benchmark item uses cannot be part of an occurrence. They end the indexed
stretches, and stretches shorter than the shortest window are left out; both keep every hit.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from .text_arrays import Words, gather, letter_words, slices, text_column

SAMPLE_EVERY = 8
#: Windows that one search carries: about 60 MB for each task, and 400 MB on the driver while it is prepared.
MAX_WINDOWS = 1_000_000
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
RESULT = ("n_words long, n_hit long, items array<string>, "
          "kept array<struct<start:int,length:int>>, spans array<struct<start:int,length:int>>")


@dataclass(frozen=True)
class Windows:
    """Distinct windows as rows of word numbers (from 1, right-aligned, 0 before shorter ones)
    and the numbers of the items that hold them: ``items[first[w]:first[w + 1]]``."""

    vocabulary: pa.Array
    words: np.ndarray
    first: np.ndarray
    items: np.ndarray
    names: np.ndarray


def benchmark_windows(items: DataFrame, size: int = 10, id_column: str = "item_id") -> Windows:
    """Windows of ``size`` consecutive words of every item; a shorter item is one window, one
    without words (or a null text) has none.

    The windows go to every task, so items with more than ``MAX_WINDOWS`` words are refused;
    :func:`with_benchmark_hits` searches for such a collection in parts.
    """
    n_words = items.agg(F.sum(_item_words())).first()[0] or 0
    if n_words > MAX_WINDOWS:
        raise ValueError(f"benchmark texts hold {n_words} words; search for at most {MAX_WINDOWS} at once")
    rows = items.select(F.col(id_column).cast("string"), F.coalesce("text", F.lit(""))).collect()
    words = letter_words(pa.array([r[1] for r in rows], pa.large_string()))
    lengths = np.diff(words.starts)
    held = np.where(lengths > 0, np.maximum(1, lengths - size + 1), 0)
    item = np.repeat(np.arange(len(rows)), held)
    # Each window ends at ``last``; what lies before its item is no part of it.
    last = gather(words.starts[:-1] + np.minimum(lengths, size) - 1, held, np.arange(len(rows)))
    at = last[:, None] + np.arange(1 - size, 1)
    codes = np.append(words.codes, 0).astype(np.int32)
    windows = np.where(at >= words.starts[item][:, None], codes[np.maximum(at, 0)] + 1, 0).astype(np.int32)
    distinct, which = np.unique(windows, axis=0, return_inverse=True)
    names, number = np.unique(np.array([str(r[0]) for r in rows], object), return_inverse=True)
    pairs = np.unique(np.stack((which.reshape(-1), number[item]), 1), axis=0)
    return Windows(words.vocabulary, distinct, np.searchsorted(pairs[:, 0], np.arange(len(distinct) + 1)),
                   pairs[:, 1].astype(np.int32), names)


def _item_words() -> Column:
    """An item's number of words, which it has no more windows than."""
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD.pattern))


class WaveletTree:
    """Ranks over a sequence of small numbers, one bit per level, highest first."""

    def __init__(self, values: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (values >> bit) & 1
            self.levels.append((bit, np.concatenate(([0], np.cumsum(ones)))))
            values = np.concatenate((values[ones == 0], values[ones == 1]))

    def rank(self, value: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before position ``end``."""
        start = np.zeros_like(end)
        for bit, ones in self.levels:
            up = (value >> bit) & 1 == 1
            zeros = len(ones) - 1 - ones[-1]
            start = np.where(up, zeros + ones[start], start - ones[start])
            end = np.where(up, zeros + ones[end], end - ones[end])
        return end - start


class FmIndex:
    """Index of a sequence of numbers up to ``largest`` in which 0 ends every stretch."""

    def __init__(self, text: np.ndarray, largest: int):
        n = len(text)
        stops = np.flatnonzero(text == 0)
        # Stops rank by position and before all words, so no comparison passes one.
        rank = text + len(stops) - 1
        rank[stops] = np.arange(len(stops))
        order, step = np.argsort(rank, kind="stable"), 1
        while True:
            later = np.full(n, -1, np.int64)
            later[:max(0, n - step)] = rank[step:]
            key = rank * (n + len(stops) + largest + 2) + later + 1
            order = np.argsort(key, kind="stable")
            key = key[order]
            fresh = np.concatenate(([0], np.cumsum(key[1:] != key[:-1])))
            rank = np.empty(n, np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1:
                break
            step *= 2
        self.before = text[order - 1]
        self.tree = WaveletTree(self.before, largest)
        self.smaller = np.concatenate(([0], np.cumsum(
            np.bincount(text, minlength=largest + 1))))
        # A stretch's first word is always sampled, so walking left never passes a stop.
        sampled = (order % SAMPLE_EVERY == 0) | (self.before == 0)
        self.position = np.where(sampled, order, -1)

    def find(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences: window numbers and positions of their first words."""
        low = np.zeros(len(windows), np.int64)
        high = np.full(len(windows), len(self.before), np.int64)
        live = np.arange(len(windows))
        for column in windows.T[::-1]:
            word = column[live]
            extended = live[word > 0]
            word = word[word > 0]
            low[extended] = self.smaller[word] + self.tree.rank(word, low[extended])
            high[extended] = self.smaller[word] + self.tree.rank(word, high[extended])
            live = live[high[live] > low[live]]
        which = np.repeat(live, high[live] - low[live])
        rows = gather(low, high - low, live)
        steps, at = np.zeros_like(rows), self.position[rows]
        walking = np.flatnonzero(at < 0)
        while len(walking):
            word = self.before[rows[walking]]
            rows[walking] = self.smaller[word] + self.tree.rank(word, rows[walking])
            steps[walking] += 1
            at[walking] = self.position[rows[walking]]
            walking = walking[at[walking] < 0]
        return which, at + steps


def occurrences(words: Words, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Window numbers and first word positions of every occurrence in a shard's documents."""
    none = np.zeros(0, np.int64)
    if not len(windows.words) or not len(words.codes):
        return none, none
    known = pc.fill_null(pc.index_in(words.vocabulary, windows.vocabulary), -1).to_numpy(
        zero_copy_only=False).astype(np.int64)
    text = known[words.codes] + 1
    # Stretches: runs of known words inside one document.
    edge = np.zeros(len(text) + 1, bool)
    edge[words.starts] = True
    edge[1:] |= text == 0
    edge[:-1] |= text == 0
    cuts = np.flatnonzero(edge)
    lengths = np.diff(cuts)
    shortest = int((windows.words > 0).sum(1).min())
    good = (text[cuts[:-1]] > 0) & (lengths >= shortest)
    if not good.any():
        return none, none
    starts, lengths = cuts[:-1][good], lengths[good]
    origin = gather(starts, lengths + 1, np.arange(len(starts)))
    stops = np.cumsum(lengths + 1) - 1
    origin[stops] = 0
    indexed = text[origin]
    indexed[stops] = 0
    which, at = FmIndex(indexed, len(windows.vocabulary)).find(windows.words)
    return which, origin[at]


def kept_parts(text: str, hit: np.ndarray) -> list[dict]:
    """Character ranges (from 1) of ``text`` outside its runs of hit words; separators between
    two hit words go with them."""
    parts, at, last = [], 0, -2
    for i, match in enumerate(WORD.finditer(text)):
        if hit[i]:
            if last != i - 1 and match.start() > at:
                parts.append({"start": at + 1, "length": match.start() - at})
            at, last = match.end(), i
    if at < len(text):
        parts.append({"start": at + 1, "length": len(text) - at})
    return parts


def word_spans(hit: np.ndarray) -> list[dict]:
    """Runs of hit words, by number."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))).tolist()
    return [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2])]


def benchmark_hits(text: str | Column, windows: Windows) -> Column:
    """A struct for each whole text: its words, how many of them lie inside an occurrence of a
    benchmark window, the sorted ids of the items found, the character ranges to keep and the runs of
    hit words (both null where nothing was found). Words are letters and digits with A-Z lower-cased; null and empty
    texts have none."""
    lengths = (windows.words > 0).sum(1)

    @F.pandas_udf(RESULT)
    def search(column: pd.Series) -> pd.DataFrame:
        out = []
        batch = pa.RecordBatch.from_arrays([pa.array(column, pa.large_string())], names=["text"])
        for piece in slices([batch]):
            texts = text_column(piece)
            words = letter_words(texts)
            which, at = occurrences(words, windows)
            change = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(change, at, 1)
            np.add.at(change, at + lengths[which], -1)
            hit = np.cumsum(change[:-1]) > 0
            doc = np.searchsorted(words.starts, at, "right") - 1
            found: dict[int, set[str]] = {}
            for d, w in np.unique(np.stack((doc, which), 1), axis=0).tolist():
                found.setdefault(d, set()).update(
                    windows.names[windows.items[windows.first[w]:windows.first[w + 1]]])
            for d, (a, b) in enumerate(zip(words.starts, words.starts[1:])):
                if d in found:
                    own = hit[a:b]
                    out.append((b - a, int(own.sum()), sorted(found[d]),
                                kept_parts(texts[d].as_py(), own), word_spans(own)))
                else:
                    out.append((b - a, 0, [], None, None))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "items", "kept", "spans"])

    return search(F.col(text) if isinstance(text, str) else text)


def without_hits(text: str | Column, hits: Column) -> Column:
    """The text without its benchmark passages, given :func:`benchmark_hits` of it."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(hits["kept"].isNull(), text).otherwise(F.array_join(F.transform(
        hits["kept"], lambda part: F.substring(text, part["start"], part["length"])), ""))


def with_benchmark_hits(docs: DataFrame, items: DataFrame, name: str = "hits", size: int = 10,
                        text_column_name: str = "text", max_windows: int = MAX_WINDOWS) -> DataFrame:
    """``docs`` with :func:`benchmark_hits` of all ``items``, however many there are.

    Up to ``max_windows`` words of items are searched for at once. A larger collection is dealt into parts by a
    hash of the text; each part is one pass over the documents, written to the shared folder, and the
    spans that they find are merged. The result is the same.
    """
    n_words = items.agg(F.sum(_item_words())).first()[0] or 0
    parts = -(-n_words // max_windows)
    if parts <= 1:
        return docs.withColumn(name, benchmark_hits(text_column_name, benchmark_windows(items, size)))
    # Twice as many parts leave room for uneven ones.
    parts *= 2
    found = [f"_hits_{i}" for i in range(parts)]
    rows = docs
    for i, column in enumerate(found):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == i)
        rows = stage_table(rows.withColumn(column, benchmark_hits(
            text_column_name, benchmark_windows(part, size)).dropFields("kept")), "benchmark-part")

    @F.pandas_udf(RESULT)
    def merge(texts: pd.Series, n_words: pd.Series, names: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for text, n, held, runs in zip(texts, n_words, names, spans):
            hit = np.zeros(n, bool)
            for run in runs:
                hit[run["start"]:run["start"] + run["length"]] = True
            out.append((n, int(hit.sum()), sorted(held), kept_parts(text, hit), word_spans(hit))
                       if len(runs) else (n, 0, [], None, None))
        return pd.DataFrame(out, columns=["n_words", "n_hit", "items", "kept", "spans"])

    spans = F.flatten(F.array(*[F.coalesce(F.col(c)["spans"], F.array()) for c in found]))
    names = F.array_distinct(F.flatten(F.array(*[F.col(c)["items"] for c in found])))
    return rows.withColumn(name, merge(text_column_name, F.col(found[0])["n_words"], names, spans)).drop(*found)
