"""Training sequences of a fixed number of tokens, filled with whole documents.

Best-fit decreasing: pieces are placed longest first, each into the fullest sequence that still has
room for it. Pieces of one length are interchangeable, so the packing follows from how many there
are of each length: a table no longer than a sequence, whatever the corpus. The driver packs these
counts; every piece then finds its place from its length and its number among its equals.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_table
from .byte_bpe import byte_bpe
from .text_arrays import slices, text_column

SEQUENCE_TOKENS = 2048
SLICE_BYTES = 8 << 20


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = SEQUENCE_TOKENS,
                  id_column: str = "doc_id", text_column_name: str = "text") -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and cut it into pieces of at most
    ``capacity`` tokens: ``id_column``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers).

    Only documents of more than ``capacity`` tokens are cut; all of their pieces but the first are
    full. Null and empty texts hold the end id alone. Rows with equal ids are separate documents.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(tokenizer)
        for batch in slices(batches, text_column_name, SLICE_BYTES):
            ids, starts = bpe.encode(text_column(batch, text_column_name))
            ids = np.insert(ids, starts[1:], end_id).astype("<u4")
            starts = starts + np.arange(len(starts))
            tokens = np.diff(starts)
            pieces = -(-tokens // capacity)
            doc = np.repeat(np.arange(len(tokens)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            first = tokens - (pieces - 1) * capacity
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[doc], capacity)
            data, at = memoryview(ids).cast("B"), 4 * (starts[doc] + start)
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at.tolist(), (at + 4 * length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column).take(pa.array(doc)), pa.array(piece, pa.int32()),
                 pa.array(start), pa.array(length), pa.array(crc, pa.int64())],
                names=[id_column, "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column_name).mapInArrow(
        cut, f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long")


class OpenSequences:
    """Open sequences by the room left in them, with a segment tree that tells which amounts of
    room occur. Sequences are kept as ranges of numbers."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.tree[node] += change
            node //= 2

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.ranges[room].append((first, count))
            self._count(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        self._count(room, -1)
        return self.ranges[room].pop()

    def tightest(self, size: int) -> int | None:
        """The least room, of ``size`` at least, that an open sequence has."""
        node = self.leaves + size
        if not self.tree[node]:
            while node % 2 or not self.tree[node + 1]:
                node //= 2
                if node <= 1:
                    return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        return node - self.leaves


def pack_counts(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Best-fit decreasing over ``counts`` pieces per length (1 to ``capacity``).

    Each row places pieces of one ``length``: from number ``rank`` on, ``each`` of them go into every
    sequence from ``sequence`` on, starting at ``offset``. Placing equal pieces one by one would fill
    the same sequences in the same way.
    """
    opened, free, rows = 0, OpenSequences(capacity), []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = free.tightest(length)
            if room is None:
                room = capacity
                first, count = opened, -(-left // (capacity // length))
                opened += count
            else:
                first, count = free.take(room)
            each = room // length
            used = min(count, -(-left // each))
            placed = min(left, used * each)
            rows.append((length, rank, each, first, capacity - room))
            free.add(room, first + used, count - used)
            free.add(room - each * length, first, placed // each)
            free.add(room - placed % each * length, first + placed // each, used - placed // each)
            rank, left = rank + placed, left - placed
    return pd.DataFrame(rows, columns=["length", "rank", "each", "sequence", "offset"], dtype="int64")


def pack_sequences(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each lies among sequences of at most
    ``capacity`` tokens, without gaps.

    ``length`` holds a piece's tokens, from 1 to ``capacity``; anything else stops the job. No
    piece is cut or left out; an empty table gives no sequences. Rows are written once to the shared
    folder, numbered there by length and task, so a lost executor changes no place. Columns named
    ``sequence_id``, ``offset`` or ``_pack_*`` are replaced.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset") and c[:6] != "_pack_"]

    def number(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            if len(length) and not (length.min() >= 1 and length.max() <= capacity):
                raise ValueError(f"pieces must hold 1 to {capacity} tokens")
            length = length.astype(np.int64)
            order = np.argsort(length, kind="stable")
            held = np.bincount(length, minlength=capacity + 1)
            rank = np.empty(len(length), np.int64)
            rank[order] = np.arange(len(length)) - (np.cumsum(held) - held)[length[order]]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), run, np.int32)),
                 pa.array(rank + seen[length])], names=[*kept, "_pack_run", "_pack_rank"])
            seen += held

    rows = pieces.select(*kept)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    staged = stage_table(rows.mapInArrow(number, f"{schema}, _pack_run int, _pack_rank long"),
                         "pieces")
    per_run = staged.groupBy("length", "_pack_run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_pack_run").rowsBetween(
        Window.unboundedPreceding, -1)
    bases = per_run.select("length", "_pack_run",
                           F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_pack_base"))
    table = pack_counts(dict(staged.groupBy("length").count().collect()), capacity)

    # One sorted key of length and rank finds the row that places a piece.
    per_length = 1 << 48
    keys = (table["length"] * per_length + table["rank"]).to_numpy()
    order = np.argsort(keys)
    keys, places = keys[order], table.to_numpy()[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        found = places[np.searchsorted(keys, length * per_length + rank, "right") - 1]
        nth = rank.to_numpy() - found[:, 1]
        return pd.DataFrame({"sequence_id": found[:, 3] + nth // found[:, 2],
                             "offset": found[:, 4] + nth % found[:, 2] * found[:, 0]})

    placed = place(F.col("length").cast("long"), F.col("_pack_rank") + F.col("_pack_base"))
    return (staged.join(bases, ["length", "_pack_run"]).select(*kept, placed.alias("_pack_place"))
            .select(*kept, "_pack_place.sequence_id", "_pack_place.offset"))
