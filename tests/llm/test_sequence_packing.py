"""Packing against best-fit decreasing done piece by piece, and pieces against the tokenizer."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from starloom.llm.sequence_packing import cut_documents, pack_counts, pack_sequences

from .texts import ODD_TEXTS

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up texts with white space of all kinds beside letters of all widths.
SPACED = ["a  b  c　 d", "é  è\n\n ü\t.", "日本 語 \n x", "x \x1c y\x85 z", " <|endoftext|> <|endoftext|", "\r\n\r\n a  ",
          "it's we'll 12 345", "́ a ё я", "<|endo ftext|>", "a <|endoftext|>b <|endoftext|>b"]


def best_fit(lengths: list[int], capacity: int) -> int:
    """Number of sequences when each piece looks at every open one."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in room if r >= length]
        if fitting:
            room[room.index(min(fitting))] -= length
        else:
            room.append(capacity - length)
    return len(room)


@pytest.mark.parametrize("seed", range(6))
def test_packs_as_tightly_as_one_by_one(seed):
    rnd = random.Random(seed)
    capacity = rnd.choice([1, 7, 32, 100])
    lengths = [rnd.randint(1, rnd.choice([capacity, max(1, capacity // 4)])) for _ in range(400)]
    placed = pack_counts(dict(Counter(lengths)), capacity)
    fill: dict[int, list] = {}
    counts = Counter(lengths)
    for length in counts:
        rows = placed[placed["length"] == length].sort_values("rank")
        ends = [*rows["rank"][1:], counts[length]]
        for row, end in zip(rows.itertuples(), ends):
            for i in range(end - row.rank):
                fill.setdefault(row.sequence + i // row.each, []).append(
                    (row.offset + i % row.each * length, length))
    for held in fill.values():
        held.sort()
        assert [at for at, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]]
        assert sum(n for _, n in held) <= capacity
    assert len(fill) == best_fit(lengths, capacity)


def test_documents_keep_their_tokens(spark):
    rnd = random.Random(3)
    texts = [*ODD_TEXTS, *SPACED, " ".join(rnd.choice(["tea", "über", "x1", "..."]) for _ in range(300))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    packed = pack_sequences(cut_documents(df, PATH, 0, capacity=64), capacity=64)
    rows = packed.collect()
    library = Tokenizer.from_file(PATH)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in mine] == list(range(-(-len(ids) // 64)))
        assert [r.length for r in mine[1:]] == [64] * (len(mine) - 1)
        assert [r.start for r in mine] == [0, *np.cumsum([r.length for r in mine])[:-1]]
        assert sum(r.length for r in mine) == len(ids)
        for r in mine:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()), text
    full: dict[int, list] = {}
    for r in rows:
        full.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for held in full.values():
        held.sort()
        assert [at for at, _ in held] == [0, *np.cumsum([n for _, n in held])[:-1]]
    assert len(full) == best_fit([r.length for r in rows], 64)


def test_odd_pieces(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(cut_documents(empty, PATH, 0)).count() == 0
    clashing = spark.createDataFrame([("a", 3, 9), ("a", 3, 9)], "name string, length int, offset int")
    assert sorted(tuple(r) for r in pack_sequences(clashing, 5).collect()) == [("a", 3, 0, 0), ("a", 3, 1, 0)]
    for length in (0, 6):
        with pytest.raises(Exception, match="1 to 5 tokens"):
            pack_sequences(spark.createDataFrame([(length,)], "length int"), 5)
