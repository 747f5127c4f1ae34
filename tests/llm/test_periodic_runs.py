"""Runs against trying every period at every word."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from starloom.llm.periodic_runs import collapse_runs, find_runs
from starloom.llm.text_arrays import split_words

from .texts import ODD_TEXTS


def every_run(words: list) -> list[tuple]:
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(12, 2 * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((at, length, period) for (at, length), period in found.items())


def made_up(rnd: random.Random) -> list[str]:
    """Few letters, a periodic tail, the Fibonacci word, or short blocks repeated in a row."""
    n, letters = rnd.choice([0, 1, 13, 40, 150, 400]), rnd.choice([1, 2, 3, 30])
    words = [rnd.randrange(letters) for _ in range(n)]
    kind = rnd.randrange(4)
    if kind == 1 and n:
        at, period = rnd.randrange(n), rnd.randint(1, 1 + n // 3)
        words = [words[min(n - 1, i if i < at else at + (i - at) % period)] for i in range(n)]
    elif kind == 2:
        shorter, words = [0], [0, 1]
        while len(words) < n:
            shorter, words = words, words + shorter
    elif kind == 3:
        words = []
        while len(words) < n:
            block = [rnd.randrange(2) for _ in range(rnd.randint(1, 3))] * rnd.randint(1, 12)
            words += block + block[:rnd.randrange(len(block))]
            words += words[-rnd.randint(1, 40):]
    return [str(w) for w in words]


@pytest.mark.parametrize("seed", range(8))
def test_finds_every_run(seed):
    rnd = random.Random(seed)
    for _ in range(25):
        texts = [made_up(rnd) for _ in range(rnd.randint(0, 5))]
        words = split_words(pa.array([" ".join(t) for t in texts], pa.large_string()))
        expected = [(start + at, length, period) for start, text in zip(words.starts.tolist(), texts)
                    for at, length, period in every_run(text)]
        assert [tuple(r) for r in find_runs(words).tolist()] == expected


def test_collapses_repetitions(spark):
    texts = [*ODD_TEXTS, "x " + "a b c " * 5 + "a y", "so " * 11, "so " * 12, " ".join(made_up(random.Random(9)))]
    df = spark.createDataFrame([(i % 7, i, t) for i, t in enumerate(texts)], "runs int, id long, text string")
    got = {r.id: r for r in collapse_runs(df, "id").collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = every_run(words) if len(words) < 1000 else [(0, len(words), 1)]
        gone = {w for at, length, period in runs for w in range(at + period, at + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].collapsed == " ".join(w for j, w in enumerate(words) if j not in gone)
    assert got[len(ODD_TEXTS)].collapsed == "x a b c y"
    assert collapse_runs(df.limit(0), "id").count() == 0
    with pytest.raises(ValueError, match="12 words"):
        find_runs(split_words(pa.array([], pa.large_string())), 5)
