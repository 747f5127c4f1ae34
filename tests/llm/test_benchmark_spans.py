"""Benchmark passages against a search of every window in every text."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm.benchmark_spans import (MAX_WINDOWS, benchmark_hits, benchmark_windows, with_benchmark_hits,
                                          without_hits)

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items, size):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        held = words(item)
        for i in range(max(1, len(held) - size + 1) if held else 0):
            window = held[i:i + size]
            for j in range(len(own) - len(window) + 1):
                if own[j:j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(name))
    return hit, sorted(found)


def test_hits_equal_a_plain_search(spark):
    rnd = random.Random(8)
    pick = lambda letters, n: " ".join(rnd.choice(letters) for _ in range(n))
    items = [(i, pick("abcd", n)) for i, n in enumerate((9, 7, 4, 3, 2, 12, 4))]
    items += [(10, None), (11, ""), (12, "É, ß-x!"), (2, "a b c d a")]
    texts = [pick("abcdABCDxy", rnd.randint(0, 60)) for _ in range(150)]
    texts += [None, "", "...", "pre É... ß (X) post", items[5][1], (items[5][1] + ", ") * 50]
    windows = benchmark_windows(spark.createDataFrame(items, "item_id long, text string"), 4)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)],
                               "doc_id long, text string, n_hit int").repartition(2)
    hits = benchmark_hits("text", windows)
    rows = df.select("doc_id", hits.alias("h"), without_hits("text", hits).alias("clean")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        hit, found = plain_hits(text, items, 4)
        assert (r.h.n_words, r.h.n_hit, r.h["items"]) == (len(words(text)), len(hit), found)
        if hit:
            left = [w for i, w in enumerate(words(text)) if i not in hit]
            assert words(r.clean) == left
        else:
            assert r.clean == text


def test_no_items_and_no_documents(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    windows = benchmark_windows(empty)
    df = spark.createDataFrame([("a b c",), (None,)], "text string")
    assert [r.n for r in df.select(benchmark_hits("text", windows)["n_hit"].alias("n")).collect()] \
        == [0, 0]
    assert df.where(F.lit(False)).select(benchmark_hits("text", windows)).collect() == []


def test_items_with_words_that_no_document_has(spark):
    items = spark.createDataFrame([(1, "a b c"), (2, "x y z"), (3, "c q")], "item_id long, text string")
    df = spark.createDataFrame([("c a b c x",)], "text string")
    hit = df.select(benchmark_hits("text", benchmark_windows(items, 3)).alias("h")).first().h
    assert (hit.n_hit, hit["items"]) == (3, ["1"])


def test_a_search_in_parts_finds_the_same(spark):
    rnd = random.Random(11)
    pick = lambda n: " ".join(rnd.choice("abcdefgh") for _ in range(n))
    items = [(i, pick(rnd.randint(0, 12))) for i in range(12)] + [(20, None), (21, "same a b c"), (22, "same a b c")]
    texts = [pick(rnd.randint(0, 80)) for _ in range(60)] + [None, "x same a b c d", "..."]
    held = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(texts)], "doc_id long, text string, hits string")
    whole = with_benchmark_hits(docs, held, size=3)
    parts = with_benchmark_hits(docs, held, size=3, max_windows=40)
    assert parts.columns == ["doc_id", "text", "hits"]
    assert parts.orderBy("doc_id").collect() == whole.orderBy("doc_id").collect()
    with pytest.raises(ValueError, match="words"):
        benchmark_windows(spark.range(2).selectExpr("id AS item_id", f"repeat('w ', {MAX_WINDOWS}) AS text"))
