"""Groups of similar documents against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from starloom.llm.components import connected
from starloom.llm.shingle_join import (
    OTHER_ORDERS, common_last, links, shingle_sets, similar_groups, wide_prefix_length,
)
from starloom.llm.text_arrays import slices, split_words, text_column

from .texts import ODD_TEXTS


def plain_sets(texts):
    out = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        out.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    return out


def plain_groups(sets):
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                least, other = sorted((group[a], group[b]))
                group = [least if g == other else g for g in group]
    return group


def edited(rnd, words, share):
    return " ".join(w if rnd.random() > share else rnd.choice("xyz") + w for w in words)


def corpus():
    rnd = random.Random(4)
    texts = list(ODD_TEXTS)
    for size in (3, 8, 40, 120):
        base = [f"w{rnd.randint(0, 500)}" for _ in range(size)]
        texts += [edited(rnd, base, s) for s in (0, 0, .01, .01, .02, .02, .03, .04, .05, .1) * 3]
    passage = " ".join(f"p{i}" for i in range(12))
    texts += [passage + " " + " ".join(f"q{rnd.randint(0, 9999)}" for _ in range(rnd.randint(0, 30)))
              for _ in range(40)]
    return texts


def test_groups_equal_all_pairs(spark):
    texts = corpus()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)],
                               "doc_id long, text string, component_id string").repartition(3)
    got = {r.doc_id: r for r in similar_groups(df).collect()}
    sets = plain_sets(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [got[i].component_id for i in range(len(texts))] == plain_groups(sets)


def test_links_in_one_place():
    sets = [s for s in shingle_sets(pa.array([t or "" for t in corpus()], pa.large_string()))
            if len(s)]
    found = links(sets, (common_last(sets[-1]), *OTHER_ORDERS))
    group = list(range(len(sets)))
    for a, b in found:
        assert 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))
        least, other = sorted((group[a], group[b]))
        assert least != other
        group = [least if g == other else g for g in group]
    assert group == plain_groups([set(s.tolist()) for s in sets])


def test_components_of_chains_and_loops(spark):
    pairs = [(i, i + 1) for i in range(0, 30)] + [(50, 40), (60, 50), (40, 60), (70, 70)]
    got = {r.node: r.component for r in
           connected(spark.createDataFrame(pairs, "a long, b long").coalesce(1)).collect()}
    assert got == {i: 0 for i in range(1, 31)} | {50: 40, 60: 40}


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_small_slices_split_like_one():
    texts = ["Ab c", None, "", "D e f", "é g", " h", "i" * 50]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    parts = list(slices([batch], max_bytes=4))
    assert len(parts) > 3
    words = []
    for part in parts:
        w = split_words(text_column(part))
        v = w.vocabulary.to_pylist()
        words += [[v[c] for c in w.codes[a:b]] for a, b in zip(w.starts, w.starts[1:])]
    assert words == [(t or "").split() for t in texts]


def test_similar_sets_share_enough_of_their_wide_prefixes():
    for n in range(1, 400):
        for m in range(-(-4 * n // 5), 5 * n // 4 + 1):
            both = -(-80 * (n + m) // 180)
            if both <= min(n, m):
                least = min(wide_prefix_length(n) - n, wide_prefix_length(m) - m) + both
                assert least >= max(1, n // 4 - n // 5)
