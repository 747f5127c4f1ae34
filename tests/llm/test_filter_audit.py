"""The filter audit against running every order of the filters, document by document."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from starloom.llm.filter_audit import audit_filters, text_failures

from .texts import ODD_TEXTS


def one_by_one(docs: list[dict], filters: str) -> dict[tuple, tuple]:
    """Each document walks through the filters of each order."""
    out, removals = {}, Counter()
    orders = ["".join(o) for o in permutations(filters)]
    for part in {d["part"] for d in docs}:
        mine = [d for d in docs if d["part"] == part]
        for order in orders:
            left = mine
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[f]]
                left = [d for d in left if not d[f]]
                failing = [d for d in mine if d[f]]
                removals[part, f] += len(gone)
                out[part, order, step] = (
                    len(left), len(gone), len(failing) - len(gone),
                    sum(not any(d[g] for g in filters if g != f) for d in failing),
                    sum(bool(d["good"]) for d in gone))
    return {k: (*v, removals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_matches_a_walk(spark):
    rnd = random.Random(1)
    docs = [{"part": rnd.choice(["x", "y", None]), **{f: rnd.random() < 0.4 for f in "ABCD"},
             "good": rnd.choice([True, False, None])} for _ in range(300)]
    docs.append({"part": "all pass", **dict.fromkeys("ABCD", False), "good": True})
    schema = "part string, A boolean, B boolean, C boolean, D boolean, good boolean"
    df = spark.createDataFrame([tuple(d.values()) for d in docs], schema).repartition(7)
    got = audit_filters(df, "ABCD", lost=["good"]).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in got} == one_by_one(docs, "ABCD")
    assert len(got) == 4 * 24 * 4


def test_no_documents_and_too_many_filters(spark):
    empty = spark.createDataFrame([], "part string, a boolean, b boolean")
    assert audit_filters(empty, ["a", "b"]).count() == 0
    with pytest.raises(ValueError, match="filters"):
        audit_filters(empty, "abcdefghi")


def test_text_rules(spark):
    # Made-up texts around each limit, repeated ones and nulls among them.
    words = [f"w{i}" for i in range(100)]
    texts = [*ODD_TEXTS, " ".join(words), " ".join(words[:99]), " ".join(words[:80] + ["w1"] * 20),
             " ".join(words[:79] + ["w1"] * 21), "ABc de fghijklmnopqrs", "Ab cdefghi", "AbBcdefghij", "ÀÉab",
             "pay | now", " ".join(words), None, "", "W1 w1"]
    df = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)],
                               "doc_id long, text string, digest string").repartition(5)
    got = text_failures(df.withColumnRenamed("digest", "part"))
    assert got.columns == ["doc_id", "part", *"ABCDE"]
    for r in got.collect():
        text = texts[r.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert (r.A, r.B, r.C, r.D, r.E) == (
            len(found) < 100, 100 * len(set(found)) < 80 * len(found),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text), bool(re.search(r"[#$%&*|]", text)),
            text in [t or "" for t in texts[:r.doc_id]]), text[:50]
    assert text_failures(df.limit(0)).count() == 0
