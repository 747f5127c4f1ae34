"""All stages of the corpus pipeline on a small folder. The texts and insults are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RND = random.Random(8)
SYLLABLES = [a + b for a in "bcdfghklmnprst" for b in "aeiou"]
WEIGHTS = [1 / (i + 8) for i in range(len(SYLLABLES))]


def prose(n: int) -> str:
    return " ".join("".join(RND.choices(SYLLABLES, WEIGHTS, k=RND.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    clean = [prose(200) for _ in range(30)]
    rude = [f"{prose(100)} blorgh snarfle {prose(80)}" for _ in range(30)]
    passage = prose(20)
    texts = [*clean, *rude, clean[0] + " end", f"{clean[1]} {passage} {clean[2]}", "too short", "so " * 90, None, ""]
    docs = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"
                          ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(
        f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("labelled", [True, False])
def test_every_stage_acts(spark, folder, labelled):
    labels = [(i, 1, int(i >= 30)) for i in range(60) if i % 5] if labelled else []
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.mode("overwrite").parquet(
        f"{folder}/labels.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    # The copy of the first text and the junk go; without labels nothing counts as toxic.
    assert set(got) == {*range(30), 61} | (set() if labelled else set(range(30, 60)))
    assert all(r.ids and r.n_pieces == len(r.ids) for r in got.values())
    joined = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id IN (1, 2)").collect()
    words = [w for r in joined for w in r.text.split()]
    assert got[61].n_pieces < 1.1 * (got[1].n_pieces + got[2].n_pieces) and len(words) == 400
