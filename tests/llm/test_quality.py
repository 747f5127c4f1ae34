"""Quality counts against brute force, and the compression bands."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from starloom.llm.quality import quality

from .texts import ODD_TEXTS


def repeated(words):
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    hit = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            hit |= {i, i + 1, i + 2}
    return len(hit)


def judged(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.q for r in df.select("doc_id", quality("text").alias("q")).orderBy("doc_id").collect()]


def test_counts(spark):
    rnd = random.Random(5)
    texts = [t for t in ODD_TEXTS if len(t or "") < 5000]
    texts += [" ".join(rnd.choice("abcde#") for _ in range(60)) for _ in range(10)]
    for text, q in zip(texts, judged(spark, texts)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (q.n_words, q.word_chars) == (len(words), sum(map(len, words)))
        assert q.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert q.n_dup_lines == sum(x in lines[:i] for i, x in enumerate(lines))
        assert q.n_repeat_words == repeated(words)
        assert q.base_failed == (len(words) < 50 or 100 * q.n_repeat_words > 50 * len(words))
        assert not (q.base_failed and q.kept)


def test_bands(spark):
    rnd = random.Random(1)
    syllables = [a + b for a in "bcdfghklmnprst" for b in "aeiou"]
    prose = " ".join("".join(rnd.choice(syllables) for _ in range(rnd.randint(1, 4)))
                     for _ in range(3000))
    # Made-up noise, and lines that differ in a number only.
    noise = " ".join("".join(chr(rnd.randint(0x21, 0x7E)) for _ in range(9))
                     for _ in range(3000))
    counted = "\n".join(f"item {i} in the list of things to do today" for i in range(900))
    got = judged(spark, [prose, prose[:600], prose[:2000], noise, counted])
    assert [q.kept for q in got] == [True, True, True, False, False]
    assert not got[3].base_failed
    assert spark.range(3).select(quality(F.lit(None).cast("string")).alias("q")).where(
        "q.kept").count() == 0


def test_strewn_signs_and_menus_are_not_prose(spark):
    rnd = random.Random(3)
    syllables = [a + b for a in "bcdfghklmnprst" for b in "aeiou"]
    weights = [1 / (i + 8) for i in range(len(syllables))]
    words = ["".join(rnd.choices(syllables, weights, k=rnd.randint(1, 4))) for _ in range(3000)]
    # Made-up junk: the same words with signs behind each, and as entries of a menu.
    texts = [form(words[:n]) for n in (400, 1500, 3000) for form in (
        " ".join, lambda w: " ".join(x + rnd.choice(["$$$", "%%%", "###", "&&&"]) for x in w),
        " | ".join)]
    # Two bytes a letter: the limits of Latin script would take it for repetitive.
    cyrillic = " ".join(words).translate({ord("a") + i: 0x430 + i for i in range(26)})
    got = judged(spark, [*texts, cyrillic])
    assert not any(q.base_failed for q in got)
    assert [q.kept for q in got] == [True, False, False] * 3 + [True], [q.ratio for q in got]


def test_the_last_chunk_ends_with_the_text(spark):
    rnd = random.Random(4)
    syllables = [a + b for a in "bcdfghklmnprst" for b in "aeiou"]
    prose = " ".join("".join(rnd.choice(syllables) for _ in range(3)) for _ in range(900))
    # Made-up noise whose ratio evens out with the prose's in the whole text.
    noise = " ".join("".join(chr(rnd.randint(0x21, 0x7E)) for _ in range(9)) for _ in range(400))
    halves = [prose[:4096] + noise[:3900], noise[:3900] + prose[:4096], prose[:4096], prose[:5000]]
    assert [q.kept for q in judged(spark, halves)] == [False, False, True, True]
