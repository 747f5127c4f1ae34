"""SentencePiece ids against the library, and the way back to the text."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest

from starloom.llm.sentencepiece_words import PieceModel, encode_pieces

from .texts import ODD_TEXTS


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_library(path):
    model, rnd = PieceModel(path), random.Random(2)
    texts = [t or "" for t in ODD_TEXTS] + ["a  b", " a b ", "   ", " x▁y", "\x00a", "①", "<0x0A>"]
    texts += ["".join(rnd.choice("abcest hin ero  ▁é①\nA") for _ in range(rnd.randint(0, 60)))
              for _ in range(2000)]
    pieces = sorted(model.pieces)
    texts += [" ".join(rnd.choice(pieces) + rnd.choice(pieces) for _ in range(20))
              for _ in range(400)]
    ids, starts = model.encode(pa.array(texts, pa.large_string()))
    for text, a, b, wanted in zip(texts, starts, starts[1:], model.library.encode(texts)):
        assert ids[a:b].tolist() == wanted, text


def test_round_trip(spark, path):
    df = spark.createDataFrame([(t, 1) for t in [*ODD_TEXTS, "x▁y"]], "text string, ids int")
    rows = df.select("text", encode_pieces("text", path).alias("p")).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for r in rows:
        assert r.p.restored == ("▁" not in (r.text or ""))
        assert bool(r.p.ids) == bool(r.text)
    assert df.where("false").select(encode_pieces("text", path)).collect() == []
