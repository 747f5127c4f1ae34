"""Token counts and token files against the tokenizers library itself."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.llm.token_counts import count_tokens
from starloom.llm.token_files import read_token_files, token_checksums, write_token_files

from .texts import ODD_TEXTS

END = 1


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def expected(tokenizer):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer)
    return {i: library.encode(t or "", add_special_tokens=False).ids
            for i, t in enumerate(ODD_TEXTS)}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, 0, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, n_tokens int, run string").repartition(3)


def test_counts_equal_the_library(docs, tokenizer, expected):
    got = {r.doc_id: r for r in count_tokens(docs, tokenizer, limit=100).collect()}
    assert {i: r.n_tokens for i, r in got.items()} == {i: len(x) for i, x in expected.items()}
    assert all(r.n_bytes == len((ODD_TEXTS[i] or "").encode()) for i, r in got.items())
    assert all(r.over_limit == (r.n_tokens > 100) for r in got.values())


def test_empty_table(docs, tokenizer, spark, scratch):
    none = docs.where("false")
    assert count_tokens(none, tokenizer).collect() == []
    write_token_files(none, f"{scratch}/none", tokenizer, END)
    assert token_checksums(read_token_files(spark, f"{scratch}/none")).collect() == []


def test_token_files_round_trip(docs, tokenizer, expected, spark, scratch):
    path = f"{scratch}/tokens"
    write_token_files(docs, path, tokenizer, END)
    rows = {r.id: r for r in read_token_files(spark, path).collect()}
    start = 0
    for i in sorted(expected):
        assert rows[i].tokens == [*expected[i], END]
        assert (rows[i].start, rows[i].n_tokens) == (start, len(expected[i]) + 1)
        start += rows[i].n_tokens
    for r in token_checksums(read_token_files(spark, path)).collect():
        assert r.ids_crc32 == zlib.crc32(np.array([*expected[r.id], END], "<u4").tobytes())


def test_token_files_encodings_and_selective_reads(docs, tokenizer, spark, scratch):
    path = f"{scratch}/tokens"
    write_token_files(docs, path, tokenizer, END)
    file = next(f"{path}/{n}" for n in os.listdir(path) if n.startswith("part")
                and pq.ParquetFile(f"{path}/{n}").metadata.num_rows)
    group = pq.ParquetFile(file).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["n_tokens"].encodings
    assert any("DICTIONARY" in e for e in columns["tokens.list.element"].encodings)
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    one = read_token_files(spark, path).where(F.col("id") == 5).select("id", "n_tokens")
    plan = one._jdf.queryExecution().toString()
    assert "EqualTo(id,5)" in plan and "tokens:array" not in plan.split("== Physical Plan ==")[1]
