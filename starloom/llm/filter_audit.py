"""How filters that run one after another interact: what each removes, and what it adds.

Which filters a document fails fixes its fate under any order of them, so the documents of a part are
counted once, in a table with one axis of length two (passed, failed) per filter. Every question about
an order is then a contraction of that table: along each axis it selects the passed, the failed or all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table
from .text_arrays import slices, split_words, sums, text_column, utf8

PASSED, FAILED, ALL = (1, 0), (0, 1), (1, 1)
#: Above this many filters, the orders alone (40,320 for eight) outgrow any use.
MOST_FILTERS = 8
SYMBOLS = b"#$%&*|"


def audit_orders(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Contract ``counts`` (axes: measure, then passed and failed per filter) for each step of each
    order of the filters; the first measure counts the documents.

    Arrays of (order, step, measure): ``kept`` after the step, ``removed`` in it, ``redundant`` (failing
    its filter but removed before) and ``unique`` (failing no other filter).
    """
    n = counts.ndim - 1
    orders = np.array(list(permutations(range(n))))
    place = np.argsort(orders, axis=1)[:, None, :]
    step = np.arange(n)[None, :, None]
    # One selection per order, step and filter.
    earlier, own = (place < step)[..., None], (place == step)[..., None]

    def select(before, mine, after) -> np.ndarray:
        picks = np.where(earlier, before, np.where(own, mine, after)).astype(np.int64)
        axes = [x for f in range(n) for x in (picks[:, :, f], [n + 1, n + 2, f])]
        return np.einsum(counts, [n, *range(n)], *axes, [n + 1, n + 2, n], optimize="greedy")

    removed = select(PASSED, FAILED, ALL)
    return {"kept": select(PASSED, PASSED, ALL), "removed": removed,
            "redundant": select(ALL, FAILED, ALL) - removed, "unique": select(PASSED, FAILED, PASSED)}


def audit_filters(rows: DataFrame, filters: Sequence[str], part: str = "part",
                  lost: Sequence[str] = ()) -> DataFrame:
    """What each filter does at each place of every order, for each part of ``rows``.

    ``rows`` has one row per document: the column ``part``, a boolean column per filter that tells
    whether the document fails it, and boolean columns ``lost`` whose removal is counted too. Null
    counts as false; null parts form one part. Result per ``part``, ``filter_order`` (the names in the
    order of use, put together) and ``step`` (from 1): ``kept``, ``removed``, ``redundant``,
    ``unique_fails``, ``<lost>_lost`` and ``shapley``, the documents that the step's filter removes,
    summed over all orders. Zeros are included; an empty table has no parts.

    Only counts leave the first aggregation: 2 to the number of filters a part, however many documents
    it has.
    """
    filters, lost = list(filters), list(lost)
    if not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"name 1 to {MOST_FILTERS} filters, not {len(filters)}")
    flag = {c: F.coalesce(F.col(c), F.lit(False)) for c in (*filters, *lost)}
    cell = sum(flag[c].cast("int") * (1 << i) for i, c in enumerate(reversed(filters)))
    cells = rows.groupBy(F.col(part).alias("part"), cell.alias("cell")).agg(
        F.count("*").alias("n0"),
        *[F.count_if(flag[c]).alias(f"n{i}") for i, c in enumerate(lost, 1)])
    names = ["".join(filters[f] for f in order) for order in permutations(range(len(filters)))]
    numbers = ["kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in lost], "shapley"]

    def audit(found: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 + len(lost), 1 << len(filters)), np.int64)
        counts[:, found["cell"]] = found[[f"n{i}" for i in range(1 + len(lost))]].to_numpy().T
        done = audit_orders(counts.reshape(-1, *[2] * len(filters)))
        removed = done["removed"]
        used = np.array(list(permutations(range(len(filters)))))
        total = np.bincount(used.ravel(), removed[..., 0].ravel()).astype(np.int64)
        columns = [done["kept"][..., 0], removed[..., 0], done["redundant"][..., 0],
                   done["unique"][..., 0], *np.moveaxis(removed[..., 1:], 2, 0), total[used]]
        out = pd.DataFrame({name: c.ravel() for name, c in zip(numbers, columns)})
        out.insert(0, "step", np.tile(np.arange(1, len(filters) + 1), len(names)))
        out.insert(0, "filter_order", np.repeat(names, len(filters)))
        out.insert(0, "part", found["part"].iloc[0])
        return out

    kind = rows.schema[part].dataType.simpleString()
    return cells.groupBy("part").applyInPandas(audit, f"part {kind}, filter_order string, step int, " + (
        ", ".join(f"`{c}` long" for c in numbers)))


def text_failures(docs: DataFrame, id_column: str = "doc_id", text_column_name: str = "text",
                  min_words: int = 100, min_distinct: int = 80, max_capitals: int = 10) -> DataFrame:
    """``docs`` without the text, and which of five filters each whole text fails:

    ``A`` fewer than ``min_words`` words; ``B`` less than ``min_distinct`` percent of the words
    distinct; ``C`` more than ``max_capitals`` percent of the characters in A-Z; ``D`` one of the
    characters ``#$%&*|``; ``E`` the same text as a row with a smaller id.

    Words are the longest pieces without ASCII white space, told apart by case. Null is the empty text,
    which fails ``A`` only (and ``E``, if it repeats). Rows with equal ids aren't copies of each other.
    Texts are read once; their digests, with the other columns, go to the shared folder. Columns
    named ``A`` to ``E`` or ``digest`` are replaced.
    """
    kept = [c for c in docs.columns if c not in (text_column_name, "digest", *"ABCDE")]
    signs = np.isin(np.arange(256), list(SYMBOLS))

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column_name):
            texts = text_column(batch, text_column_name)
            words = split_words(texts)
            n, size = np.diff(words.starts), max(1, len(words.vocabulary))
            pairs = np.unique(np.repeat(np.arange(len(n)), n) * size + words.codes)
            distinct = np.bincount(pairs // size, minlength=len(n))
            data, starts = utf8(texts)
            capitals = sums((data >= 65) & (data <= 90), starts)
            characters = sums(data & 0xC0 != 0x80, starts)
            view, at = memoryview(data), starts.tolist()
            digests = [hashlib.sha256(view[a:b]).digest() for a, b in zip(at, at[1:])]
            failed = (n < min_words, 100 * distinct < min_distinct * n,
                      100 * capitals > max_capitals * characters, sums(signs[data], starts) > 0)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], *map(pa.array, failed), pa.array(digests, pa.binary())],
                names=[*kept, *"ABCD", "digest"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    judged = stage_table(docs.select(*kept, text_column_name).mapInArrow(
        judge, f"{schema}, A boolean, B boolean, C boolean, D boolean, digest binary"), "failures")
    # The first of each text is found by an aggregate and joined by id, so copies never meet in one task.
    firsts = judged.groupBy("digest").agg(F.min(id_column).alias(id_column)).select(
        id_column, F.lit(False).alias("E"))
    return judged.drop("digest").join(firsts, id_column, "left").select(
        *kept, *"ABCD", F.coalesce("E", F.lit(True)).alias("E"))
