"""Toxicity by a chain of linear classifiers.

Categories are predicted in order. Each category's model sees which telling words a text holds
and, besides, the earlier categories' probabilities. While training, those come from models that
did not see the row (out-of-fold), as they will when scoring new texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text_arrays import Words, letter_words, slices, text_column

TRAINING_ROWS = 10_000
FOLDS = 4
#: Most telling words per category.
WORDS = 100
PENALTY = 0.5
#: Letters of a word's beginning.
STEM = 7


@dataclass(frozen=True)
class Chain:
    """Models in order; ``weights[k]`` has a value per word of ``vocabulary``, one for each
    earlier category's probability, and the intercept. Weights without a value (no labelled text)
    give probabilities without one."""

    categories: tuple[str, ...]
    vocabulary: tuple[str, ...]
    weights: tuple[np.ndarray, ...]

    def scores(self, held: np.ndarray) -> np.ndarray:
        """Probability of each category for rows of 0/1 word columns."""
        out = np.zeros((len(held), 0))
        for w in self.weights:
            out = np.column_stack((out, predict(np.column_stack((held, out)), w)))
        return out


def predict(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression with a squared penalty on all weights but the intercept."""
    x = np.column_stack((x, np.ones(len(x))))
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - penalty * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty + 1e-9)
        step = np.linalg.solve(curve, slope)
        weights += step * min(1, 5 / max(1e-12, np.abs(step).max()))
        if np.abs(step).max() < 1e-4:
            break
    return weights


def marks(words: Words) -> pa.Array:
    """What may tell about each word of the vocabulary: the word, and (second half) its beginning, which
    its inflected forms share. Shorter words have no beginning of their own."""
    whole = words.vocabulary.cast(pa.string())
    stem = pc.utf8_slice_codeunits(whole, 0, STEM)
    longer = pc.greater(pc.utf8_length(whole), STEM)
    return pa.chunked_array([whole, pc.if_else(longer, pc.binary_join_element_wise(
        stem, "*", ""), None)], pa.string()).combine_chunks()


def _word_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its distinct words and word beginnings."""
    for batch in slices(batches):
        words = letter_words(text_column(batch))
        found = pc.dictionary_encode(marks(words))
        code = pc.fill_null(found.indices, -1).to_numpy(zero_copy_only=False).reshape(2, -1)
        row = np.tile(np.repeat(np.arange(batch.num_rows), np.diff(words.starts)), 2)
        code = code[:, words.codes].ravel()
        size = max(1, len(found.dictionary))
        row, code = np.divmod(np.unique(row[code >= 0] * size + code[code >= 0]), size)
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)), pa.int32()),
            found.dictionary.take(pa.array(code)))
        yield pa.RecordBatch.from_arrays([lists, batch.column("labels"), batch.column("pick")],
                                         names=["words", "labels", "pick"])


def train_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str],
                id_column: str = "doc_id", training_rows: int = TRAINING_ROWS) -> Chain:
    """Fit the chain on the texts of ``docs`` that ``labels`` (an id and a 0/1 column per category)
    knows.

    About ``training_rows`` labels are used, picked by a hash of the id, so the fit takes the same
    memory whatever the tables' sizes and gives the same weights however they are partitioned.
    Labels of missing documents and those with a null are left out; a null text has no words. Where
    an id or a text is labelled twice, a category that applies once applies. Without any labelled
    text the chain gives null for every probability; with one label value only, it leans to that.
    """
    names = [f"`{c}`" for c in categories]
    usable = labels.where(" AND ".join(f"{c} IS NOT NULL" for c in names))
    share = min(1.0, training_rows / max(1, usable.count()))
    order = F.shiftrightunsigned(F.xxhash64(id_column), 2).alias("pick")
    picked = (usable.select(id_column, order, F.array(*[F.col(c).cast("int") for c in names])
                            .alias("labels")).where(F.col("pick") <= int(share * (1 << 62))))

    def either(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.min("pick").alias("pick"), F.array(*[
            F.max(F.col("labels")[i]) for i in range(len(categories))]).alias("labels"))

    sample = (docs.select(id_column, "text").join(F.broadcast(either(picked, id_column)), id_column)
              .select("text", "labels", "pick")
              .mapInArrow(_word_rows, "words array<string>, labels array<int>, pick long")
              .withColumn("words", F.sort_array("words")))
    sample = either(sample, "words").toArrow().sort_by("pick")
    lists = sample["words"].combine_chunks()
    encoded = pc.dictionary_encode(lists.flatten())
    code = encoded.indices.to_numpy(zero_copy_only=False) if len(encoded) else np.zeros(0, int)
    row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(
        zero_copy_only=False).astype(int))
    labels = np.array(sample["labels"].to_pylist(), float).reshape(len(lists), len(categories))

    chosen: set[int] = set()
    held = np.bincount(code, minlength=len(encoded.dictionary)).astype(float)
    # Among so many words, less than one exceeds this likelihood ratio by chance.
    by_chance = 2 * np.log(max(1, len(held)))
    for y in labels.T:
        with_label = np.bincount(code, weights=y[row], minlength=len(held))
        rate = y.mean() if len(y) else 0.0
        surprise = sum(2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(usual, 1e-9))
                       for seen, usual in ((with_label, held * rate),
                                           (held - with_label, held * (1 - rate))))
        best = np.argsort(-surprise, kind="stable")[:WORDS]
        chosen |= set(best[surprise[best] > by_chance].tolist())
    column = np.full(len(held) + 1, -1)
    column[sorted(chosen)] = np.arange(len(chosen))
    x = np.zeros((len(lists), len(chosen)))
    mine = column[code] >= 0
    x[row[mine], column[code][mine]] = 1

    fold, weights = np.arange(len(x)) % FOLDS, []
    for y in labels.T:
        weights.append(fit(x, y))
        unseen = np.full(len(x), 0.5)
        for k in range(FOLDS):
            if (fold == k).any() and (fold != k).any():
                unseen[fold == k] = predict(x[fold == k], fit(x[fold != k], y[fold != k]))
        x = np.column_stack((x, unseen))
    if not len(lists):
        weights = [w * np.nan for w in weights]
    words = encoded.dictionary.take(pa.array(sorted(chosen), pa.int64())).to_pylist()
    return Chain(tuple(categories), tuple(words), tuple(weights))


def toxicity(text: str | Column, chain: Chain) -> Column:
    """A struct with each category's probability for every whole text. Null and empty texts
    hold no telling word and get the same, low-evidence score; a chain without labelled texts gives
    null."""
    known = pa.array(chain.vocabulary, pa.string())

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def score(texts: pd.Series) -> pd.DataFrame:
        out = [np.zeros((0, len(chain.categories)))]
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.large_string())], names=["text"])
        for piece in slices([batch]):
            words = letter_words(text_column(piece))
            column = pc.fill_null(pc.index_in(marks(words), known), -1).to_numpy(
                zero_copy_only=False).reshape(2, -1)[:, words.codes].ravel()
            row = np.tile(np.repeat(np.arange(piece.num_rows), np.diff(words.starts)), 2)
            held = np.zeros((piece.num_rows, len(known)), np.float32)
            held[row[column >= 0], column[column >= 0]] = 1
            out.append(chain.scores(held))
        return pd.DataFrame(np.concatenate(out), columns=list(chain.categories))

    return score(F.col(text) if isinstance(text, str) else text)
