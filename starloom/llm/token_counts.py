"""Token counts of whole texts without encoding most of their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from .text_arrays import slices, split_words, sums, text_column
from .word_bpe import word_bpe


def count_tokens(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column_name: str = "text", limit: int = 2048) -> DataFrame:
    """Per row: ``id_column``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``tokenizer`` is a word-level BPE file that every executor can read. Each vocabulary string
    that stands alone as one token is known beforehand, so a pre-token equal to one counts as 1;
    only the rest is merged, once per distinct string in a slice of rows. The counts equal the
    library's for any text. Null and empty texts have no bytes and no tokens. One pass, no
    shuffle; other columns are not read.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for batch in slices(batches, text_column_name):
            texts = text_column(batch, text_column_name)
            words = split_words(texts)
            tokens = sums(bpe.counts(words.vocabulary)[words.codes], words.starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pc.binary_length(texts).cast(pa.int64()),
                 pa.array(tokens), pa.array(tokens > limit)],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text_column_name).mapInArrow(
        count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, over_limit boolean")
