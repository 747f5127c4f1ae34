"""Token ids of documents as Parquet files made for selective reads.

A file set holds one row per document in ascending id order: the id, where its tokens start in
the whole token sequence, how many there are, and the tokens as a list column. Token lists are
dictionary-encoded (a vocabulary fits one dictionary page per column chunk); the numbers beside
them are delta-encoded. Small pages, row groups of a set size and the page index let a reader
fetch single documents, or the metadata alone, without touching other tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .text_arrays import gather, slices, split_words, sums, text_column
from .word_bpe import word_bpe

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 128 << 10


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int,
                      id_column: str = "doc_id", text_column_name: str = "text") -> None:
    """Encode every whole text, append ``end_id`` to each, and write the files to ``path``.

    Null and empty texts give the end id alone. Rows with equal ids all stay, side by side.
    Texts are range-partitioned by id, so each task encodes and writes one run of ids; the
    position inside the run is known then, the runs' own positions when reading.
    """
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, part, at = word_bpe(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, text_column_name):
            words = split_words(text_column(batch, text_column_name))
            ids, lengths = bpe.ids(words.vocabulary)
            tokens = sums(lengths[words.codes], words.starts)
            body = ids[gather(np.cumsum(lengths) - lengths, lengths, words.codes)]
            ends = np.cumsum(tokens)
            closed = np.insert(body, ends, end_id).astype(np.int32)
            offsets = np.concatenate(([0], ends + np.arange(1, len(ends) + 1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_column), pa.array(np.full(len(ends), part, np.int32)),
                 pa.array(at + offsets[:-1]), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(closed))],
                names=["id", "run", "start_in_run", "n_tokens", "tokens"])
            at += int(offsets[-1])

    kind = docs.schema[id_column].dataType.simpleString()
    (docs.select(id_column, text_column_name)
     .repartitionByRange(F.col(id_column)).sortWithinPartitions(id_column)
     .mapInArrow(encode, f"id {kind}, run int, start_in_run long, n_tokens long, "
                         "tokens array<int>")
     .write.option("compression", "zstd")
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.writer.version", "v2")
     .option("parquet.enable.dictionary#id", "false")
     .option("parquet.enable.dictionary#start_in_run", "false")
     .option("parquet.enable.dictionary#n_tokens", "false")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start`` (tokens of all documents before it), ``n_tokens`` and ``tokens``.

    Runs' positions come from the token counts alone; a filter on ``id`` or a selection
    without ``tokens`` reads only the pages that it needs. The joined side has one row per
    written file.
    """
    rows = spark.read.parquet(path)
    before = F.sum("n").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = (rows.groupBy("run").agg(F.sum("n_tokens").alias("n"))
            .select("run", F.coalesce(before, F.lit(0)).alias("before")))
    return (rows.join(F.broadcast(runs), "run")
            .select("id", (F.col("before") + F.col("start_in_run")).alias("start"),
                    "n_tokens", "tokens"))


def token_checksums(rows: DataFrame) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``ids_crc32``: the unsigned crc32 of a document's
    ids as little-endian unsigned 32-bit integers."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("tokens")
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            at = (4 * lists.offsets.to_numpy().astype(np.int64)).tolist()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("id", "start", "n_tokens")]
                + [pa.array(crc, pa.int64())], names=["id", "start", "n_tokens", "ids_crc32"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.select("id", "start", "n_tokens", "tokens").mapInArrow(
        digest, f"id {kind}, start long, n_tokens long, ids_crc32 long")
