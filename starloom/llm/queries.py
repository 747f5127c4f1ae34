"""Jobs over whole tables: each function takes (spark, folder) and reads ``<table>.parquet``.

Tokenizer files are looked up in ``tokenizers``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names; every executor must be able to read it under that path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .benchmark_spans import with_benchmark_hits
from .chat import as_replies, best_chats, read_chats
from .filter_audit import audit_filters, text_failures
from .periodic_runs import collapse_runs
from .quality import quality
from .sentencepiece_words import encode_pieces
from .sequence_packing import cut_documents, pack_sequences
from .sharding import pack_shards
from .shingle_join import similar_groups
from .token_counts import count_tokens
from .token_files import read_token_files, token_checksums, write_token_files
from .toxicity import Chain, toxicity, train_chain
from .url_rules import SPAM_PATTERNS, HostRule, index_patterns, judge_urls

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
CATEGORIES = ("quality", "toxic")
TOXIC = 0.5
TEXT_END = 1
SHARDS = 40
ROW_BYTES = 16
HOST_RULES = (HostRule("net", "/", "block"), HostRule("example.net", "/en/", "allow"),
              HostRule("example.com", "/de/", "block"), HostRule("org", "/fr/", "allow"))


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what reading them back gives: turns, their digest,
    the characters that a model is trained on and their digest, and the formatted length."""
    turns = F.aggregate("turns", F.lit(""), lambda s, t: F.concat(
        s, t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_chats(best_chats(as_replies(conversations))).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")


def token_file_digests(spark: SparkSession, folder: str,
                       tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files and describe what reading them back gives."""
    path = scratch_path(spark, "token-files")
    write_token_files(table(spark, folder, "documents"), path,
                      tokenizer_file(WORD_BPE, tokenizers), TEXT_END)
    return token_checksums(read_token_files(spark, path)).withColumnRenamed("id", "doc_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into shards of near-equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("text"))
    return pack_shards(rows, SHARDS, "doc_id", F.col("size"), F.col("text")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "cut")


def document_token_counts(spark: SparkSession, folder: str,
                          tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    return count_tokens(table(spark, folder, "documents"), tokenizer_file(WORD_BPE, tokenizers))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    pages = table(spark, folder, "pages")
    patterns = index_patterns(SPAM_PATTERNS, pages)
    return (pages.select("page_id", judge_urls("url", HOST_RULES, patterns).alias("judged"))
            .select("page_id", "judged.*"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and the verdict of every document."""
    return (table(spark, folder, "documents").select("doc_id", quality("text").alias("judged"))
            .select("doc_id", "judged.*"))


def toxicity_chain(spark: SparkSession, folder: str) -> Chain:
    """The chain trained on the labelled documents: their quality first, then toxicity."""
    return train_chain(table(spark, folder, "documents"), table(spark, folder, "labels"), CATEGORIES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of being toxic, and the verdict; null if no document is labelled."""
    scored = table(spark, folder, "documents").select(
        "doc_id", toxicity("text", toxicity_chain(spark, folder)).alias("scores"))
    return scored.select("doc_id", F.col("scores.quality").alias("good_quality"),
                         F.col("scores.toxic").alias("toxicity"),
                         (F.col("scores.toxic") >= TOXIC).alias("toxic"))


def document_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie inside a benchmark passage, and the items found."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return (with_benchmark_hits(docs, table(spark, folder, "benchmark"))
            .select("doc_id", "hits.n_words", "hits.n_hit",
                    F.size("hits.items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
                    (F.col("hits.n_hit") > 0).alias("contaminated")))


def document_pieces(spark: SparkSession, folder: str,
                    tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    return with_pieces(table(spark, folder, "documents"), tokenizers)


def with_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``ids`` and ``restored`` of each document."""
    model = tokenizer_file(PIECES, tokenizers)
    return (docs.select("doc_id", encode_pieces("text", model).alias("pieces"))
            .select("doc_id", F.size("pieces.ids").cast("long").alias("n_pieces"), "pieces.*"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents: each document's shingle count and its group's least id."""
    return similar_groups(table(spark, folder, "documents"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove, in every order and language, and at what cost in good and
    in toxic documents."""
    labels = table(spark, folder, "labels").groupBy("doc_id").agg(
        (F.max("quality") == 1).alias("good"), (F.max("toxic") == 1).alias("toxic"))
    docs = table(spark, folder, "documents").select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text")
    return audit_filters(text_failures(docs).join(labels, "doc_id", "left"), "ABCDE",
                         lost=("good", "toxic"))


def packed_documents(spark: SparkSession, folder: str,
                     tokenizers: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens."""
    pieces = cut_documents(table(spark, folder, "documents"), tokenizer_file(BYTE_BPE, tokenizers), 0)
    return pack_sequences(pieces)


def run_digests(documents: DataFrame) -> DataFrame:
    """Periodic runs of every document: how many, the longest, and digests of all of them and of the
    text without its repetitions."""
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("at"), (-r["period"]).alias("every"))))
    found = collapse_runs(documents).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.at")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.every")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.every")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda x: F.concat(x, F.lit("\n"))), ""), 256)
        .alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
