"""Cleaning raw documents into encoded training text.

``run`` takes the table ``documents`` of a data folder through the stages below. Each stage's
result is written as Parquet to the shared folder before the next one starts, so a lost executor
costs one stage's tasks at most. All stages but the last keep the table's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.benchmark_spans import with_benchmark_hits, without_hits
from starloom.llm.quality import quality
from starloom.llm.queries import CATEGORIES, TOXIC, table, with_pieces
from starloom.llm.shingle_join import similar_groups
from starloom.llm.toxicity import toxicity, train_chain
from starloom.session import stage_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return docs.where(quality("text")["kept"])


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier chain, trained on the labelled ones, doesn't find toxic: all of
    them if none is labelled. Null and empty texts stay."""
    chain = train_chain(docs, table(spark, folder, "labels"), CATEGORIES)
    return docs.where(F.coalesce(toxicity("text", chain)["toxic"] < TOXIC, F.lit(True)))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the least id of each group of similar ones."""
    others = similar_groups(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others.hint("shuffle_hash"), "doc_id", "left_anti").select(*docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without their benchmark passages; one that holds nothing else stays, empty."""
    found = with_benchmark_hits(docs, table(spark, folder, "benchmark"), "_hits")
    return found.withColumn("text", without_hits("text", F.col("_hits"))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document; null and empty texts have none."""
    return with_pieces(docs)


STAGES = [
    ("quality rules", keep_good),
    ("toxicity", keep_civil),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", cut_benchmarks),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
