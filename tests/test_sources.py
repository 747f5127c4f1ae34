"""Exact row positions across files, row groups and read splits."""

from __future__ import annotations

import os

from pyspark.sql import types as T
from starloom.sources.tables import read_parquet_table


def test_parquet_ordinal_over_files_row_groups_and_splits(spark, scratch):
    rows = [(i, f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v string")
    # Three files of consecutive ids, each written with many small row groups.
    (df.repartitionByRange(3, "id").sortWithinPartitions("id").write
     .option("parquet.block.size", 4096).parquet(f"{scratch}/t"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_parquet_table(spark, f"{scratch}/t").select("id", "_ord").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    files = sorted(p for p in os.listdir(f"{scratch}/t") if p.endswith(".parquet"))
    assert len(files) == 3
    assert sorted((r["_ord"], r["id"]) for r in got) == [(i, i) for i in range(3000)]
