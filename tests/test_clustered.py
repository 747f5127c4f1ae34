"""The clustered sales table: nothing lost, and filters that touch few files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.plans.clustered import file_ranges, read_clustered, write_clustered
from starloom.plans.jobs import clustered_sales, fct_sales


def test_files_cover_small_ranges(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    files = clustered_sales(spark, folder, f"{scratch}/sales").collect()
    rows = read_clustered(spark, f"{scratch}/sales")
    fact = fct_sales(spark, folder)
    assert rows.drop("order_purchase_date").select(*fact.columns).exceptAll(fact).count() == 0
    assert sum(f.rows for f in files) == fact.count() == rows.count()
    assert len(files) >= 64 and len({f.file for f in files}) == len(files)
    for column, first, last in (("order_purchase_date", "first_date", "last_date"),
                                ("id_product", "first_product", "last_product")):
        for value, n in rows.groupBy(column).count().collect():
            touched = sum(f[first] <= value <= f[last] for f in files)
            assert touched <= 0.4 * len(files) or n > 0.2 * rows.count(), (column, value, touched)


def test_odd_tables(spark, scratch):
    schema = "id_product long, order_purchase_date date, n int"
    write_clustered(spark.createDataFrame([], schema), f"{scratch}/empty")
    assert not os.path.exists(f"{scratch}/empty") or not [
        f for _, _, names in os.walk(f"{scratch}/empty") for f in names if f.endswith(".parquet")]
    same = spark.createDataFrame([(None, None, i) for i in range(50)], schema)
    write_clustered(same, f"{scratch}/same")
    assert read_clustered(spark, f"{scratch}/same").agg(F.count_distinct("n")).first()[0] == 50
    assert file_ranges(spark, f"{scratch}/same").count() == 1
