"""The product tables as a store that deliveries of new and corrected products update.

Both tables (:func:`dim_products` and :func:`products_without_name`) are views of one stored table, cut into
buckets by product. An update writes new copies of the buckets that it changes, and then a small file that
names the current copy of every bucket. That file appears at once or not at all, so a reader sees the tables
before or after an update, never between, and an update that stopped anywhere can simply be run again. Old
copies stay for readers that still use them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import fill_zero_int
from ..operators.keys import positional_key, require_unique
from ..sources.tables import ORD
from .schema import TABLES
from .warehouse import SIZE_COLUMNS, products_split

BUCKETS = 16
STATE = ("product_id string, named boolean, id_product long, product_category_name string, "
         + ", ".join(f"{c} double" for c in SIZE_COLUMNS))


def _folder(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _current(spark: SparkSession, target: str) -> tuple[int, dict[str, str]]:
    """The last published version and the copy of each bucket in it; 0 before the first."""
    path, fs = _folder(spark, f"{target}/versions")
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    last = max((n for n in names if n.endswith(".json") and n[0] != "."), default=None)
    if last is None:
        return 0, {}
    text = spark.read.text(f"{target}/versions/{last}", wholetext=True).first()[0]
    return int(last.removesuffix(".json")), json.loads(text)


def _publish(spark: SparkSession, target: str, version: int, copies: dict[str, str]) -> None:
    """Make ``copies`` current by giving a finished file its name, which fails if another update did so."""
    draft, fs = _folder(spark, f"{target}/versions/.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(json.dumps(copies).encode()))
    out.close()
    final, _ = _folder(spark, f"{target}/versions/{version:010d}.json")
    if fs.exists(final) or not fs.rename(draft, final):
        raise RuntimeError(f"version {version} of {target} was published by another update; run this one again")


def _store(spark: SparkSession, target: str, version: int, copies: dict[str, str], rows: DataFrame) -> None:
    """Write ``rows``, whole buckets, as their new copies and publish them beside the others."""
    name = f"copies/{version:010d}-{uuid.uuid4().hex[:8]}"
    rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{target}/{name}")
    path, fs = _folder(spark, f"{target}/{name}")
    written = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    _publish(spark, target, version, copies | {b: f"{name}/{b}" for b in written})


def _state(spark: SparkSession, target: str, copies: dict[str, str]) -> DataFrame:
    paths = [f"{target}/{copy}" for copy in copies.values()]
    return spark.read.schema(STATE).parquet(*paths) if paths else spark.createDataFrame([], STATE)


def _rows(rows: DataFrame, named: bool) -> DataFrame:
    """Rows as stored: sizes of named products are whole and filled."""
    sizes = [(fill_zero_int(rows, c) if named else F.col(c)).cast("double").alias(c) for c in SIZE_COLUMNS]
    return rows.select("product_id", F.lit(named).alias("named"), "id_product", "product_category_name", *sizes)


def _bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("bucket", F.pmod(F.xxhash64("product_id"), F.lit(BUCKETS)).cast("int"))


def load_products(spark: SparkSession, products: DataFrame, target: str) -> None:
    """Store the product tables built from a first extract; fails if ``target`` holds any."""
    require_unique(products, "product_id", "products")
    named, unnamed = products_split(products)
    _store(spark, target, 1, {}, _bucket(_rows(named, True).unionByName(_rows(unnamed, False))))


def update_products(spark: SparkSession, delivery: DataFrame, target: str) -> None:
    """Bring delivered products (with ``_ord``) into the stored tables.

    A product of dim_products keeps its key and takes the delivered values; its category is never taken
    away. Any other one with a category gets the next key there, in delivery order, and leaves
    products_without_name. The rest replace their row in products_without_name or join it. Applying a
    delivery again changes nothing; products that are not delivered stay as they are. A repeated
    ``product_id`` stops the update.
    """
    require_unique(delivery, "product_id", "the delivery")
    version, copies = _current(spark, target)
    state = _state(spark, target, copies)
    known = state.select("product_id", "named", "id_product", F.col("product_category_name").alias("_category"))
    found = delivery.drop("id_product", "named").join(known, "product_id", "left").withColumn(
        "product_category_name", F.coalesce("product_category_name", F.when(F.col("named"), F.col("_category"))))
    top = {r.named: r.top for r in state.groupBy("named").agg(F.max("id_product").alias("top")).collect()}
    has_category = F.col("product_category_name").isNotNull()

    def numbered(rows: DataFrame, named: bool) -> DataFrame:
        new = positional_key(rows.drop("id_product"), "id_product", ORD)
        return _rows(new.withColumn("id_product", F.col("id_product") + top.get(named, 0)), named)

    kept = F.coalesce("named", F.lit(False)) == has_category
    changed = [_rows(found.where(has_category & kept), True),
               _rows(found.where(~has_category & F.col("named").isNotNull()), False),
               numbered(found.where(has_category & ~kept), True),
               numbered(found.where(~has_category & F.col("named").isNull()), False)]
    rows = changed[0]
    for part in changed[1:]:
        rows = rows.unionByName(part)
    touched = [r.bucket for r in _bucket(delivery.select("product_id")).select("bucket").distinct().collect()]
    if touched:
        others = _bucket(state).where(F.col("bucket").isin(touched)).join(
            delivery.select("product_id"), "product_id", "left_anti")
        _store(spark, target, version + 1, copies, _bucket(rows).unionByName(others))


def dim_products(spark: SparkSession, target: str) -> DataFrame:
    """The stored products that have a category."""
    spec = TABLES["dim_products"]
    rows = _state(spark, target, _current(spark, target)[1]).where("named")
    return rows.select(*[F.col(c.name).cast(c.spark_type).alias(c.name) for c in spec.columns])


def products_without_name(spark: SparkSession, target: str) -> DataFrame:
    """The stored products that lack a category."""
    rows = _state(spark, target, _current(spark, target)[1]).where("NOT named")
    return rows.select(*TABLES["products_without_name"].column_names)
