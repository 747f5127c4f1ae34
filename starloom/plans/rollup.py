"""Revenue and buyers with every subtotal, from results stored per month.

A month is stored once, as sums and sketches of its persons by state and category. Sketches merge, so all
totals over any months follow from the stored rows; a new month reads its own source rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.cleaning import exact_distinct
from ..sources.tables import ORD, ShopSources
from .marts import MONEY

AXES = ("customer_state", "product_category_name", "month")
NAMES = ("state", "category", "month")
#: 2**13 buckets: a standard error below 1%.
SKETCH_BITS = 13


def monthly_revenue(src: ShopSources) -> DataFrame:
    """``item_value`` (to the cent) and a sketch of ``persons`` per state, category and month.

    Counts each item of a categorised product in an order with a payment once. The state is that of the
    person's first customer record; orders without a record have a null state and no person. ``src`` may hold
    the orders, items and payments of any months, with all customers and products.
    """
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    orders = src.orders.select("order_id", "customer_id", month.alias("month")).join(
        src.payments.select("order_id").distinct(), "order_id", "left_semi")
    named = src.products.where("product_category_name IS NOT NULL").select("product_id", "product_category_name")
    homes = src.customers.groupBy("customer_unique_id").agg(
        F.min(F.struct(ORD, "customer_state"))["customer_state"].alias("customer_state"))
    persons = src.customers.select("customer_id", "customer_unique_id").join(homes, "customer_unique_id")
    sold = (exact_distinct(src.items.drop(ORD)).join(named, "product_id").join(orders, "order_id")
            .groupBy("customer_id", "product_category_name", "month")
            .agg(F.sum(F.col("price").cast(MONEY)).alias("value")))
    return sold.join(persons, "customer_id", "left").groupBy(*AXES).agg(
        F.sum("value").cast(MONEY).alias("item_value"),
        F.hll_sketch_agg("customer_unique_id", F.lit(SKETCH_BITS)).alias("persons"))


def store_months(rows: DataFrame, store: str) -> None:
    """Write :func:`monthly_revenue` below ``store``, one folder a month; months written before are
    replaced, the others stay as they are."""
    (rows.repartition("month").write.partitionBy("month").option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").parquet(store))


def revenue_totals(spark: SparkSession, store: str) -> DataFrame:
    """The eight groupings of all stored months by state, category and month.

    ``detail`` names the columns that a row is for; the others are null. ``persons_estimate`` counts distinct
    persons with a standard error below 1%.
    """
    stored = spark.read.schema("customer_state string, product_category_name string, item_value decimal(18,2), "
                               "persons binary, month date").parquet(store)
    detail = F.concat_ws(",", *[F.when(F.grouping(axis) == 0, name) for axis, name in zip(AXES, NAMES)])
    return stored.cube(*AXES).agg(
        detail.alias("detail"), F.sum("item_value").cast(MONEY).alias("item_value"),
        F.hll_sketch_estimate(F.hll_union_agg("persons")).cast("double").alias("persons_estimate")).select(
        "detail", *AXES, "item_value", "persons_estimate").where("item_value IS NOT NULL")
