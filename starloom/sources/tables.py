"""Reading the shop extract with an exact source-row ordinal.

Several warehouse keys are row positions in the extract ("source order": files in path order,
then rows in file order). Spark does not keep row order, so every source table carries an
explicit ``_ord`` column: the 0-based position of the row in its table. For Parquet this comes
from ``_metadata.row_index`` plus the number of rows in the files before it, which costs one
metadata-only aggregate over the files and no shuffle of the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

ORD = "_ord"

# Above this many files the per-file offset table is joined without a broadcast hint and left
# to adaptive execution; below it the table is at most this many (path, offset) rows.
MAX_BROADCAST_FILES = 100_000

SHOP_TABLES = (
    "shop_customers",
    "shop_orders",
    "shop_products",
    "shop_order_items",
    "shop_order_payments",
    "shop_order_reviews",
)

# Declared column types of the six extract tables, in file column order.
SHOP_SCHEMAS: dict[str, T.StructType] = {
    "shop_customers": T.StructType([
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_unique_id", T.StringType()),
        T.StructField("customer_zip_code_prefix", T.StringType()),
        T.StructField("customer_city", T.StringType()),
        T.StructField("customer_state", T.StringType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_status", T.StringType()),
        T.StructField("order_purchase_timestamp", T.TimestampNTZType()),
        T.StructField("order_approved_at", T.TimestampNTZType()),
        T.StructField("order_delivered_carrier_date", T.TimestampNTZType()),
        T.StructField("order_delivered_customer_date", T.TimestampNTZType()),
        T.StructField("order_estimated_delivery_date", T.TimestampNTZType()),
    ]),
    "shop_products": T.StructType([
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category_name", T.StringType()),
        T.StructField("product_name_lenght", T.IntegerType()),
        T.StructField("product_description_lenght", T.IntegerType()),
        T.StructField("product_photos_qty", T.IntegerType()),
        T.StructField("product_weight_g", T.DoubleType()),
        T.StructField("product_length_cm", T.DoubleType()),
        T.StructField("product_height_cm", T.DoubleType()),
        T.StructField("product_width_cm", T.DoubleType()),
    ]),
    "shop_order_items": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("seller_id", T.StringType()),
        T.StructField("shipping_limit_date", T.TimestampNTZType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("freight_value", T.DoubleType()),
    ]),
    "shop_order_payments": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("payment_sequential", T.IntegerType()),
        T.StructField("payment_type", T.StringType()),
        T.StructField("payment_installments", T.IntegerType()),
        T.StructField("payment_value", T.DoubleType()),
    ]),
    "shop_order_reviews": T.StructType([
        T.StructField("review_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("review_score", T.IntegerType()),
        T.StructField("review_comment_title", T.StringType()),
        T.StructField("review_comment_message", T.StringType()),
        T.StructField("review_creation_date", T.TimestampNTZType()),
        T.StructField("review_answer_timestamp", T.TimestampNTZType()),
    ]),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_parquet_table(spark: SparkSession, path: str, with_ordinal: bool = True) -> DataFrame:
    """Read a Parquet table (a file or a folder of files), adding ``_ord`` when asked."""
    df = spark.read.parquet(path)
    return with_parquet_ordinal(df) if with_ordinal else df


def with_parquet_ordinal(df: DataFrame) -> DataFrame:
    """Add ``_ord``, the row's 0-based position in the table (files in path order).

    ``df`` must be a plain Parquet scan so that its ``_metadata`` column is reachable.
    """
    row = F.col("_metadata.row_index")
    n_files = len(df.inputFiles())
    if n_files <= 1:
        return df.withColumn(ORD, row)
    tagged = df.withColumn("_src_file", F.col("_metadata.file_path")).withColumn("_src_row", row)
    per_file = tagged.groupBy("_src_file").agg((F.max("_src_row") + 1).alias("_src_rows"))
    before = Window.orderBy("_src_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(
        "_src_file", F.coalesce(F.sum("_src_rows").over(before), F.lit(0)).alias("_src_base"))
    if n_files <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return (tagged.join(offsets, "_src_file")
            .withColumn(ORD, F.col("_src_base") + F.col("_src_row"))
            .drop("_src_file", "_src_row", "_src_base"))


@dataclass(frozen=True)
class ShopSources:
    """The six extract tables, each with ``_ord``."""

    customers: DataFrame
    orders: DataFrame
    products: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "shop_customers": self.customers,
            "shop_orders": self.orders,
            "shop_products": self.products,
            "shop_order_items": self.items,
            "shop_order_payments": self.payments,
            "shop_order_reviews": self.reviews,
        }


def shop_sources_from(tables: dict[str, DataFrame]) -> ShopSources:
    """Build :class:`ShopSources` from tables named as in :data:`SHOP_TABLES` (or ``df_*``)."""
    def pick(name: str) -> DataFrame:
        if name in tables:
            return tables[name]
        alias = "df_" + name.removeprefix("shop_")
        if alias in tables:
            return tables[alias]
        raise KeyError(f"source table {name!r} is missing; got {sorted(tables)}")

    return ShopSources(
        customers=pick("shop_customers"),
        orders=pick("shop_orders"),
        products=pick("shop_products"),
        items=pick("shop_order_items"),
        payments=pick("shop_order_payments"),
        reviews=pick("shop_order_reviews"),
    )


def read_shop_sources(spark: SparkSession, folder: str) -> ShopSources:
    """Read the six extract tables stored as ``<folder>/<table>.parquet``."""
    return shop_sources_from(
        {name: read_parquet_table(spark, table_path(folder, name)) for name in SHOP_TABLES})


def read_shop_table(spark: SparkSession, folder: str, name: str,
                    with_ordinal: bool = False) -> DataFrame:
    return read_parquet_table(spark, table_path(folder, name), with_ordinal=with_ordinal)
