"""Tables built beside the star schema: orders without repeated measures, customer history, and
an account of where every source row went."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.cleaning import exact_distinct
from ..sources.tables import ORD, ShopSources
from .checks import union_all
from .reports import fact_fanout_per_order
from .warehouse import customer_keys, order_dates, persons, validate_orders

MONEY = "decimal(18,2)"
ADDRESS = ("customer_zip_code_prefix", "customer_city", "customer_state")


def _cents(column: str) -> F.Column:
    """The sum of a column's values, each rounded to the cent first."""
    return F.sum(F.col(column).cast(MONEY)).cast(MONEY)


def fct_orders(src: ShopSources) -> DataFrame:
    """One row per order with its keys, units, money and reviews; fails on invalid orders.

    Items, payments and reviews are summed per order before they meet, so no row multiplies
    another. Rows sent twice count once.
    """
    orders = src.orders.select("order_id", "customer_id", "order_purchase_timestamp", ORD)
    dated, _ = order_dates(orders, days=validate_orders(orders))

    def per_order(rows: DataFrame, *sums: F.Column) -> DataFrame:
        return exact_distinct(rows.drop(ORD)).groupBy("order_id").agg(*sums)

    count = F.count(F.lit(1))
    joined = (dated
              .join(per_order(src.items, count.alias("units"), _cents("price").alias("item_value"),
                              _cents("freight_value").alias("freight")), "order_id", "left")
              .join(per_order(src.payments, _cents("payment_value").alias("paid")),
                    "order_id", "left")
              .join(per_order(src.reviews, count.alias("reviews"),
                              F.avg("review_score").alias("mean_score")), "order_id", "left")
              .join(customer_keys(src.customers, persons(src.customers))
                    .select("customer_id", "id_customer"), "customer_id", "left"))
    money = {c: F.coalesce(c, F.lit(0).cast(MONEY)) for c in ("item_value", "freight", "paid")}
    return joined.select(
        (F.col(ORD) + 1).alias("id_order"), "id_customer", "orders_date_id",
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        *[value.alias(name) for name, value in money.items()],
        (money["paid"] - money["item_value"] - money["freight"]).cast(MONEY).alias("balance"),
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "mean_score")


def dim_customers_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every address a person ordered from, with the time from which and until which it applied.

    A person's orders are compared day by day, and the days (few for any person) are chained by
    what each one begins and ends with, so an account that places a third of all orders is still
    spread over many tasks.
    """
    person, at = "customer_unique_id", "order_purchase_timestamp"
    placed = orders.select("customer_id", at, ORD).join(
        customers.select("customer_id", person, F.struct(*ADDRESS).alias("address")), "customer_id"
    ).select(person, F.col(at).cast("date").alias("day"), at, ORD, "address")
    in_day = Window.partitionBy(person, "day").orderBy(at, ORD)
    by_day = Window.partitionBy(person).orderBy("day")

    evenings = placed.groupBy(person, "day").agg(
        F.max(F.struct(at, ORD, "address"))["address"].alias("evening")).select(
        person, "day", F.lag("evening").over(by_day).alias("evening_before"))
    earlier = F.coalesce("same_day", "evening_before")
    moves = (placed.withColumn("same_day", F.lag("address").over(in_day))
             .join(evenings, [person, "day"])
             .where(earlier.isNull() | ~F.col("address").eqNullSafe(earlier))
             .select(person, "day", at, ORD, "address"))
    days = moves.groupBy(person, "day").agg(F.count(F.lit(1)).alias("n"), F.min(at).alias("first")
                                            ).select(
        person, "day", F.lead("first").over(by_day).alias("next_day"),
        (F.sum("n").over(by_day) - F.col("n")).alias("versions_before"))
    versions = (moves.withColumn("n", F.row_number().over(in_day))
                .withColumn("next", F.lead(at).over(in_day)).join(days, [person, "day"]))
    return versions.join(persons(customers).select(person, "id_customer"), person).select(
        "id_customer", (F.col("versions_before") + F.col("n")).cast("int").alias("version"),
        F.col("address.customer_zip_code_prefix").cast("int").alias("customer_zip_code_prefix"),
        "address.customer_city", "address.customer_state", F.col(at).alias("valid_from"),
        F.coalesce("next", "next_day").alias("valid_to"))


def source_row_reconciliation(orders: DataFrame, payments: DataFrame, items: DataFrame,
                              products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows and money of each source table by the sales table they reached or why they dropped
    out. Rows are counted per order (items: and product) before they are joined."""
    lands = fact_fanout_per_order(orders, payments, items, products, reviews).select(
        "order_id", "lands")

    def outcomes(name: str, rows: DataFrame, keys: list[str], amount: F.Column) -> DataFrame:
        found = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), amount.alias("amount"))
                 .join(lands, "order_id", "left"))
        outcome = F.when(F.col("lands").isNull(), "unknown_order")
        if "product_id" in keys:
            found = found.join(products.select(
                "product_id", F.col("product_category_name").isNotNull().alias("named")),
                "product_id", "left")
            outcome = outcome.when(F.col("named").isNull(), "unknown_product").when(
                ~F.col("named"), "product_without_category")
        return found.groupBy(outcome.otherwise(F.col("lands")).alias("outcome")).agg(
            F.sum("n").cast("long").alias("rows"), F.sum("amount").alias("amount")).select(
            F.lit(name).alias("source_table"), "outcome", "rows", "amount")

    nothing = F.sum(F.lit(None).cast("double"))
    return union_all([
        outcomes("shop_orders", orders, ["order_id"], nothing),
        outcomes("shop_order_items", items, ["order_id", "product_id"], F.sum("price")),
        outcomes("shop_order_payments", payments, ["order_id"], F.sum("payment_value")),
        outcomes("shop_order_reviews", reviews, ["order_id"], nothing)])
