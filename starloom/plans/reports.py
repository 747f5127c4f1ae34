"""Business reports over the shop extract.

Each report takes the source tables as DataFrames. Where a report counts each row once, rows
equal in every column are merged first (the extract re-sends some rows). Aggregations use
Spark's two-phase (partial, then final) aggregation, so a hot group such as the best-selling
product or the busiest state is collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import seconds_between
from ..operators.cleaning import exact_distinct
from ..operators.keys import running_total
from ..sources.tables import ORD

SECONDS_PER_DAY = 86_400


def _data(df: DataFrame) -> DataFrame:
    return df.drop(ORD) if ORD in df.columns else df


def _known_orders(rows: DataFrame, orders: DataFrame) -> DataFrame:
    return rows.join(orders.select("order_id"), "order_id", "left_semi")


def customer_address_conflicts(customers: DataFrame) -> DataFrame:
    """Persons with two or more distinct addresses, and the first-row address kept."""
    addr = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    per_person = customers.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(addr).alias("addresses"),
        F.min(F.struct(ORD, "customer_zip_code_prefix", "customer_city", "customer_state"))
        .alias("_k"))
    return per_person.filter(F.col("addresses") >= 2).select(
        "customer_unique_id", F.col("records").cast("long"), F.col("addresses").cast("long"),
        F.col("_k.customer_zip_code_prefix").alias("kept_zip"),
        F.col("_k.customer_city").alias("kept_city"),
        F.col("_k.customer_state").alias("kept_state"))


def late_arrivals(orders: DataFrame) -> DataFrame:
    """Orders purchased before the latest purchase time of the rows ahead of them.

    The high mark is a running maximum along the extract order, computed in bounded blocks.
    """
    ts = "order_purchase_timestamp"
    marked = running_total(orders.select("order_id", ts, ORD), "high_mark", ORD,
                           weight=F.col(ts), inclusive=False, how="max")
    late = marked.filter(F.col(ts) < F.col("high_mark"))
    return late.select(
        "order_id", ts, "high_mark",
        seconds_between(ts, "high_mark").cast("long").alias("behind_seconds"))


def monthly_order_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per purchase month: orders, item rows, item value and freight (each item row once)."""
    o = orders.select("order_id", F.trunc(F.col("order_purchase_timestamp").cast("date"),
                                          "month").alias("month"))
    per_month = o.groupBy("month").agg(F.count(F.lit(1)).alias("orders"))
    itm = exact_distinct(_data(items)).join(o, "order_id", "inner")
    sold = itm.groupBy("month").agg(F.count(F.lit(1)).alias("units"),
                                    F.sum("price").alias("item_value"),
                                    F.sum("freight_value").alias("freight"))
    return (per_month.join(sold, "month", "left")
            .select("month", F.col("orders").cast("long"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units"),
                    F.coalesce("item_value", F.lit(0.0)).alias("item_value"),
                    F.coalesce("freight", F.lit(0.0)).alias("freight")))


def payment_type_mix(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per payment type: payments, paying orders, value, and share of all paying orders."""
    pays = _known_orders(exact_distinct(_data(payments)), orders)
    per_type = pays.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("long").alias("payments"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("payment_value").alias("total_value"))
    paying = pays.agg(F.count_distinct("order_id")).scalar()
    share = F.col("orders") / F.nullif(paying, F.lit(0))
    return per_type.select("payment_type", "payments", "orders", "total_value",
                           share.cast("double").alias("order_share"))


def category_revenue(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category label (null is one group): units, orders, revenue and freight."""
    itm = _known_orders(exact_distinct(_data(items)), orders)
    cat = itm.join(products.select("product_id", "product_category_name"), "product_id",
                   "inner")
    return cat.groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("long").alias("units"),
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.sum("price").alias("revenue"),
        F.sum("freight_value").alias("freight"))


def delivery_delay_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state: delivered orders, mean days to delivery, share delivered late."""
    delivered = orders.filter(
        (F.lower(F.trim(F.col("order_status"))) == "delivered")
        & F.col("order_delivered_customer_date").isNotNull())
    o = delivered.join(customers.select("customer_id", "customer_state"), "customer_id",
                       "inner")
    days = seconds_between("order_purchase_timestamp", "order_delivered_customer_date").cast(
        "double") / SECONDS_PER_DAY
    late = (F.col("order_delivered_customer_date").cast("date")
            > F.col("order_estimated_delivery_date").cast("date")).cast("double")
    return o.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("delivered"),
        F.avg(days).alias("mean_days"),
        F.avg(late).alias("late_share"))


def review_score_by_state(orders: DataFrame, customers: DataFrame, reviews: DataFrame
                          ) -> DataFrame:
    """Per state: reviews, mean score and share of scores 1-2 (each review row once)."""
    rev = exact_distinct(_data(reviews)).select("order_id", "review_score")
    o = orders.select("order_id", "customer_id")
    joined = (rev.join(o, "order_id", "inner")
              .join(customers.select("customer_id", "customer_state"), "customer_id", "inner"))
    return joined.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        F.avg((F.col("review_score") <= 2).cast("double")).alias("low_share"))


def repeat_customer_rate(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Persons with orders, persons with two or more, and the repeat share."""
    o = orders.select("customer_id").join(
        customers.select("customer_id", "customer_unique_id"), "customer_id", "inner")
    per_person = o.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    stats = per_person.agg(F.count(F.lit(1)).cast("long").alias("persons"),
                           F.count_if(F.col("n") >= 2).cast("long").alias("repeat_persons"))
    return stats.select("persons", "repeat_persons",
                        F.when(F.col("persons") > 0,
                               F.col("repeat_persons") / F.col("persons"))
                        .cast("double").alias("repeat_share"))


def top_products_by_units(orders: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with most item rows (ties: product_id ascending), with revenue.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each task keeps its best ``k``.
    """
    itm = _known_orders(exact_distinct(_data(items)), orders)
    per_product = itm.groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("units"), F.sum("price").alias("revenue"))
    top = per_product.orderBy(F.col("units").desc(), F.col("product_id").asc()).limit(k)
    w = Window.orderBy(F.col("units").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "units",
                      "revenue")


def fact_fanout_per_order(orders: DataFrame, payments: DataFrame, items: DataFrame,
                          products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order: payments, categorised items, reviews, combinations and destination table."""
    def per_order(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("order_id").agg(F.count(F.lit(1)).cast("long").alias(name))

    categorised = products.filter(F.col("product_category_name").isNotNull()).select(
        "product_id")
    itm = items.select("order_id", "product_id").join(categorised, "product_id", "inner")
    out = (orders.select("order_id")
           .join(per_order(payments, "payments"), "order_id", "left")
           .join(per_order(itm, "items"), "order_id", "left")
           .join(per_order(reviews, "reviews"), "order_id", "left")
           .na.fill(0, ["payments", "items", "reviews"]))
    combos = (F.greatest("payments", F.lit(1)) * F.greatest("items", F.lit(1))
              * F.greatest("reviews", F.lit(1)))
    lands = (F.when(F.col("payments") == 0, F.lit("sales_without_payment"))
             .when(F.col("items") == 0, F.lit("sales_without_product"))
             .otherwise(F.lit("fct_sales")))
    return out.select("order_id", "payments", "items", "reviews",
                      combos.cast("long").alias("combinations"), lands.alias("lands"))


def approx_distinct_persons_by_state(customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: HyperLogLog++ estimate of distinct persons (relative std. error ``rsd``).

    The sketch is fixed-size per group and merges map-side, so a state holding most rows costs
    no more memory than a small one.
    """
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double")
        .alias("persons_estimate"))


def approx_price_quantiles_by_category(items: DataFrame, products: DataFrame,
                                       accuracy: int = 100_000) -> DataFrame:
    """Per category: exact units and approximate 0.5 / 0.9 price quantiles.

    ``percentile_approx`` keeps a bounded-size summary per group (rank error at most
    1/``accuracy`` of the group), merged map-side.
    """
    itm = exact_distinct(_data(items)).join(
        products.select("product_id", "product_category_name"), "product_id", "inner")
    q = F.percentile_approx("price", [0.5, 0.9], accuracy)
    agg = itm.groupBy("product_category_name").agg(
        F.count(F.lit(1)).cast("long").alias("units"), q.alias("_q"))
    return agg.select("product_category_name", "units",
                      F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"))


def sales_by_customer_state(orders: DataFrame, items: DataFrame, payments: DataFrame,
                            products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state: paid orders of categorised products, their persons and item value.

    Works from the sources at item grain, so the fact's repeated measures never arise. The
    state is that of the person's first customer record; orders without one form a null group.
    """
    known = products.filter(F.col("product_category_name").isNotNull()).select("product_id")
    value = (exact_distinct(_data(items)).join(known, "product_id", "left_semi")
             .groupBy("order_id").agg(F.sum("price").alias("value")))
    sold = (orders.select("order_id", "customer_id").join(value, "order_id")
            .join(payments.select("order_id").distinct(), "order_id", "left_semi"))
    homes = customers.groupBy("customer_unique_id").agg(
        F.min(F.struct(ORD, "customer_state"))["customer_state"].alias("customer_state"))
    persons = customers.select("customer_id", "customer_unique_id").join(
        homes, "customer_unique_id")
    return (sold.join(persons, "customer_id", "left").groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count_distinct("customer_unique_id").cast("long").alias("persons"),
        F.sum("value").alias("item_value")))


def seller_scorecard(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, units, revenue, share of units handed over late, mean review score.

    Units and reviews are summed per order first, so a review counts once for each seller of its
    order however many units the seller has in it.
    """
    handed = F.col("order_delivered_carrier_date")
    served = (exact_distinct(_data(items))
              .join(orders.select("order_id", "order_delivered_carrier_date"), "order_id")
              .groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("units"), F.sum("price").alias("revenue"),
        F.count(handed).alias("handed"),
        F.count_if(handed > F.col("shipping_limit_date")).alias("late")))
    scores = exact_distinct(_data(reviews)).groupBy("order_id").agg(
        F.count("review_score").alias("scored"), F.sum("review_score").alias("score"))
    return served.join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.sum("revenue").alias("revenue"),
        (F.sum("late") / F.nullif(F.sum("handed"), F.lit(0))).cast("double").alias("late_share"),
        (F.sum("score") / F.sum("scored")).cast("double").alias("mean_score"))


def bought_together(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of products that share an order, how often, and their lift over chance.

    Pairs arise inside single orders only and are counted before they are shuffled.
    """
    held = _known_orders(items.select("order_id", "product_id").distinct(), orders)
    per_product = held.groupBy("product_id").agg(F.count(F.lit(1)).cast("long").alias("n"))
    pairs = (held.withColumnRenamed("product_id", "product_a")
             .join(held.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b")
             .agg(F.count(F.lit(1)).cast("long").alias("orders_both")))
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("product_id").alias(f"product_{side}"),
                                              F.col("n").alias(f"orders_{side}")), f"product_{side}")
    baskets = held.agg(F.count_distinct("order_id")).scalar()
    lift = (F.col("orders_both").cast("double") * baskets
            / (F.col("orders_a").cast("double") * F.col("orders_b")))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                        lift.alias("lift"))


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and later month: how many of those persons ordered again."""
    month = F.trunc(F.col("order_purchase_timestamp").cast("date"), "month")
    active = (orders.select("customer_id", month.alias("month"))
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .select("customer_unique_id", "month").distinct()
              .withColumn("cohort_month", F.min("month").over(
                  Window.partitionBy("customer_unique_id"))))
    number = (F.year("month") - F.year("cohort_month")) * 12 + (
        F.month("month") - F.month("cohort_month"))
    per_month = active.groupBy("cohort_month", number.cast("int").alias("month_number")).agg(
        F.count(F.lit(1)).cast("long").alias("active"))
    # Everyone is active in the month of their first purchase.
    everyone = F.max("active").over(Window.partitionBy("cohort_month"))
    return per_month.select("cohort_month", "month_number", "active",
                            everyone.alias("cohort_size"),
                            (F.col("active") / everyone).cast("double").alias("retention"))
