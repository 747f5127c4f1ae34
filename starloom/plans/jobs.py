"""Runnable jobs over an extract folder: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the six extract tables as ``<table>.parquet`` (see
:mod:`starloom.sources.tables`). Jobs are grouped as: operators applied to one table, the
warehouse tables, integrity checks, loads, and reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import dates as D
from ..operators import cleaning as C
from ..operators import joins as JN
from ..operators import timelines as TL
from ..operators.centrality import centrality
from ..operators.keys import guarded_positional_key, positional_key
from ..session import scratch_path
from ..sources.tables import ORD, SHOP_TABLES, read_shop_sources, read_shop_table
from . import checks as K
from . import clustered as CL
from . import marts as M
from . import reports as R
from . import rollup as RU
from .load import load_warehouse
from .schema import TABLES
from .warehouse import (
    build_star_schema,
    order_dates,
    payment_types,
    persons,
    products_split,
    validate_orders,
    validate_products,
)


def _t(spark: SparkSession, folder: str, name: str, ordinal: bool = False) -> DataFrame:
    return read_shop_table(spark, folder, name, with_ordinal=ordinal)


def _drop_ord(df: DataFrame) -> DataFrame:
    return df.drop(ORD)


# ------------------------------------------------------------------- single-table operators

def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's id and purchase timestamp."""
    return C.select_columns(_t(spark, folder, "shop_orders"),
                            ["order_id", "order_purchase_timestamp"])


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Products without their name, description and photo counts."""
    return C.drop_columns(_t(spark, folder, "shop_products"),
                          ["product_name_lenght", "product_description_lenght",
                           "product_photos_qty"])


def filter_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Orders with no customer delivery time."""
    return C.filter_missing(_t(spark, folder, "shop_orders"), "order_delivered_customer_date")


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Payments that state a number of instalments."""
    return C.drop_missing(_t(spark, folder, "shop_order_payments"), "payment_installments")


def quarantine_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's side: no_approval, else no_carrier, else valid (first failing rule)."""
    orders = _t(spark, folder, "shop_orders")
    rules = [("order_approved_at", "no_approval"), ("order_delivered_carrier_date", "no_carrier")]
    return orders.select("order_id", C.quarantine_side(orders, rules).alias("side"))


def fill_and_cast_int(spark: SparkSession, folder: str) -> DataFrame:
    """Product sizes with missing values as 0 and fractions truncated."""
    products = _t(spark, folder, "shop_products")
    sizes = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]
    return C.fill_and_cast_int(products, sizes).select("product_id", *sizes)


DUPLICATE_KEYS = (
    ("shop_orders", "order_id"),
    ("shop_products", "product_id"),
    ("shop_customers", "customer_id"),
    ("shop_customers", "customer_unique_id"),
    ("shop_order_reviews", "review_id"),
    ("shop_order_items", "order_id"),
)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows beyond the first per natural key value, for the main natural keys."""
    parts = [C.duplicate_count(_t(spark, folder, t), t, k) for t, k in DUPLICATE_KEYS]
    return K.union_all(parts)


def any_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each column of the six extract tables holds a missing value."""
    return K.union_all([C.any_missing(_t(spark, folder, t), t) for t in SHOP_TABLES])


def source_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and missing values per column of the six extract tables."""
    return K.union_all([C.null_profile(_t(spark, folder, t), t) for t in SHOP_TABLES])


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that are exact copies of another row, per extract table."""
    return K.union_all([C.repeated_rows(_t(spark, folder, t), t) for t in SHOP_TABLES])


def distinct_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Order statuses numbered in order of first appearance."""
    return C.distinct_first_seen(_t(spark, folder, "shop_orders", ordinal=True), "order_status")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's first customer record, whole."""
    customers = _t(spark, folder, "shop_customers", ordinal=True)
    return _drop_ord(C.dedup_keep_first(customers, "customer_unique_id"))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Payment rows numbered 1..N in extract order."""
    payments = _t(spark, folder, "shop_order_payments", ordinal=True)
    return _drop_ord(positional_key(payments, "order_payments_id", dense=True))


def guarded_surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Orders numbered by extract position, after checking order_id is unique."""
    orders = _t(spark, folder, "shop_orders", ordinal=True)
    return _drop_ord(guarded_positional_key(orders, "order_id", "id_order", dense=True))


# ------------------------------------------------------------------- dates

def split_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Review answer times split into date, time of day, day, month and year."""
    reviews = _t(spark, folder, "shop_order_reviews")
    out = D.split_timestamp(reviews, "review_answer_timestamp", "answer_date", "answer_time",
                            "answer_day", "answer_month", "answer_year")
    return out.select("review_id", "order_id", "answer_date", "answer_time", "answer_day",
                      "answer_month", "answer_year")


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's estimated delivery date with its day, month and year."""
    orders = _t(spark, folder, "shop_orders").withColumn(
        "estimated_date", F.col("order_estimated_delivery_date").cast("date"))
    out = D.date_parts(orders, "estimated_date", "estimated_day", "estimated_month",
                       "estimated_year")
    return out.select("order_id", "estimated_date", "estimated_day", "estimated_month",
                      "estimated_year")


def date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last purchase date."""
    ts = F.col("order_purchase_timestamp").cast("date")
    bounds = _t(spark, folder, "shop_orders").agg(F.min(ts).alias("s"), F.max(ts).alias("e"))
    return D.date_range(bounds, "s", "e", "day")


def full_year_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of the purchase years, with day, month and year."""
    cal = D.full_year_calendar(_t(spark, folder, "shop_orders"), "order_purchase_timestamp")
    return D.date_parts(cal, "calendar_date", "calendar_day", "calendar_month", "calendar_year")


def year_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest purchase year."""
    return D.year_bounds(_t(spark, folder, "shop_orders"), "order_purchase_timestamp")


def order_date_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: purchase timestamp, date, time of day, day, month and year."""
    orders = _t(spark, folder, "shop_orders").withColumn(
        "order_purchase_timestamp", D.required("order_purchase_timestamp"))
    out = D.split_timestamp(orders, "order_purchase_timestamp", "order_purchase_date",
                            "order_purchase_time", "order_purchase_day", "order_purchase_month",
                            "order_purchase_year")
    return out.select("order_id", "order_purchase_timestamp", "order_purchase_date",
                      "order_purchase_time", "order_purchase_day", "order_purchase_month",
                      "order_purchase_year")


def calendar_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Orders by purchase date, plus one empty row for each calendar day without orders.

    Written as orders UNION (calendar anti-joined with the order dates), which gives the same
    rows as calendar LEFT JOIN orders without making the calendar the preserved side.
    """
    orders = _t(spark, folder, "shop_orders").select(
        F.col("order_purchase_timestamp").cast("date").alias("order_purchase_date"), "order_id")
    cal = D.full_year_calendar(orders, "order_purchase_date", "order_purchase_date")
    empty = cal.join(orders.select("order_purchase_date").distinct(), "order_purchase_date",
                     "left_anti").select("order_purchase_date",
                                         F.lit(None).cast("string").alias("order_id"))
    return orders.unionByName(empty)


# ------------------------------------------------------------------- joins

def equi_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its customer record (left outer, null keys match)."""
    return JN.equi_join(_t(spark, folder, "shop_orders"), _t(spark, folder, "shop_customers"),
                        "customer_id", "left")


def projected_join(spark: SparkSession, folder: str) -> DataFrame:
    """Categorised products with the order, price and freight of each unit sold."""
    products = _t(spark, folder, "shop_products", ordinal=True)
    validate_products(products)
    left = products_split(products)[0].select("id_product", "product_id")
    # One product sells far more than the rest, so the items side is planned as splittable.
    joined = JN.projected_join(left, _t(spark, folder, "shop_order_items"), "product_id",
                               "left", ["product_id", "order_id", "price", "freight_value"],
                               right_skewed=True)
    return joined.select("id_product", "product_id", "order_id", "price", "freight_value")


def surrogate_key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer record with its person's id_customer."""
    customers = _t(spark, folder, "shop_customers", ordinal=True)
    return JN.key_lookup(customers.select("customer_id", "customer_unique_id"),
                         persons(customers), "customer_unique_id", "id_customer")


# ------------------------------------------------------------------- the warehouse

def _star(spark: SparkSession, folder: str, materialize: bool = False):
    """The star schema of the extract in ``folder`` (validated first)."""
    return build_star_schema(read_shop_sources(spark, folder), materialize=materialize)


def _products_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    products = _t(spark, folder, "shop_products", ordinal=True)
    validate_products(products)
    return products_split(products)


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Categorised products, keyed 1..n in extract order, sizes zero-filled and truncated."""
    return _products_split(spark, folder)[0].select(*TABLES["dim_products"].column_names)


def products_without_name(spark: SparkSession, folder: str) -> DataFrame:
    """Products without a category, with their own key sequence and unfilled sizes."""
    return _products_split(spark, folder)[1].select(
        *TABLES["products_without_name"].column_names)


def dim_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct payment types keyed by first appearance."""
    return payment_types(_t(spark, folder, "shop_order_payments", ordinal=True))


def dim_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Orders keyed along the full-year calendar, with purchase date, parts and time."""
    src = read_shop_sources(spark, folder)
    orders = src.orders.select("order_id", "order_purchase_timestamp", ORD)
    keyed, _ = order_dates(orders, days=validate_orders(orders))
    return keyed.select(*TABLES["dim_order_dates"].column_names)


def dates_without_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days without orders, keyed in the same sequence as the order dates."""
    src = read_shop_sources(spark, folder)
    orders = src.orders.select("order_id", "order_purchase_timestamp", ORD)
    validate_orders(orders)
    _, empty = order_dates(orders)
    return empty.select(*TABLES["dates_without_sales"].column_names)


def dim_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with its status, keyed by extract position (fails on a repeated id)."""
    orders = _t(spark, folder, "shop_orders", ordinal=True)
    return guarded_positional_key(orders, "order_id", "id_order", dense=True).select(
        "id_order", "order_status")


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per person with the first-seen address, keyed in extract order."""
    people = persons(_t(spark, folder, "shop_customers", ordinal=True))
    return people.select("id_customer", F.col("customer_zip_code_prefix").cast("int")
                         .alias("customer_zip_code_prefix"), "customer_city", "customer_state")


def fct_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales combinations having a payment and a categorised product, keys and zero fills."""
    return _star(spark, folder).fct_sales()


def sales_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    """Sales combinations of orders without payments, unfilled."""
    return _star(spark, folder).sales_without_payment()


def sales_without_product(spark: SparkSession, folder: str) -> DataFrame:
    """Paid sales combinations without a categorised item, unfilled."""
    return _star(spark, folder).sales_without_product()


def fact_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales combination, unsplit and unfilled, with natural and surrogate keys."""
    return _star(spark, folder).fact_join()


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each of the ten tables, by group, from one build."""
    s = _star(spark, folder, materialize=True)
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(TABLES[name].group).alias("table_group"), F.lit(name).alias("table_name"), "rows")
        for name, df in s.tables.items()]
    return K.union_all(parts)


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order: keys, units, money and reviews without repeated measures."""
    return M.fct_orders(read_shop_sources(spark, folder))


def dim_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every address each person ordered from and when it applied."""
    return M.dim_customers_history(_t(spark, folder, "shop_orders", ordinal=True),
                                   _t(spark, folder, "shop_customers", ordinal=True))


# ------------------------------------------------------------------- checks

def source_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table that every source row reached, or why it dropped out."""
    return M.source_row_reconciliation(*[_t(spark, folder, f"shop_{name}") for name in (
        "orders", "order_payments", "order_items", "products", "order_reviews")])


PRIMARY_KEYS = (
    ("shop_orders", "order_id"),
    ("shop_products", "product_id"),
    ("shop_customers", "customer_id"),
    ("shop_order_reviews", "review_id"),
)

FOREIGN_KEYS = (
    ("shop_order_items", "order_id", "shop_orders", "order_id"),
    ("shop_order_payments", "order_id", "shop_orders", "order_id"),
    ("shop_order_reviews", "order_id", "shop_orders", "order_id"),
    ("shop_order_items", "product_id", "shop_products", "product_id"),
    ("shop_orders", "customer_id", "shop_customers", "customer_id"),
)


def primary_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null or repeated values of each extract table's declared key."""
    return K.union_all([K.primary_key_violations(_t(spark, folder, t), k, t)
                         for t, k in PRIMARY_KEYS])


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null references without a parent row: orphan items, payments, reviews, orders."""
    return K.union_all([
        K.foreign_key_violations(_t(spark, folder, child), col, _t(spark, folder, parent),
                                 pcol, child)
        for child, col, parent, pcol in FOREIGN_KEYS])


def column_contract_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared NOT NULL, text length and INT range rules over the ten built tables."""
    return K.column_contract_report(_star(spark, folder, materialize=True).tables)


def split_invariants(spark: SparkSession, folder: str) -> DataFrame:
    """Whether sales ids and date ids each form exactly 1..N across their split tables."""
    s = _star(spark, folder, materialize=True)
    sales = K.key_family_invariant("sales", [s.fct_sales(), s.sales_without_payment(),
                                             s.sales_without_product()])
    dates = K.key_family_invariant("dates", [s.dim_order_dates(), s.dates_without_sales()])
    return sales.unionByName(dates)


# ------------------------------------------------------------------- loads

def warehouse_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load the ten built tables into an empty target (a fresh folder when none is given)."""
    target = target or scratch_path(spark, "warehouse")
    return load_warehouse(spark, _star(spark, folder, materialize=True).tables, target,
                          stage=False)


def warehouse_reload(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Load twice into one target and report the second run, which must change nothing."""
    target = target or scratch_path(spark, "warehouse")
    tables = _star(spark, folder, materialize=True).tables
    load_warehouse(spark, tables, target, stage=False)
    return load_warehouse(spark, tables, target, stage=False)


def warehouse_load_restart(spark: SparkSession, folder: str, target: str | None = None
                           ) -> DataFrame:
    """A load stopped after four tables, then run again in full; reports the second run."""
    target = target or scratch_path(spark, "warehouse")
    tables = _star(spark, folder, materialize=True).tables
    load_warehouse(spark, tables, target, stop_after=4, stage=False)
    return load_warehouse(spark, tables, target, stage=False)


# ------------------------------------------------------------------- reports

def customer_address_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Persons whose records carry several addresses, with the address kept."""
    return R.customer_address_conflicts(_t(spark, folder, "shop_customers", ordinal=True))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that arrived after orders purchased later, and by how much they lag."""
    return R.late_arrivals(_t(spark, folder, "shop_orders", ordinal=True))


def monthly_order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per purchase month: orders, item rows, item value and freight."""
    return R.monthly_order_revenue(_t(spark, folder, "shop_orders"),
                                   _t(spark, folder, "shop_order_items"))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per payment type: payments, paying orders, value and share of paying orders."""
    return R.payment_type_mix(_t(spark, folder, "shop_orders"),
                              _t(spark, folder, "shop_order_payments"))


def category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per category label: units, orders, revenue and freight."""
    return R.category_revenue(_t(spark, folder, "shop_orders"),
                              _t(spark, folder, "shop_order_items"),
                              _t(spark, folder, "shop_products"))


def delivery_delay_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: delivered orders, mean days to delivery, late share."""
    return R.delivery_delay_by_state(_t(spark, folder, "shop_orders"),
                                     _t(spark, folder, "shop_customers"))


def review_score_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: reviews, mean score and share of low scores."""
    return R.review_score_by_state(_t(spark, folder, "shop_orders"),
                                   _t(spark, folder, "shop_customers"),
                                   _t(spark, folder, "shop_order_reviews"))


def repeat_customer_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Persons with orders, persons with two or more, and the repeat share."""
    return R.repeat_customer_rate(_t(spark, folder, "shop_orders"),
                                  _t(spark, folder, "shop_customers"))


def sales_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: orders, persons and item value of the sales fact, each item once."""
    return R.sales_by_customer_state(
        _t(spark, folder, "shop_orders"), _t(spark, folder, "shop_order_items"),
        _t(spark, folder, "shop_order_payments"), _t(spark, folder, "shop_products"),
        _t(spark, folder, "shop_customers", ordinal=True))


def top_products_by_units(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with most item rows, with their revenue."""
    return R.top_products_by_units(_t(spark, folder, "shop_orders"),
                                   _t(spark, folder, "shop_order_items"))


def fact_fanout_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: payments, categorised items, reviews, combinations, destination."""
    return R.fact_fanout_per_order(_t(spark, folder, "shop_orders"),
                                   _t(spark, folder, "shop_order_payments"),
                                   _t(spark, folder, "shop_order_items"),
                                   _t(spark, folder, "shop_products"),
                                   _t(spark, folder, "shop_order_reviews"))


def approx_distinct_persons_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer state: estimated distinct persons (within 5%)."""
    return R.approx_distinct_persons_by_state(_t(spark, folder, "shop_customers"))


def approx_price_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Per category: item rows and estimated median and 90th-percentile price."""
    return R.approx_price_quantiles_by_category(_t(spark, folder, "shop_order_items"),
                                                _t(spark, folder, "shop_products"))


def seller_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: orders, units, revenue, late share and mean review score."""
    return R.seller_scorecard(_t(spark, folder, "shop_orders"),
                              _t(spark, folder, "shop_order_items"),
                              _t(spark, folder, "shop_order_reviews"))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought in one order, with their lift over chance."""
    return R.bought_together(_t(spark, folder, "shop_orders"),
                             _t(spark, folder, "shop_order_items"))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of first purchase: the persons who order again in each later month."""
    return R.customer_cohort_retention(_t(spark, folder, "shop_orders"),
                                       _t(spark, folder, "shop_customers"))


# ------------------------------------------------------------------- along time

def product_price_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Each sold unit's price beside the price its product last sold for."""
    units = C.exact_distinct(_t(spark, folder, "shop_order_items"))
    sold = units.join(_t(spark, folder, "shop_orders").select(
        "order_id", F.col("order_purchase_timestamp").alias("sold_at")), "order_id")
    return TL.with_last_before(sold.select("order_id", "order_item_id", "product_id", "price", "sold_at"),
                               "product_id", "sold_at", "price", "last_sold_at", "last_price")


def orders_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller: the most orders under way at the same time, and when that was.

    An order is under way from its purchase to its delivery or, while that is open, to the promised date.
    """
    orders = _t(spark, folder, "shop_orders").select(
        "order_id", F.col("order_purchase_timestamp").alias("placed"),
        F.coalesce("order_delivered_customer_date", "order_estimated_delivery_date").alias("done"))
    served = _t(spark, folder, "shop_order_items").select("order_id", "seller_id").distinct()
    return TL.most_at_once(served.join(orders, "order_id"), "seller_id", "placed", "done").select(
        "seller_id", F.col("peak").cast("long").alias("peak_orders"), "peak_start", "peak_end")


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of each user, separated by more than 30 minutes without an event."""
    events = _t(spark, folder, "events").distinct().withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    bought = F.coalesce((F.col("event_type") == "purchase").cast("long"), F.lit(0))
    return TL.sessions(events, "user_id", "ts", 30 * 60, {"events": F.lit(1), "purchases": bought})


def event_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """How far each user gets from viewing through clicking to purchasing within a day."""
    events = _t(spark, folder, "events").withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    return TL.funnel(events, "user_id", "ts", "event_type", ["view", "click", "purchase"], 24 * 3600)


# ------------------------------------------------------------------- kept or iterated results

def revenue_rollup(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Revenue and buyers by state, category and month with every subtotal, stored per month."""
    store = store or scratch_path(spark, "revenue")
    RU.store_months(RU.monthly_revenue(read_shop_sources(spark, folder)), store)
    return RU.revenue_totals(spark, store)


def product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """How central each product is among purchases made together."""
    return centrality(bought_together(spark, folder), "product_a", "product_b", "orders_both").select(
        F.col("node").alias("product_id"), F.col("partners").cast("long").alias("partners"), "score")


def clustered_sales(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the sales fact clustered by purchase date and product; reports each file's ranges."""
    target = target or scratch_path(spark, "clustered-sales")
    star = _star(spark, folder)
    dates = star.dim_order_dates().select("orders_date_id", "order_purchase_date")
    CL.write_clustered(star.fct_sales().join(dates, "orders_date_id", "left"), target)
    return CL.file_ranges(spark, target)
