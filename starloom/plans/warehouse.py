"""Building the sales star schema from the shop extract.

Ten tables in three groups:

* dimensions: ``dim_customers``, ``dim_order_dates``, ``dim_orders``, ``dim_products``,
  ``dim_order_payments``;
* fact: ``fct_sales`` at order x payment x item x review grain;
* inconsistencies (quarantine): ``dates_without_sales``, ``sales_without_payment``,
  ``sales_without_product``, ``products_without_name``.

Surrogate keys are positions: ``id_order`` follows the extract's row order, ``id_product`` the
row order of categorised products, ``orders_date_id`` a full-year calendar in which each day
holds its orders (or one empty slot), and ``id_sales`` orders the sales combinations by
``id_order``, payment row, ``id_product``, item row, review row.

``id_sales`` is computed without sorting the fact: each order's combinations occupy one
contiguous run, whose start is a running total of per-order fan-out along ``id_order``; inside
the run a combination's offset follows from its payment, item and review indexes. Members are
numbered and joined on ``order_id``, so numbering and fan-out share one partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import time_of_day, year_bounds
from ..operators.cleaning import fill_zero_int
from ..operators.keys import (
    BLOCK_ROWS,
    DuplicateKeyError,
    MissingValueError,
    positional_key,
    running_total,
)
from ..session import stage_table
from ..sources.tables import ORD, ShopSources
from .schema import LOAD_ORDER, TABLES

SIZE_COLUMNS = ("product_weight_g", "product_length_cm", "product_height_cm",
                "product_width_cm")
PRODUCT_DROPPED = ("product_name_lenght", "product_description_lenght", "product_photos_qty")


# --------------------------------------------------------------------------- validation

#: Join sides known to have at most this many rows are sent to every executor.
BROADCAST_ROWS = 100_000


def if_small(df: DataFrame, rows: int | None) -> DataFrame:
    """``df`` marked for broadcasting if it is known to have few ``rows``."""
    return F.broadcast(df) if rows is not None and rows <= BROADCAST_ROWS else df


def _order_stats(orders: DataFrame) -> DataFrame:
    """Faults of the orders and, as ``size``, the days of their calendar of full years."""
    ts = F.col("order_purchase_timestamp")
    per_key = orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(ts.isNull()).alias("ts_nulls"),
        F.min(ts).alias("first"), F.max(ts).alias("last"))
    return per_key.agg(
        F.lit("orders").alias("t"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("dups"),
        F.coalesce(F.sum(F.when(F.col("order_id").isNull(), F.col("n"))), F.lit(0))
        .cast("long").alias("id_nulls"),
        F.coalesce(F.sum("ts_nulls"), F.lit(0)).cast("long").alias("ts_nulls"),
        F.coalesce((F.year(F.max("last")) - F.year(F.min("first")) + 1) * 366, F.lit(0))
        .cast("long").alias("size"))


def _product_stats(products: DataFrame) -> DataFrame:
    per_key = products.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.lit("products").alias("t"),
                       F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("dups"),
                       *[F.lit(0).cast("long").alias(c) for c in ("id_nulls", "ts_nulls", "size")])


def _payment_type_stats(payments: DataFrame) -> DataFrame:
    """As ``size``, the number of payment types."""
    return payments.groupBy("payment_type").count().agg(
        F.lit("payment types").alias("t"),
        *[F.lit(0).cast("long").alias(c) for c in ("dups", "id_nulls", "ts_nulls")],
        F.count(F.lit(1)).alias("size"))


def _raise_on(stats: dict[str, dict]) -> None:
    o, p = stats.get("orders"), stats.get("products")
    if o and o["id_nulls"]:
        raise MissingValueError("order_id", int(o["id_nulls"]), "orders")
    if o and o["dups"]:
        raise DuplicateKeyError("order_id", int(o["dups"]), "orders")
    if o and o["ts_nulls"]:
        raise MissingValueError("order_purchase_timestamp", int(o["ts_nulls"]), "orders")
    if p and p["dups"]:
        raise DuplicateKeyError("product_id", int(p["dups"]), "products")


def validate_orders(orders: DataFrame) -> int:
    """Fail, naming the column, on a null or repeated ``order_id`` or a null purchase time.

    One aggregate job: counts per ``order_id`` (partial aggregation first), then totals.
    Returns the most days that the orders' calendar can have.
    """
    stats = _order_stats(orders).first().asDict()
    _raise_on({"orders": stats})
    return stats["size"]


def validate_products(products: DataFrame) -> None:
    """Fail, naming the column and the surplus, when ``product_id`` repeats."""
    _raise_on({"products": _product_stats(products).first().asDict()})


def validate_sources(orders: DataFrame, products: DataFrame, payments: DataFrame
                     ) -> tuple[int, int]:
    """Both validations in one job (one-row aggregates unioned).

    Returns the most days that the calendar can have, and the number of payment types.
    """
    rows = (_order_stats(orders).unionByName(_product_stats(products))
            .unionByName(_payment_type_stats(payments)).collect())
    stats = {r["t"]: r.asDict() for r in rows}
    _raise_on(stats)
    return stats["orders"]["size"], stats["payment types"]["size"]


# --------------------------------------------------------------------------- dimensions

def products_split(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(keyed categorised products, keyed products without category), both with product_id.

    Each side is numbered 1..n over its own rows in source order.
    """
    base = products.drop(*[c for c in PRODUCT_DROPPED if c in products.columns])
    has_cat = F.col("product_category_name").isNotNull()
    named = positional_key(base.filter(has_cat), "id_product")
    for c in SIZE_COLUMNS:
        named = named.withColumn(c, fill_zero_int(base, c))
    unnamed = positional_key(base.filter(~has_cat), "id_product")
    return named, unnamed


def payment_types(payments: DataFrame) -> DataFrame:
    """(payment_type_id, payment_type): distinct types numbered by first appearance."""
    firsts = payments.groupBy("payment_type").agg(F.min(ORD).alias("_first"))
    return positional_key(firsts, "payment_type_id", position="_first").select(
        "payment_type_id", "payment_type")


def persons(customers: DataFrame) -> DataFrame:
    """(id_customer, customer_unique_id, address of the person's first row)."""
    firsts = customers.groupBy("customer_unique_id").agg(F.min(F.struct(
        ORD, "customer_zip_code_prefix", "customer_city", "customer_state")).alias("_f"))
    flat = firsts.select("customer_unique_id", "_f.*")
    return positional_key(flat, "id_customer")


def customer_keys(customers: DataFrame, people: DataFrame) -> DataFrame:
    """(customer_id, customer_unique_id, id_customer): the person's key for each record."""
    keys = people.select(F.col("customer_unique_id").alias("_uid"), "id_customer")
    return (customers.select("customer_id", "customer_unique_id")
            .join(keys, F.col("customer_unique_id").eqNullSafe(F.col("_uid")), "left")
            .drop("_uid"))


def order_dates(orders: DataFrame, calendar: DataFrame | None = None, base: int = 0,
                days: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(orders with ``orders_date_id`` and date parts, empty calendar days with their ids).

    Calendar: by default every day from 1 January of the first purchase year to 31 December
    of the last (a given ``calendar`` of ``order_purchase_date`` rows replaces it). Each
    calendar day holds its orders or one empty slot; days with orders outside the calendar
    hold just their orders. Slots are numbered ``base + 1``.. by day, then extract order.

    Per-day counts come from one aggregate; the calendar and its running slot totals are one
    row per day. Orders are numbered inside their day along ``_ord`` in bounded blocks, so one
    very busy day is still spread over many tasks. ``days``, the most days there can be (if
    known), lets a calendar of few days be broadcast instead of moving the orders by date.
    """
    ts = F.col("order_purchase_timestamp")
    dated = orders.withColumn("order_purchase_date", ts.cast("date"))
    per_day = dated.groupBy("order_purchase_date").agg(F.count(F.lit(1)).alias("_day_orders"))
    if calendar is None:
        bounds = year_bounds(per_day, "order_purchase_date")
        calendar = bounds.filter(F.col("min_year").isNotNull()).select(F.explode(F.sequence(
            F.make_date("min_year", F.lit(1), F.lit(1)),
            F.make_date("max_year", F.lit(12), F.lit(31)),
            F.expr("INTERVAL 1 DAY"))).alias("order_purchase_date"))
    slots = calendar.join(per_day, "order_purchase_date", "full")
    earlier = Window.orderBy("order_purchase_date").rowsBetween(Window.unboundedPreceding, -1)
    slot_count = F.greatest(F.coalesce(F.col("_day_orders"), F.lit(0)), F.lit(1))
    day_base = slots.select(
        "order_purchase_date", "_day_orders",
        (F.coalesce(F.sum(slot_count).over(earlier), F.lit(0)) + F.lit(base)).alias("_day_base"))

    in_day = running_total(dated, "_in_day", ORD, partition_by=["order_purchase_date"])
    keyed = (in_day.join(if_small(day_base.select("order_purchase_date", "_day_base"), days),
                         "order_purchase_date")
             .withColumn("orders_date_id", F.col("_day_base") + F.col("_in_day"))
             .drop("_day_base", "_in_day"))
    keyed = _with_date_parts(keyed).withColumn("order_purchase_time", time_of_day(ts))
    empty = (day_base.filter(F.col("_day_orders").isNull())
             .select((F.col("_day_base") + 1).alias("orders_date_id"), "order_purchase_date"))
    return keyed, _with_date_parts(empty)


def _with_date_parts(df: DataFrame) -> DataFrame:
    d = F.col("order_purchase_date")
    return (df.withColumn("order_purchase_day", F.dayofmonth(d))
            .withColumn("order_purchase_month", F.month(d))
            .withColumn("order_purchase_year", F.year(d)))


# --------------------------------------------------------------------------- fact

def _indexed(df: DataFrame, idx: str, *order: str) -> DataFrame:
    """0-based index of each row inside its order along ``order``, which replaces ``_ord``.

    The window needs the same partitioning as the joins that follow, so it adds no shuffle.
    """
    inside = Window.partitionBy("order_id").orderBy(*order)
    return df.withColumn(idx, F.row_number().over(inside) - 1).drop(ORD)


def _order_sizes(orders: DataFrame, **members: DataFrame) -> DataFrame:
    """``order_id``, ``_ord`` and the number of rows of each of ``members``, for every order.

    All ids go through one aggregate, so each table is shuffled once and none is joined.
    """
    ids = orders.select("order_id", ORD, *[F.lit(0).alias(name) for name in members])
    for name, rows in members.items():
        ids = ids.unionByName(rows.select(
            "order_id", F.lit(None).cast("long").alias(ORD),
            *[F.lit(int(name == other)).alias(other) for other in members]))
    return (ids.groupBy("order_id").agg(F.max(ORD).alias(ORD),
                                        *[F.sum(name).alias(name) for name in members])
            .where(F.col(ORD).isNotNull()))


def sales_combinations(orders_keyed: DataFrame, customer_keys: DataFrame,
                       payments: DataFrame, pay_types: DataFrame, items: DataFrame,
                       products_keyed: DataFrame, reviews: DataFrame,
                       block_rows: int = BLOCK_ROWS, first_id: int = 1,
                       order_rows: DataFrame | None = None) -> DataFrame:
    """All order x payment x item x review combinations with natural and surrogate keys.

    ``orders_keyed``: order_id, customer_id, id_order, orders_date_id, ``_ord``.
    ``customer_keys``: customer_id, customer_unique_id, id_customer.
    A kind an order lacks contributes one all-null member; rows of unknown orders and items
    of unknown or uncategorised products drop out. ``id_sales`` starts at ``first_id``.
    ``order_rows`` (the orders' ``order_id``, ``customer_id`` and ``_ord`` read directly from
    the source) saves recomputing the keyed orders where only ids and positions are needed.
    """
    pay = (payments.select("order_id", "payment_type", "payment_installments", "payment_value",
                           ORD)
           .join(pay_types.select(F.col("payment_type").alias("_pt"), "payment_type_id"),
                 F.col("payment_type").eqNullSafe(F.col("_pt")), "left")
           .drop("_pt", "payment_type"))
    itm = (items.select("order_id", "product_id", "price", "freight_value", ORD)
           .join(products_keyed.select("product_id", "id_product"), "product_id", "inner"))

    # Fan-out and run starts are computed on the bare (order_id, _ord) rows: a running total
    # reads its input twice, and the keyed orders carry the whole date-key plan.
    counts = _order_sizes(orders_keyed if order_rows is None else order_rows,
                          _n_pay=payments, _n_item=itm, _n_rev=reviews)
    i1 = F.greatest(F.col("_n_item"), F.lit(1))
    r1 = F.greatest(F.col("_n_rev"), F.lit(1))
    fanout = F.greatest(F.col("_n_pay"), F.lit(1)) * i1 * r1
    runs = running_total(counts, "_base", ORD, weight=fanout, inclusive=False,
                         block_rows=block_rows).drop(ORD)
    based = orders_keyed.join(runs, "order_id")

    # Customer keys join the narrow (order_id, customer_id) rows, so only those move by
    # customer_id; the wide keyed orders stay partitioned by order_id.
    cust = customer_keys.select(F.col("customer_id").alias("_cid"), "customer_unique_id",
                                "id_customer")
    order_cust = (orders_keyed.select("order_id", "customer_id") if order_rows is None
                  else order_rows.select("order_id", "customer_id"))
    order_cust = (order_cust.join(cust, F.col("customer_id").eqNullSafe(F.col("_cid")), "left")
                  .drop("_cid", "customer_id"))
    with_cust = based.join(order_cust, "order_id")

    combos = (with_cust
              .join(_indexed(pay, "_p_idx", ORD), "order_id", "left")
              .join(_indexed(itm, "_i_idx", "id_product", ORD), "order_id", "left")
              .join(_indexed(reviews.select("order_id", "review_score", ORD), "_r_idx", ORD),
                    "order_id", "left"))
    offset = ((F.coalesce("_p_idx", F.lit(0)) * i1 + F.coalesce("_i_idx", F.lit(0))) * r1
              + F.coalesce("_r_idx", F.lit(0)))
    return combos.select(
        (F.col("_base") + offset + 1 + F.lit(first_id - 1)).cast("long").alias("id_sales"),
        "order_id", "customer_id", "customer_unique_id", "id_order", "id_customer",
        "orders_date_id", "payment_type_id", "payment_value", "payment_installments",
        "product_id", "price", "freight_value", "id_product", "review_score",
        (F.col("_n_pay") > 0).alias("_has_payment"),
        (F.col("_n_item") > 0).alias("_has_product"),
    )


SALES_COLUMNS = list(TABLES["fct_sales"].column_names)


# --------------------------------------------------------------------------- the schema

@dataclass
class StarSchema:
    """All intermediates and the ten tables of one build, as DataFrames."""

    orders_base: DataFrame
    orders_dated: DataFrame
    products_keyed: DataFrame
    products_unnamed: DataFrame
    payment_types: DataFrame
    persons: DataFrame
    customer_keys: DataFrame
    empty_days: DataFrame
    combinations: DataFrame
    sources: ShopSources

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)()

    @property
    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in LOAD_ORDER}

    def groups(self) -> dict[str, dict[str, DataFrame]]:
        out: dict[str, dict[str, DataFrame]] = {}
        for name in LOAD_ORDER:
            out.setdefault(TABLES[name].group, {})[name] = self.table(name)
        return out

    # dimensions
    def dim_customers(self) -> DataFrame:
        return self.persons.select(
            "id_customer", F.col("customer_zip_code_prefix").cast("int")
            .alias("customer_zip_code_prefix"), "customer_city", "customer_state")

    def dim_order_dates(self) -> DataFrame:
        return self.orders_dated.select(*TABLES["dim_order_dates"].column_names)

    def dim_orders(self) -> DataFrame:
        return self.orders_base.select("id_order", "order_status")

    def dim_products(self) -> DataFrame:
        return self.products_keyed.select(*TABLES["dim_products"].column_names)

    def dim_order_payments(self) -> DataFrame:
        return self.payment_types

    # fact
    def fct_sales(self) -> DataFrame:
        c = self.combinations.filter(F.col("_has_payment") & F.col("_has_product"))
        return c.select(
            "id_sales", "id_order", "id_customer", "orders_date_id",
            F.coalesce("payment_type_id", F.lit(0)).cast("long").alias("payment_type_id"),
            "payment_value",
            F.coalesce("payment_installments", F.lit(0)).cast("int")
            .alias("payment_installments"),
            "price", "freight_value",
            F.coalesce("id_product", F.lit(0)).cast("long").alias("id_product"),
            F.coalesce("review_score", F.lit(0)).cast("int").alias("review_score"))

    # quarantine
    def dates_without_sales(self) -> DataFrame:
        return self.empty_days.select(*TABLES["dates_without_sales"].column_names)

    def sales_without_payment(self) -> DataFrame:
        return self.combinations.filter(~F.col("_has_payment")).select(*SALES_COLUMNS)

    def sales_without_product(self) -> DataFrame:
        return self.combinations.filter(
            F.col("_has_payment") & ~F.col("_has_product")).select(*SALES_COLUMNS)

    def products_without_name(self) -> DataFrame:
        return self.products_unnamed.select(*TABLES["products_without_name"].column_names)

    def fact_join(self) -> DataFrame:
        """The unsplit, unfilled combinations with natural keys."""
        return self.combinations.drop("_has_payment", "_has_product")


def _staged(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    return stage_table(df, "star")


def build_star_schema(src: ShopSources, validate: bool = True, materialize: bool = False,
                      block_rows: int = BLOCK_ROWS) -> StarSchema:
    """Plan the ten tables over one shared set of keys.

    With ``validate`` the orders and products are checked first, in one job that also finds
    whether the calendar and the payment types are few enough to broadcast. With
    ``materialize`` every table's rows are written once as Parquet below the checkpoint folder,
    so a run that reads all ten tables (a load, a report over all of them) computes them once,
    however often they are checked and read. Without it everything stays lazy.
    """
    keep = _staged if materialize else (lambda df: df)
    orders = src.orders.select("order_id", "customer_id", "order_status",
                               "order_purchase_timestamp", ORD)
    products = src.products
    days, types = (validate_sources(orders, products, src.payments) if validate
                   else (None, None))

    # The orders ordinal is dense (all rows, unique ids), so id_order is simply _ord + 1.
    orders_base = orders.withColumn("id_order", (F.col(ORD) + 1).cast("long"))
    dated, empty_days = order_dates(orders_base, days=days)
    dated, empty_days = keep(dated), keep(empty_days)

    products_keyed, products_unnamed = (keep(part) for part in products_split(products))
    pay_types = keep(payment_types(src.payments))
    people = keep(persons(src.customers))
    record_keys = customer_keys(src.customers, people)
    combos = keep(sales_combinations(dated, record_keys, src.payments,
                                     if_small(pay_types, types),
                                     src.items, products_keyed, src.reviews, block_rows,
                                     order_rows=orders.select("order_id", "customer_id", ORD)))
    return StarSchema(
        orders_base=dated if materialize else orders_base,
        orders_dated=dated,
        products_keyed=products_keyed,
        products_unnamed=products_unnamed,
        payment_types=pay_types,
        persons=people,
        customer_keys=record_keys,
        empty_days=empty_days,
        combinations=combos,
        sources=src,
    )
