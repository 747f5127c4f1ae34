"""Adding a new extract of orders, payments, items and reviews to a loaded warehouse.

Warehouse tables keep only surrogate keys, so a load that is meant to be continued also keeps
key maps beside the tables (``<target>/_keys/orders``, ``persons``, ``products``: natural key
to surrogate key). A later extract then continues every sequence from its loaded maximum:

* ``id_order``: the new orders in extract order, after the largest loaded id;
* ``orders_date_id``: the new orders by day and extract order, together with the empty days
  of any calendar year the new orders reach beyond the loaded calendar, after the largest id;
* ``id_customer``: persons not yet loaded, by first appearance; known persons keep theirs;
* ``payment_type_id``: types not yet loaded, by first appearance;
* ``id_sales``: the new orders' sales combinations, ordered as in a full build.

* ``id_product``: products not yet loaded, with and without a category, each in extract order.

Loaded rows never change: a day that gets its first order from the new extract stays in
``dates_without_sales`` under its old id, and payments, items and reviews of orders loaded earlier
are kept in tables of their own (:func:`late_rows`). Those that come before their order wait in
tables of their own too (:func:`waiting_rows`) and are loaded with the batch that brings the order.

A batch is prepared in full, keys included, before anything reaches the warehouse, and then
published table by table. Started again under its name after a stop, it publishes what is missing
from the same prepared rows.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_range
from ..operators.keys import DuplicateKeyError, positional_key
from ..session import stage_table
from ..sources.tables import ORD, ShopSources
from .checks import keys_already_present
from .load import (
    STATUS_SCHEMA,
    conform,
    load_table,
    load_warehouse,
    read_warehouse,
    table_location,
)
from .schema import LOAD_ORDER, TABLES
from .warehouse import (
    StarSchema,
    customer_keys,
    if_small,
    order_dates,
    persons,
    products_split,
    sales_combinations,
    validate_sources,
)

KEY_MAPS = {
    "orders": ("order_id", "id_order"),
    "persons": ("customer_unique_id", "id_customer"),
    "products": ("product_id", "id_product"),
    "unnamed_products": ("product_id", "id_product"),
}
LATE_TABLES = ("payments", "items", "reviews")
BATCH_SCHEMA = "batch string, folder string"


def key_map_location(target: str, name: str) -> str:
    return f"{target.rstrip('/')}/_keys/{name}"


def _batches(target: str) -> str:
    """The table of prepared batches: their names (null for the first load) and the folders that
    hold their rows."""
    return f"{target.rstrip('/')}/_batches/prepared"


def _key_maps(star: StarSchema) -> dict[str, DataFrame]:
    frames = {"orders": star.orders_base, "persons": star.persons,
              "products": star.products_keyed, "unnamed_products": star.products_unnamed}
    return {name: frames[name].select(*columns) for name, columns in KEY_MAPS.items()}


def _holds(spark: SparkSession, location: str, rows: DataFrame, key: str) -> bool:
    """Whether ``rows`` were appended to the table before; an append takes all rows or none."""
    return not keys_already_present(rows.select(key), key, spark.read.parquet(location)).isEmpty()


def _publish_key_maps(spark: SparkSession, maps: dict[str, DataFrame], target: str) -> None:
    """Append the natural-to-surrogate key maps beside the warehouse tables, each one once."""
    for name, rows in maps.items():
        location = key_map_location(target, name)
        spark.createDataFrame([], rows.schema).write.mode("ignore").parquet(location)
        if not _holds(spark, location, rows, KEY_MAPS[name][1]):
            rows.write.mode("append").parquet(location)


def _folders(spark: SparkSession, target: str) -> DataFrame:
    spark.createDataFrame([], BATCH_SCHEMA).write.mode("ignore").parquet(_batches(target))
    return spark.read.parquet(_batches(target))


def _rows_of(rows: DataFrame, ids: DataFrame, n: int) -> DataFrame:
    """The ``rows`` whose ``order_id``, null too, is one of the ``n`` in ``ids``."""
    found = rows.join(if_small(ids.select(F.col("order_id").alias("_id")), n),
                      F.col("order_id").eqNullSafe(F.col("_id")), "left_semi")
    return found.select("order_id", *[c for c in rows.columns if c != "order_id"])


def _keep_aside(new: ShopSources, loaded: DataFrame, folder: str, first: dict[str, int]) -> None:
    """Write the rows of orders in ``loaded``, and those of orders that are not known yet.

    The latter are numbered from ``first`` on, so that all waiting rows stay in order of arrival.
    Such orders are few as a rule, so they are looked for by their ids alone: whole rows stay in place.
    """
    tables = {name: getattr(new, name) for name in LATE_TABLES}
    ids = reduce(DataFrame.union, [rows.select("order_id") for rows in tables.values()]).distinct()
    known = new.orders.select("order_id", F.lit(False).alias("_late")).union(
        loaded.select("order_id", F.lit(True)))
    found = stage_table(ids.join(known, "order_id", "left").where("_late IS NULL OR _late").distinct(), "aside")
    late, waiting = found.where("_late"), found.where("_late IS NULL")
    n_late, n_waiting = late.count(), waiting.count()
    for name, rows in tables.items():
        _rows_of(rows.drop(ORD), late, n_late).write.parquet(f"{folder}/late_{name}")
        _rows_of(rows.withColumn(ORD, F.col(ORD) + first[name]), waiting, n_waiting).write.parquet(
            f"{folder}/waiting_{name}")


def _with_waiting(spark: SparkSession, target: str,
                  new: ShopSources) -> tuple[ShopSources, dict[str, int]]:
    """``new`` with the rows that waited for its orders ahead of its own, and the number after
    the last waiting row of each table."""
    joined, after = {}, {}
    for name in LATE_TABLES:
        waiting, rows = waiting_rows(spark, target, name), getattr(new, name)
        last = waiting.agg(F.max(ORD)).first()[0]
        after[name] = 0 if last is None else last + 1
        if last is not None:
            joined[name] = rows.withColumn(ORD, F.col(ORD) + after[name]).unionByName(
                waiting.join(new.orders, "order_id", "left_semi"), allowMissingColumns=True)
    return replace(new, **joined), after


def load_continuable(spark: SparkSession, star: StarSchema, target: str, stage: bool = True) -> DataFrame:
    """:func:`load_warehouse` plus what a later incremental load continues from: the key maps, and
    the payments, items and reviews whose order is still to come. ``stage=False``: ``star`` is
    materialised."""
    if _folders(spark, target).where("batch IS NULL").isEmpty():
        folder = f"{target.rstrip('/')}/_batches/{uuid.uuid4().hex}"
        nothing = star.sources.orders.select("order_id").where(F.lit(False))
        _keep_aside(star.sources, nothing, folder, dict.fromkeys(LATE_TABLES, 0))
        spark.createDataFrame([(None, folder)], BATCH_SCHEMA).write.mode("append").parquet(
            _batches(target))
    _publish_key_maps(spark, _key_maps(star), target)
    return load_warehouse(spark, star.tables, target, stage=stage)


def _loaded_maxima(spark: SparkSession, target: str) -> dict[str, object]:
    wh = read_warehouse(spark, target)
    parts = [
        wh["dim_orders"].select(F.lit("id_order").alias("k"), F.col("id_order").alias("v")),
        wh["dim_customers"].select(F.lit("id_customer"), F.col("id_customer")),
        wh["dim_order_payments"].select(F.lit("payment_type_id"), F.col("payment_type_id")),
        wh["dim_products"].select(F.lit("id_product"), F.col("id_product")),
        wh["products_without_name"].select(F.lit("unnamed"), F.col("id_product")),
    ]
    for t in ("dim_order_dates", "dates_without_sales"):
        parts.append(wh[t].select(F.lit("orders_date_id"), F.col("orders_date_id")))
        parts.append(wh[t].select(F.lit("calendar_end"),
                                  F.unix_date("order_purchase_date").cast("long")))
    for t in ("fct_sales", "sales_without_payment", "sales_without_product"):
        parts.append(wh[t].select(F.lit("id_sales"), F.col("id_sales")))
    union = parts[0]
    for p in parts[1:]:
        union = union.union(p)
    found = {r["k"]: r["m"] for r in union.groupBy("k").agg(F.max("v").alias("m")).collect()}
    return {k: found.get(k) for k in ("id_order", "id_customer", "payment_type_id", "id_product", "unnamed",
                                      "orders_date_id", "calendar_end", "id_sales")}


def _continued(spark: SparkSession, target: str, new: ShopSources) -> StarSchema:
    """The ten tables of ``new`` alone, with every key continued from the loaded ones."""
    orders = new.orders.select("order_id", "customer_id", "order_status",
                               "order_purchase_timestamp", ORD)
    known = {name: spark.read.parquet(key_map_location(target, name)) for name in KEY_MAPS}
    has_category = F.col("product_category_name").isNotNull()
    named = new.products.where(has_category).join(known["products"], "product_id", "left_anti")
    unnamed = new.products.where(~has_category).join(
        known["products"].union(known["unnamed_products"]), "product_id", "left_anti")
    products = named.unionByName(unnamed)
    validate_sources(orders, products, new.payments)
    again = orders.join(known["orders"], "order_id", "left_semi").count()
    if again:
        raise DuplicateKeyError("order_id", again, "orders already loaded")
    top = _loaded_maxima(spark, target)

    def after(df: DataFrame, key: str, last: str) -> DataFrame:
        return stage_table(df.withColumn(key, F.col(key) + F.lit(top[last] or 0)), "incr")

    orders_base = orders.withColumn(
        "id_order", (F.col(ORD) + 1 + F.lit(top["id_order"] or 0)).cast("long"))
    calendar = None
    if top["calendar_end"] is not None:
        # Days after the loaded calendar, through 31 December of the last new purchase year.
        bounds = orders.agg(F.max(F.year("order_purchase_timestamp")).alias("y")).select(
            F.date_add(F.date_from_unix_date(F.lit(top["calendar_end"]).cast("int")), 1)
            .alias("start"), F.make_date("y", F.lit(12), F.lit(31)).alias("stop"))
        calendar = date_range(bounds, "start", "stop", "order_purchase_date")
    dated, empty_days = order_dates(orders_base, calendar, base=top["orders_date_id"] or 0)
    dated, empty_days = stage_table(dated, "incr"), stage_table(empty_days, "incr")

    fresh, fresh_unnamed = products_split(products)
    fresh = after(fresh, "id_product", "id_product")
    fresh_unnamed = after(fresh_unnamed, "id_product", "unnamed")

    seen = known["persons"].select(F.col("customer_unique_id").alias("_uid"))
    people = after(persons(new.customers.join(
        seen, F.col("customer_unique_id").eqNullSafe(F.col("_uid")), "left_anti")),
        "id_customer", "id_customer")
    record_keys = customer_keys(new.customers, known["persons"].unionByName(
        people.select("customer_unique_id", "id_customer")))

    loaded_types = read_warehouse(spark, target)["dim_order_payments"]
    type_firsts = new.payments.groupBy("payment_type").agg(F.min(ORD).alias("_first"))
    new_types = type_firsts.join(loaded_types, type_firsts["payment_type"].eqNullSafe(
        loaded_types["payment_type"]), "left_anti")
    new_types = after(positional_key(new_types, "payment_type_id", position="_first").select(
        "payment_type_id", "payment_type"), "payment_type_id", "payment_type_id")

    combos = stage_table(sales_combinations(
        dated, record_keys, new.payments, loaded_types.unionByName(new_types), new.items,
        known["products"].unionByName(fresh.select("product_id", "id_product")), new.reviews,
        first_id=(top["id_sales"] or 0) + 1,
        order_rows=orders.select("order_id", "customer_id", ORD)), "incr")
    return StarSchema(
        orders_base=orders_base, orders_dated=dated, products_keyed=fresh,
        products_unnamed=fresh_unnamed, payment_types=new_types, persons=people,
        customer_keys=record_keys, empty_days=empty_days, combinations=combos,
        sources=new)


def _prepared(spark: SparkSession, target: str, new: ShopSources, batch: str) -> str:
    """The folder with all rows of ``batch``, written now unless an earlier start has done so."""
    found = _folders(spark, target).where(F.col("batch") == batch).first()
    if found:
        return found["folder"]
    complete, waiting_from = _with_waiting(spark, target, new)
    star = _continued(spark, target, complete)
    folder = f"{target.rstrip('/')}/_batches/{uuid.uuid4().hex}"
    for name, rows in star.tables.items():
        conform(rows, TABLES[name]).write.parquet(f"{folder}/{name}")
    for name, rows in _key_maps(star).items():
        rows.write.parquet(f"{folder}/keys_{name}")
    loaded = spark.read.parquet(key_map_location(target, "orders")).select("order_id")
    _keep_aside(new, loaded, folder, waiting_from)
    spark.createDataFrame([(batch, folder)], BATCH_SCHEMA).write.mode("append").parquet(
        _batches(target))
    return folder


def incremental_load(spark: SparkSession, target: str, new: ShopSources, batch: str) -> DataFrame:
    """Append ``new`` to the warehouse at ``target``; returns (table_name, status, rows).

    ``new.orders``, ``payments``, ``items`` and ``reviews`` hold the new extract (each with
    ``_ord``); ``new.customers`` holds the customer records of the new orders, ``new.products``
    all products or the new ones. ``batch`` names the extract: started again under the same name,
    the load goes on where it stopped. Fails if another batch has loaded one of the orders. Late
    rows are reported as ``late_<table>``, rows of unknown orders as ``waiting_<table>``, both with
    status ``'kept'``.
    """
    folder = _prepared(spark, target, new, batch)
    _publish_key_maps(spark, {name: spark.read.parquet(f"{folder}/keys_{name}")
                              for name in KEY_MAPS}, target)
    report = []
    for name in LOAD_ORDER:
        rows, location = spark.read.parquet(f"{folder}/{name}"), table_location(target, name)
        status = "loaded" if _holds(spark, location, rows, TABLES[name].key) else load_table(
            spark, name, rows, target, stage=False)
        report.append((name, status, spark.read.parquet(location).count()))
    for name in (f"{kind}_{table}" for kind in ("late", "waiting") for table in LATE_TABLES):
        if kept := spark.read.parquet(f"{folder}/{name}").count():
            report.append((name, "kept", kept))
    return spark.createDataFrame(report, STATUS_SCHEMA)


def late_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """``payments``, ``items`` or ``reviews`` that came after their order had been loaded."""
    return _kept(spark, target, f"late_{name}")


def waiting_rows(spark: SparkSession, target: str, name: str) -> DataFrame:
    """``payments``, ``items`` or ``reviews`` whose order has not been loaded, ``_ord`` by arrival."""
    loaded = spark.read.parquet(key_map_location(target, "orders")).select("order_id")
    return _kept(spark, target, f"waiting_{name}").join(loaded, "order_id", "left_anti")


def _kept(spark: SparkSession, target: str, name: str) -> DataFrame:
    folders = [r["folder"] for r in spark.read.parquet(_batches(target)).collect()]
    return spark.read.parquet(*[f"{folder}/{name}" for folder in folders])
