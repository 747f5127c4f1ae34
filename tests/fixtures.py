"""A six-order shop extract small enough to check every warehouse row by hand.

Rows are listed in extract order; ``_ord`` is their position. The expected tables follow
from the rules of the build: row-order keys, a full-year calendar, order x payment x item x
review combinations.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.tables import ShopSources

TS = dt.datetime.fromisoformat
D = dt.date.fromisoformat

CUSTOMERS = [
    ("c1", "uB", "01310", "sao paulo", "SP"),
    ("c2", "uA", "20040", "rio de janeiro", "RJ"),
    ("c3", "uB", "13010", "campinas", "SP"),
    ("c4", "uC", "30110", "belo horizonte", "MG"),
    ("c5", "uD", "80010", "curitiba", "PR"),
    ("c6", "uA", "20040", "rio de janeiro", "RJ"),
]
ORDERS = [
    ("o1", "c1", "delivered", TS("2020-01-03 18:30:00")),
    ("o2", "c2", "delivered", TS("2020-01-01 09:00:00")),
    ("o3", "c3", "shipped", TS("2020-01-03 07:15:05")),
    ("o4", "c4", "canceled", TS("2020-02-29 23:59:59")),
    ("o5", "c5", "delivered", TS("2020-12-31 00:00:00")),
    ("o6", "c6", "created", TS("2020-01-05 12:00:00")),
]
PRODUCTS = [
    ("pZ", "toys", 10, 100, 1, 500.9, 20.0, 10.0, 15.0),
    ("pN", None, None, None, None, 300.0, None, 5.0, 5.0),
    ("pA", "books", 12, 80, 2, None, None, None, None),
    ("pU", "garden", 9, 50, 1, 1200.0, 40.0, 30.0, 20.0),
]
ITEMS = [
    ("o1", "pA", 30.0, 5.0),
    ("o1", "pZ", 70.0, 8.5),
    ("o2", "pZ", 70.0, 9.0),
    ("o2", "pN", 15.0, 2.0),
    ("o3", "pN", 15.0, 3.0),
    ("o4", "pA", 30.0, 4.0),
    ("o5", "pA", 29.9, 6.1),
]
PAYMENTS = [
    ("o2", "voucher", 1, 96.0),
    ("o1", "credit_card", 3, 100.0),
    ("o1", "voucher", 1, 13.5),
    ("o3", "boleto", 1, 18.0),
    ("o5", "credit_card", None, 36.0),
]
REVIEWS = [("o1", 5), ("o3", 1), ("o5", 4), ("o5", 2)]

SCHEMAS = {
    "customers": "customer_id string, customer_unique_id string, "
                 "customer_zip_code_prefix string, customer_city string, customer_state string",
    "orders": "order_id string, customer_id string, order_status string, "
              "order_purchase_timestamp timestamp_ntz",
    "products": "product_id string, product_category_name string, product_name_lenght int, "
                "product_description_lenght int, product_photos_qty int, "
                "product_weight_g double, product_length_cm double, product_height_cm double, "
                "product_width_cm double",
    "items": "order_id string, product_id string, price double, freight_value double",
    "payments": "order_id string, payment_type string, payment_installments int, "
                "payment_value double",
    "reviews": "order_id string, review_score int",
}


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Rows in extract order, with ``_ord`` = position."""
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)],
                                 f"{schema}, _ord bigint")


def sources(spark: SparkSession, **overrides: list[tuple]) -> ShopSources:
    rows = {"customers": CUSTOMERS, "orders": ORDERS, "products": PRODUCTS, "items": ITEMS,
            "payments": PAYMENTS, "reviews": REVIEWS, **overrides}
    return ShopSources(**{k: frame(spark, rows[k], SCHEMAS[k]) for k in SCHEMAS})


EXPECTED = {
    "dim_products": [
        (1, "toys", 500, 20, 10, 15),
        (2, "books", 0, 0, 0, 0),
        (3, "garden", 1200, 40, 30, 20),
    ],
    "products_without_name": [(1, None, 300.0, None, 5.0, 5.0)],
    "dim_order_payments": [(1, "voucher"), (2, "credit_card"), (3, "boleto")],
    "dim_customers": [
        (1, 1310, "sao paulo", "SP"),
        (2, 20040, "rio de janeiro", "RJ"),
        (3, 30110, "belo horizonte", "MG"),
        (4, 80010, "curitiba", "PR"),
    ],
    "dim_orders": [(1, "delivered"), (2, "delivered"), (3, "shipped"), (4, "canceled"),
                   (5, "delivered"), (6, "created")],
    "dim_order_dates": [
        (1, D("2020-01-01"), 1, 1, 2020, TS("2020-01-01 09:00:00"), "09:00:00"),
        (3, D("2020-01-03"), 3, 1, 2020, TS("2020-01-03 18:30:00"), "18:30:00"),
        (4, D("2020-01-03"), 3, 1, 2020, TS("2020-01-03 07:15:05"), "07:15:05"),
        (6, D("2020-01-05"), 5, 1, 2020, TS("2020-01-05 12:00:00"), "12:00:00"),
        (61, D("2020-02-29"), 29, 2, 2020, TS("2020-02-29 23:59:59"), "23:59:59"),
        (367, D("2020-12-31"), 31, 12, 2020, TS("2020-12-31 00:00:00"), "00:00:00"),
    ],
    "fct_sales": [
        (1, 1, 1, 3, 2, 100.0, 3, 70.0, 8.5, 1, 5),
        (2, 1, 1, 3, 2, 100.0, 3, 30.0, 5.0, 2, 5),
        (3, 1, 1, 3, 1, 13.5, 1, 70.0, 8.5, 1, 5),
        (4, 1, 1, 3, 1, 13.5, 1, 30.0, 5.0, 2, 5),
        (5, 2, 2, 1, 1, 96.0, 1, 70.0, 9.0, 1, 0),
        (8, 5, 4, 367, 2, 36.0, 0, 29.9, 6.1, 2, 4),
        (9, 5, 4, 367, 2, 36.0, 0, 29.9, 6.1, 2, 2),
    ],
    "sales_without_payment": [
        (7, 4, 3, 61, None, None, None, 30.0, 4.0, 2, None),
        (10, 6, 2, 6, None, None, None, None, None, None, None),
    ],
    "sales_without_product": [(6, 3, 1, 4, 3, 18.0, 1, None, None, None, 1)],
}


def expected_dates_without_sales() -> list[tuple]:
    """The other 361 days of 2020, taking the remaining keys 2..366 in date order."""
    used = {D("2020-01-01"), D("2020-01-03"), D("2020-01-05"), D("2020-02-29"),
            D("2020-12-31")}
    rows, key, day = [], 0, D("2020-01-01")
    while day.year == 2020:
        key += 2 if day == D("2020-01-03") else 1
        if day not in used:
            rows.append((key, day, day.day, day.month, day.year))
        day += dt.timedelta(days=1)
    return rows
