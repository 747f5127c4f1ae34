"""Decisions on odd input: validation errors, clean input, unknown keys, skew invariance."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.operators.keys import DuplicateKeyError, MissingValueError
from starloom.plans.warehouse import build_star_schema

from .fixtures import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, PRODUCTS, REVIEWS, sources

TS = dt.datetime.fromisoformat


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repeated_order_id_fails_with_count(spark):
    with pytest.raises(DuplicateKeyError, match="order_id.*1 rows"):
        build_star_schema(sources(spark, orders=ORDERS + [ORDERS[0]]))


def test_null_order_id_or_timestamp_fails_naming_column(spark):
    with pytest.raises(MissingValueError, match="order_id"):
        build_star_schema(sources(spark, orders=ORDERS + [(None, "c1", "x", TS("2020-01-01"))]))
    with pytest.raises(MissingValueError, match="order_purchase_timestamp"):
        build_star_schema(sources(spark, orders=ORDERS + [("o9", "c1", "x", None)]))


def test_repeated_product_fails(spark):
    with pytest.raises(DuplicateKeyError, match="product_id"):
        build_star_schema(sources(spark, products=PRODUCTS + [PRODUCTS[-1]]))


def test_unknown_orders_and_products_drop_out(spark):
    base = build_star_schema(sources(spark))
    noisy = build_star_schema(sources(
        spark,
        items=ITEMS + [("o404", "pZ", 1.0, 1.0), ("o2", "p404", 1.0, 1.0)],
        payments=PAYMENTS + [("o404", "voucher", 1, 5.0)],
        reviews=REVIEWS + [("o404", 3)]))
    for name in ("fct_sales", "sales_without_payment", "sales_without_product"):
        assert rows(noisy.table(name)) == rows(base.table(name)), name


def test_unknown_customer_gives_null_id_customer(spark):
    star = build_star_schema(sources(spark, customers=CUSTOMERS[:4] + CUSTOMERS[5:]))
    o5 = [r for r in star.fct_sales().collect() if r.id_order == 5]
    assert o5 and all(r.id_customer is None for r in o5)


def test_null_payment_type_gets_a_key_and_joins(spark):
    pays = PAYMENTS + [("o6", None, 2, 7.0)]
    star = build_star_schema(sources(spark, payments=pays))
    assert rows(star.dim_order_payments()) == [(1, "voucher"), (2, "credit_card"),
                                               (3, "boleto"), (4, None)]
    assert all(r.id_order != 6 for r in star.sales_without_payment().collect())


def test_clean_input_gives_empty_quarantine_tables(spark):
    day = dt.date(2021, 1, 1)
    orders, items, pays, revs = [], [], [], []
    while day.year == 2021:
        oid = f"o{day.isoformat()}"
        orders.append((oid, "c1", "delivered", dt.datetime.combine(day, dt.time(12))))
        items.append((oid, "pZ", 10.0, 1.0))
        pays.append((oid, "voucher", 1, 11.0))
        revs.append((oid, 5))
        day += dt.timedelta(days=1)
    star = build_star_schema(sources(spark, orders=orders, items=items, payments=pays,
                                     reviews=revs, products=[PRODUCTS[0]]))
    for name in ("dates_without_sales", "sales_without_payment", "sales_without_product",
                 "products_without_name"):
        assert star.table(name).count() == 0, name
    assert star.fct_sales().count() == 365
    assert star.dim_order_dates().agg({"orders_date_id": "max"}).first()[0] == 365


def test_no_orders_gives_empty_order_tables(spark):
    star = build_star_schema(sources(spark, orders=[]))
    for name in ("dim_orders", "dim_order_dates", "dates_without_sales", "fct_sales",
                 "sales_without_payment", "sales_without_product"):
        assert star.table(name).count() == 0, name


def test_keys_do_not_depend_on_partitioning(spark):
    base = build_star_schema(sources(spark))
    for parts in (1, 3, 17):
        src = sources(spark)
        shuffled = type(src)(**{k: v.repartition(parts) for k, v in vars(src).items()})
        star = build_star_schema(shuffled)
        for name in ("fct_sales", "dim_order_dates", "dim_customers", "dim_products",
                     "dim_order_payments"):
            assert rows(star.table(name)) == rows(base.table(name)), (parts, name)


def test_sales_keys_do_not_depend_on_the_block_size(spark):
    """Numbering the orders' runs in blocks of two gives the same sales keys."""
    items = ITEMS + [("o1", "pZ", 70.0, 8.5), ("o1", "pA", 30.0, 5.0), ("o1", "pU", 1.0, 1.0)]
    reviews = REVIEWS + [("o1", 4), ("o1", 3)]
    plain = build_star_schema(sources(spark, items=items, reviews=reviews))
    blocked = build_star_schema(sources(spark, items=items, reviews=reviews), block_rows=2)
    for name in ("fct_sales", "sales_without_payment", "sales_without_product"):
        assert rows(blocked.table(name)) == rows(plain.table(name)), name
    ids = sorted(r.id_sales for r in blocked.fact_join().collect())
    assert ids == list(range(1, len(ids) + 1))
