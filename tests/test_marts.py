"""Order, customer and seller tables on hand-made rows whose results follow from reading them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starloom.plans import marts, reports

from .fixtures import ORDERS, TS, sources

JAN, FEB = dt.date(2020, 1, 1), dt.date(2020, 2, 1)


def rows(df) -> set[tuple]:
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_order_money_is_not_multiplied(spark):
    got = {r.id_order: r for r in marts.fct_orders(sources(spark)).collect()}
    assert len(got) == 6
    # o1 has two items, two payments and a review; o6 has nothing.
    assert tuple(got[1])[1:] == (1, 3, 2, Decimal("100.00"), Decimal("13.50"), Decimal("113.50"),
                                 Decimal("0.00"), 1, 5.0)
    assert tuple(got[6])[1:] == (2, 6, 0, 0, 0, 0, 0, 0, None)
    assert (got[5].reviews, got[5].mean_score, got[4].balance) == (2, 3.0, Decimal("-34.00"))


def test_customer_history_chains_addresses(spark):
    # Made-up orders of person uB: two addresses on one day, the first again a month later.
    orders = [*ORDERS, ("o7", "c1", "delivered", TS("2020-02-03 10:00:00")),
              ("o8", "c1", "delivered", TS("2020-02-04 10:00:00")), ("o9", None, "x", TS("2020-02-05"))]
    src = sources(spark, orders=orders)
    got = rows(marts.dim_customers_history(src.orders, src.customers))
    assert {r for r in got if r[0] == 1} == {
        (1, 1, 13010, "campinas", "SP", TS("2020-01-03 07:15:05"), TS("2020-01-03 18:30:00")),
        (1, 2, 1310, "sao paulo", "SP", TS("2020-01-03 18:30:00"), None)}
    assert {r[:2] for r in got} == {(1, 1), (1, 2), (2, 1), (3, 1), (4, 1)}


def test_customer_returns_to_an_address(spark):
    orders = [*ORDERS, ("o7", "c3", "delivered", TS("2020-01-09 10:00:00"))]
    src = sources(spark, orders=orders)
    got = sorted(r for r in rows(marts.dim_customers_history(src.orders, src.customers))
                 if r[0] == 1)
    assert [(r[1], r[3], r[6]) for r in got] == [
        (1, "campinas", TS("2020-01-03 18:30:00")), (2, "sao paulo", TS("2020-01-09 10:00:00")),
        (3, "campinas", None)]


def test_every_source_row_is_accounted_for(spark):
    src = sources(spark, items=[("o1", "pZ", 70.0, 1.0), ("o1", "pZ", 70.0, 1.0),
                                ("o1", "p?", 5.0, 1.0), ("o2", "pN", 15.0, 1.0),
                                ("o4", "pA", 30.0, 1.0), ("gone", "pA", 9.0, 1.0),
                                (None, "pA", 1.0, 1.0)])
    got = rows(marts.source_row_reconciliation(src.orders, src.payments, src.items, src.products,
                                               src.reviews))
    assert {r[1:] for r in got if r[0] == "shop_order_items"} == {
        ("fct_sales", 2, 140.0), ("unknown_product", 1, 5.0), ("unknown_order", 2, 10.0),
        ("product_without_category", 1, 15.0), ("sales_without_payment", 1, 30.0)}
    assert {r[1:] for r in got if r[0] == "shop_orders"} == {
        ("fct_sales", 1, None), ("sales_without_product", 3, None),
        ("sales_without_payment", 2, None)}


def test_seller_scores_count_a_review_once(spark):
    due, late = TS("2020-01-05"), TS("2020-01-06")
    orders = spark.createDataFrame([("o1", late), ("o2", due), ("o3", None)],
                                   "order_id string, order_delivered_carrier_date timestamp_ntz")
    items = spark.createDataFrame(
        [("o1", 1, "s1", due, 10.0), ("o1", 1, "s1", due, 10.0), ("o1", 2, "s1", due, 10.0),
         ("o2", 1, "s1", due, 5.0), ("o1", 3, "s2", late, 1.0), ("o3", 1, "s3", due, 2.0),
         ("gone", 1, "s4", due, 2.0)],
        "order_id string, order_item_id int, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double")
    reviews = spark.createDataFrame([("r1", "o1", 1), ("r2", "o2", 4), ("r2", "o2", 4)],
                                    "review_id string, order_id string, review_score int")
    assert rows(reports.seller_scorecard(orders, items, reviews)) == {
        ("s1", 2, 3, 25.0, 2 / 3, 2.5), ("s2", 1, 1, 1.0, 0.0, 1.0), ("s3", 1, 1, 2.0, None, None)}


def test_products_bought_together(spark):
    src = sources(spark)
    # o1 holds pA and pZ, o2 pZ and pN; five orders hold products.
    assert rows(reports.bought_together(src.orders, src.items)) == {
        ("pA", "pZ", 1, 3, 2, 5 / 6), ("pN", "pZ", 1, 2, 2, 5 / 4)}


def test_cohorts_shrink_from_everyone(spark):
    orders = [*ORDERS, ("o7", "c1", "created", TS("2020-02-01")),
              ("o8", "c3", "created", TS("2020-02-02"))]
    src = sources(spark, orders=orders)
    assert rows(reports.customer_cohort_retention(src.orders, src.customers)) == {
        (JAN, 0, 2, 2, 1.0), (JAN, 1, 1, 2, 0.5), (FEB, 0, 1, 1, 1.0),
        (dt.date(2020, 12, 1), 0, 1, 1, 1.0)}
