"""Jobs on a four-order extract with orphans, repeated rows, nulls and ties; results follow from reading it."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.plans import jobs
from starloom.sources.tables import SHOP_SCHEMAS

TS, D = dt.datetime.fromisoformat, dt.date.fromisoformat
LIMIT = TS("2024-01-09 00:00:00")

EXTRACT = {
    "shop_customers": [("c1", "u1", "01000", "a", "SP"), ("c2", "u2", "02000", "b", "RJ"),
                       ("c3", "u1", "03000", "c", "SP"), ("c5", "u3", "04000", "d", "MG")],
    "shop_orders": [
        # Delivered three days on, after the promised date.
        ("o1", "c1", "delivered", TS("2024-01-02 10:00:00"), None, None, TS("2024-01-05 10:00:00"), TS("2024-01-04")),
        # Arrives after o1 though bought before; delivered on the promised date.
        ("o2", "c2", "delivered", TS("2024-01-01 00:00:00"), None, None, TS("2024-01-02 12:00:00"), TS("2024-01-02")),
        ("o3", "c3", "canceled", TS("2024-02-29 12:00:00"), None, None, None, TS("2024-03-10")),
        ("o4", "c?", "shipped", TS("2024-02-28 12:00:00"), None, None, None, TS("2024-03-10"))],
    "shop_products": [("p1", "toys", *[None] * 7), ("p2", None, *[None] * 7), ("p3", "toys", *[None] * 7),
                      ("p4", "books", *[None] * 7)],
    "shop_order_items": [
        ("o1", 1, "p1", "s1", LIMIT, 10.0, 1.0), ("o1", 1, "p1", "s1", LIMIT, 10.0, 1.0),
        ("o1", 2, "p1", "s1", LIMIT, 10.0, 1.0), ("o1", 3, "p2", "s1", LIMIT, 5.0, 0.5),
        ("o2", 1, "p3", "s2", LIMIT, 20.0, 2.0), ("o2", 2, "p2", "s2", LIMIT, 4.0, 0.0),
        ("o3", 1, "p?", "s1", LIMIT, 7.0, 0.0), ("o?", 1, "p1", "s1", LIMIT, 99.0, 9.0)],
    "shop_order_payments": [
        ("o1", 1, "card", 2, 21.0), ("o1", 1, "card", 2, 21.0), ("o1", 2, "voucher", None, 5.0),
        ("o3", 1, "card", 1, 7.0), ("o?", 1, "card", 1, 99.0)],
    "shop_order_reviews": [
        ("r1", "o1", 1, None, None, LIMIT, None), ("r1", "o1", 1, None, None, LIMIT, None),
        ("r2", "o1", 4, None, "ok", LIMIT, None), ("r1", "o2", 3, None, None, LIMIT, LIMIT),
        ("r3", "o?", 5, None, None, LIMIT, LIMIT)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("extract"))
    for name, rows in EXTRACT.items():
        spark.createDataFrame(rows, SHOP_SCHEMAS[name]).coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return path


EXPECTED = {
    "customer_address_conflicts": [("u1", 2, 2, "01000", "a", "SP")],
    "late_arrivals": [("o2", TS("2024-01-01 00:00:00"), TS("2024-01-02 10:00:00"), 34 * 3600),
                      ("o4", TS("2024-02-28 12:00:00"), TS("2024-02-29 12:00:00"), 24 * 3600)],
    # The first person ordered twice; the last customer record has no order.
    "surrogate_key_lookup": [("c1", "u1", 1), ("c2", "u2", 2), ("c3", "u1", 1), ("c5", "u3", 3)],
    "calendar_gap_fill": [(D("2024-01-01"), "o2"), (D("2024-01-02"), "o1"), (D("2024-02-28"), "o4"),
                          (D("2024-02-29"), "o3"),
                          *[(D("2024-01-01") + dt.timedelta(days=i), None) for i in range(366) if i not in (0, 1, 58, 59)]],
    "primary_key_check": [("shop_order_reviews", "r1", 3)],
    "foreign_key_check": [
        ("shop_order_items", "order_id", "o?", 1), ("shop_order_payments", "order_id", "o?", 1),
        ("shop_order_reviews", "order_id", "o?", 1), ("shop_order_items", "product_id", "p?", 1),
        ("shop_orders", "customer_id", "c?", 1)],
    # Rows sent twice multiply in the fact: three payments, items and reviews of o1.
    "fact_fanout_per_order": [("o1", 3, 3, 3, 27, "fct_sales"), ("o2", 0, 1, 1, 1, "sales_without_payment"),
                              ("o3", 1, 0, 0, 1, "sales_without_product"), ("o4", 0, 0, 0, 1, "sales_without_payment")],
    "split_invariants": [("sales", 30, 30, 1, 30, True), ("dates", 366, 366, 1, 366, True)],
    "monthly_order_revenue": [(D("2024-01-01"), 2, 5, 49.0, 4.5), (D("2024-02-01"), 2, 1, 7.0, 0.0)],
    "payment_type_mix": [("card", 2, 2, 28.0, 1.0), ("voucher", 1, 1, 5.0, 0.5)],
    "category_revenue": [("toys", 3, 2, 40.0, 4.0), (None, 2, 2, 9.0, 0.5)],
    "delivery_delay_by_state": [("SP", 1, 3.0, 1.0), ("RJ", 1, 1.5, 0.0)],
    "review_score_by_state": [("SP", 2, 2.5, 0.5), ("RJ", 1, 3.0, 0.0)],
    "repeat_customer_rate": [(2, 1, 0.5)],
    # p3 and the unknown product sold one unit each: the smaller id comes first.
    "top_products_by_units": [(1, "p1", 2, 20.0), (2, "p2", 2, 9.0), (3, "p3", 1, 20.0), (4, "p?", 1, 7.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job(spark, folder, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)


def test_null_profile_counts_every_column(spark, folder):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.source_null_profile(spark, folder).collect()}
    assert got == {(name, field): (len(rows), sum(r[i] is None for r in rows))
                   for name, rows in EXTRACT.items() for i, field in enumerate(SHOP_SCHEMAS[name].names)}
