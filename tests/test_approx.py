"""Approximate reports stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import jobs
from starloom.sources.tables import read_shop_table


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_distinct_persons_within_five_percent(spark, folder):
    est = {r.customer_state: r.persons_estimate
           for r in jobs.approx_distinct_persons_by_state(spark, folder).collect()}
    exact = {r.customer_state: r.n for r in read_shop_table(spark, folder, "shop_customers")
             .groupBy("customer_state").agg(F.count_distinct("customer_unique_id").alias("n"))
             .collect()}
    assert est.keys() == exact.keys()
    for state, n in exact.items():
        assert abs(est[state] - n) <= 0.05 * n, state


def test_price_quantiles_within_two_percent(spark, folder):
    got = {r.product_category_name: r
           for r in jobs.approx_price_quantiles_by_category(spark, folder).collect()}
    items = read_shop_table(spark, folder, "shop_order_items").distinct()
    products = read_shop_table(spark, folder, "shop_products")
    prices = {}
    for r in items.join(products, "product_id").select("product_category_name",
                                                         "price").collect():
        prices.setdefault(r.product_category_name, []).append(r.price)
    assert got.keys() == prices.keys()
    for cat, ps in prices.items():
        ps.sort()
        assert got[cat].units == len(ps)
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            # smallest price p with at least q * units prices <= p
            exact = next(p for i, p in enumerate(ps) if i + 1 >= q * len(ps))
            assert abs(est - exact) <= 0.02 * abs(exact), (cat, q)
