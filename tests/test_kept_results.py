"""Monthly revenue that merges into totals, and centrality against a small dense calculation."""

from __future__ import annotations

import datetime as dt
import os
import random
from dataclasses import replace
from decimal import Decimal

import duckdb
import numpy as np

from starloom.operators.centrality import centrality
from starloom.plans.jobs import revenue_rollup
from starloom.plans.rollup import monthly_revenue, revenue_totals, store_months

from .fixtures import sources

EXACT = """
WITH homes AS (SELECT customer_unique_id, customer_state FROM (
                 SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY r) AS k
                 FROM (SELECT *, row_number() OVER () AS r FROM shop_customers)) WHERE k = 1),
items AS (SELECT h.customer_state, p.product_category_name, date_trunc('month', o.order_purchase_timestamp)::date AS month,
                 i.price::decimal(18, 2) AS price, h.customer_unique_id
          FROM (SELECT DISTINCT * FROM shop_order_items) i JOIN shop_orders o USING (order_id)
          JOIN shop_products p USING (product_id) LEFT JOIN shop_customers c USING (customer_id)
          LEFT JOIN homes h USING (customer_unique_id)
          WHERE p.product_category_name IS NOT NULL AND order_id IN (SELECT order_id FROM shop_order_payments))
SELECT concat_ws(',', CASE WHEN grouping(customer_state) = 0 THEN 'state' END,
                 CASE WHEN grouping(product_category_name) = 0 THEN 'category' END,
                 CASE WHEN grouping(month) = 0 THEN 'month' END) AS detail,
       customer_state, product_category_name, month, sum(price), count(DISTINCT customer_unique_id)
FROM items GROUP BY CUBE (customer_state, product_category_name, month)
"""


def test_totals_are_exact_and_persons_close(spark, data_dir, scratch):
    for name in ("odd", "sf0.01"):
        folder = os.path.join(data_dir, name)
        con = duckdb.connect()
        for t in ("customers", "orders", "products", "order_items", "order_payments"):
            con.execute(f"CREATE VIEW shop_{t} AS FROM read_parquet('{folder}/shop_{t}.parquet')")
        exact = {r[:4]: r[4:] for r in con.execute(EXACT).fetchall()}
        got = {tuple(r)[:4]: tuple(r)[4:] for r in revenue_rollup(spark, folder, f"{scratch}/{name}").collect()}
        assert got.keys() == exact.keys()
        for key, (value, persons) in exact.items():
            assert got[key][0] == value
            assert abs(got[key][1] - persons) <= 0.05 * persons, key


def test_a_new_month_leaves_the_others_alone(spark, scratch):
    store = f"{scratch}/revenue"
    src = sources(spark)
    first = replace(src, orders=src.orders.where("month(order_purchase_timestamp) = 1"))
    store_months(monthly_revenue(first), store)
    before = {f: os.path.getmtime(f"{store}/month=2020-01-01/{f}") for f in os.listdir(f"{store}/month=2020-01-01")}
    last = replace(src, orders=src.orders.where("month(order_purchase_timestamp) = 12"))
    for _ in range(2):
        store_months(monthly_revenue(last), store)
    assert before == {f: os.path.getmtime(f"{store}/month=2020-01-01/{f}") for f in before}
    got = {tuple(r) for r in revenue_totals(spark, store).where("detail IN ('', 'month', 'state')").collect()}
    # o1 (two items) and o2 in January, o5 in December; o3 and o4 lack an item or a payment.
    assert got == {("", None, None, None, Decimal("199.90"), 3.0),
                   ("month", None, None, dt.date(2020, 1, 1), Decimal("170.00"), 2.0),
                   ("month", None, None, dt.date(2020, 12, 1), Decimal("29.90"), 1.0),
                   ("state", "SP", None, None, Decimal("100.00"), 1.0), ("state", "RJ", None, None, Decimal("70.00"), 1.0),
                   ("state", "PR", None, None, Decimal("29.90"), 1.0)}


def test_centrality_solves_its_equations(spark):
    rnd = random.Random(4)
    # One hub, a ring, and a pair of its own.
    pairs = {(0, i): rnd.randint(1, 50) for i in range(1, 25)} | {(i, i + 1): 1 for i in range(1, 40)} | {(90, 91): 3}
    nodes = sorted({n for p in pairs for n in p})
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), x in pairs.items():
        w[nodes.index(a), nodes.index(b)] = w[nodes.index(b), nodes.index(a)] = x
    exact = np.linalg.solve(np.eye(len(nodes)) - 0.85 * w / w.sum(0), np.full(len(nodes), 0.15 / len(nodes)))
    df = spark.createDataFrame([(a, b, x) for (a, b), x in pairs.items()], "a long, b long, n long")
    got = {r.node: r for r in centrality(df, "a", "b", "n").collect()}
    assert [got[n].partners for n in nodes] == (w > 0).sum(0).tolist()
    assert np.allclose([got[n].score for n in nodes], exact, rtol=1e-4)
    assert centrality(df.limit(0), "a", "b", "n").count() == 0
