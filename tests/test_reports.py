"""Reports on hand-made rows whose results follow from reading them."""

from __future__ import annotations

import pytest

from starloom.functions.dates import seconds_between
from starloom.plans.reports import sales_by_customer_state
from starloom.session import checkpoint_root

from .fixtures import sources


def test_seconds_ignore_the_sessions_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = spark.sql("""SELECT timestamp_ntz'2017-10-15 00:30:00' AS a,
                                  timestamp_ntz'2017-10-15 02:30:00.5' AS b""").select(
            seconds_between("a", "b").alias("s"), seconds_between("b", "a").alias("t")).first()
        assert (float(got.s), float(got.t)) == (7200.5, -7200.5)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_sales_by_state_counts_each_item_once(spark):
    src = sources(spark)
    got = sales_by_customer_state(src.orders, src.items, src.payments, src.products, src.customers)
    # o1 has two payments and two items; o3 has no categorised item, o4 no payment.
    assert {tuple(r) for r in got.collect()} == {
        ("SP", 1, 1, 100.0), ("RJ", 1, 1, 70.0), ("PR", 1, 1, 29.9)}


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
