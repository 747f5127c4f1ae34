"""Plan shape: no Python in the hot path, scans pruned, no single-task window over data."""

from __future__ import annotations

import os
import re

import pytest

from starloom.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["fct_sales", "dim_order_dates", "dim_customers",
                                  "late_arrivals", "fact_join", "category_revenue"])
def test_no_python_udf(spark, folder, name):
    p = plan(getattr(jobs, name)(spark, folder))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scans_read_only_needed_columns(spark, folder):
    """The orders scan of the monthly report reads two of its eight columns."""
    text = plan(jobs.monthly_order_revenue(spark, folder))
    orders_scans = [s for s in re.findall(r"ReadSchema: struct<([^>]*)>", text)
                    if "order_purchase_timestamp" in s]
    assert orders_scans, text
    for s in orders_scans:
        assert "customer_id" not in s and "order_status" not in s


def test_windows_without_partition_only_over_aggregates(spark, folder):
    """A window with no PARTITION BY runs in one task, so it may only see a small aggregate
    (per-block totals, calendar days), never rows of the data itself."""
    df = jobs.fct_sales(spark, folder)
    df.write.format("noop").mode("overwrite").save()
    final = df._jdf.queryExecution().executedPlan().toString()
    for m in re.finditer(r"Window \[.*?\], \[\], \[", final):
        tail = final[m.end():m.end() + 2000]
        assert "HashAggregate" in tail or "Generate" in tail, tail[:500]
