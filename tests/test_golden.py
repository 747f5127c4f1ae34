"""Every warehouse table of the six-order extract, row by row."""

from __future__ import annotations

import pytest

from starloom.plans.schema import TABLES
from starloom.plans.warehouse import build_star_schema

from .fixtures import EXPECTED, expected_dates_without_sales, sources


@pytest.fixture(scope="module")
def star(spark):
    return build_star_schema(sources(spark))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_table_rows(star, name):
    df = star.table(name)
    assert df.columns == TABLES[name].column_names
    assert rows(df) == sorted(EXPECTED[name])


def test_dates_without_sales(star):
    got = rows(star.dates_without_sales())
    assert len(got) == 361
    assert got == expected_dates_without_sales()


def test_table_types_match_declarations(star):
    for name, df in star.tables.items():
        assert [f.dataType for f in df.schema.fields] == [
            c.spark_type for c in TABLES[name].columns], name


def test_fact_join_is_union_of_sales_tables(star):
    joined = star.fact_join()
    ids = sorted(r["id_sales"] for r in joined.select("id_sales").collect())
    assert ids == list(range(1, 11))
    o2 = joined.filter("order_id = 'o2'").collect()
    assert [(r["product_id"], r["customer_unique_id"]) for r in o2] == [("pZ", "uA")]


def test_materialized_build_equals_lazy(spark, star):
    staged = build_star_schema(sources(spark), materialize=True)
    for name in EXPECTED:
        assert rows(staged.table(name)) == rows(star.table(name)), name
