"""Deliveries into the stored product tables, stopped at every step."""

from __future__ import annotations

import pytest

from starloom.operators.keys import DuplicateKeyError
from starloom.plans import product_catalog as P

from .fixtures import EXPECTED, SCHEMAS, frame, sources

CORRECTED = [
    ("pN", "games", None, None, None, 301.7, None, 5.0, 5.0),  # gets a category
    ("pA", "books", None, None, None, 450.0, 1.0, 2.0, 3.0),  # gets its sizes
    ("pX", None, None, None, None, 7.5, None, None, None),  # new, without a category
    ("pZ", None, None, None, None, 1.0, None, None, None),  # loses its category, which is kept
    ("pY", "garden", None, None, None, None, None, None, None),  # new
]
AFTER = {(1, "toys", 1, 0, 0, 0), (2, "books", 450, 1, 2, 3), (3, "garden", 1200, 40, 30, 20),
         (4, "games", 301, 0, 5, 5), (5, "garden", 0, 0, 0, 0)}


def tables(spark, target) -> tuple[set, set]:
    found = [[tuple(r) for r in read(spark, target).collect()] for read in (P.dim_products, P.products_without_name)]
    assert all(len(rows) == len(set(rows)) for rows in found)
    return set(found[0]), set(found[1])


@pytest.fixture()
def target(spark, scratch):
    P.load_products(spark, sources(spark).products, f"{scratch}/products")
    return f"{scratch}/products"


def test_changed_products_keep_their_keys(spark, target):
    before = set(EXPECTED["dim_products"]), set(EXPECTED["products_without_name"])
    assert tables(spark, target) == before
    P.update_products(spark, frame(spark, [], SCHEMAS["products"]), target)
    assert tables(spark, target) == before
    delivery = frame(spark, CORRECTED, SCHEMAS["products"])
    for _ in range(2):
        P.update_products(spark, delivery, target)
        assert tables(spark, target) == (AFTER, {(2, None, 7.5, None, None, None)})
    with pytest.raises(DuplicateKeyError):
        P.update_products(spark, delivery.unionByName(delivery), target)


@pytest.mark.parametrize("step", ["_store", "_publish"])
def test_a_stopped_update_shows_nothing_and_can_be_repeated(spark, target, monkeypatch, step):
    before = tables(spark, target)
    delivery = frame(spark, CORRECTED, SCHEMAS["products"])

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(P, step, stop)
        P.update_products(spark, delivery, target)
    assert tables(spark, target) == before
    # A reader that began before the update still finds its rows afterwards.
    early = P.dim_products(spark, target)
    P.update_products(spark, delivery, target)
    assert {tuple(r) for r in early.collect()} == before[0]
    assert tables(spark, target)[0] == AFTER


def test_two_updates_cannot_publish_one_version(spark, target):
    with pytest.raises(RuntimeError, match="another update"):
        P._publish(spark, target, 1, {})
