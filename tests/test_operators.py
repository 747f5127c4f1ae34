"""Cleaning, join and date operators on small rows, odd values included."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.functions import dates as D
from starloom.operators import cleaning as C
from starloom.operators.joins import equi_join, projected_join


def test_select_and_drop_check_names(spark):
    df = spark.createDataFrame([(1, "a", 2.0)], "id int, s string, x double")
    assert C.select_columns(df, ["x", "id"]).columns == ["x", "id"]
    assert C.drop_columns(df, "s").columns == ["id", "x"]
    with pytest.raises(ValueError, match="nope"):
        C.drop_columns(df, ["s", "nope"])
    with pytest.raises(ValueError, match="nope"):
        C.select_columns(df, ["nope"])


def test_missing_means_null_or_nan(spark):
    df = spark.createDataFrame([(1, None, ""), (2, float("nan"), " "), (3, 1.5, None)],
                               "id int, x double, s string")
    assert [r.id for r in C.filter_missing(df, "x").orderBy("id").collect()] == [1, 2]
    assert [r.id for r in C.drop_missing(df, "x").collect()] == [3]
    assert [r.id for r in C.filter_missing(df, "s").collect()] == [3]
    got = {(r.table_name, r.column_name): r.has_missing
           for r in C.any_missing(df, "t").collect()}
    assert got == {("t", "id"): False, ("t", "x"): True, ("t", "s"): True}
    empty = C.any_missing(df.limit(0), "t").collect()
    assert all(not r.has_missing for r in empty) and len(empty) == 3


def test_fill_and_cast_truncates_toward_zero(spark):
    df = spark.createDataFrame([(500.9,), (0.5,), (None,), (float("nan"),), (-2.7,)],
                               "w double")
    got = [r.w for r in C.fill_and_cast_int(df, "w").collect()]
    assert got == [500, 0, 0, 0, -2]


def test_quarantine_split_first_rule_wins(spark):
    df = spark.createDataFrame([(1, None, None), (2, 1, None), (3, 1, 1), (4, None, 1)],
                               "id int, a int, b int")
    valid, rejects = C.quarantine_split(df, [("a", "no_a"), ("b", "no_b")])
    assert [r.id for r in valid.collect()] == [3]
    assert sorted(r.id for r in rejects["no_a"].collect()) == [1, 4]
    assert [r.id for r in rejects["no_b"].collect()] == [2]
    clean_valid, clean_rejects = C.quarantine_split(valid, [("a", "no_a")])
    assert clean_valid.count() == 1 and clean_rejects["no_a"].count() == 0


def test_duplicates_count_null_as_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("A",)], "k string")
    assert C.duplicate_count(df, "t", "k").first().duplicates == 2
    assert C.duplicate_count(df.limit(0), "t", "k").first().duplicates == 0


def test_first_seen_and_keep_first(spark):
    df = spark.createDataFrame(
        [(0, "x", "1"), (1, None, "2"), (2, "x", "3"), (3, "y", None), (4, None, "5"),
         (5, "y", "6")], "_ord long, k string, v string").repartition(3)
    seen = {r.k: r.first_seen for r in C.distinct_first_seen(df, "k").collect()}
    assert seen == {"x": 1, None: 2, "y": 3}
    kept = {r.k: r.v for r in C.dedup_keep_first(df, "k").collect()}
    assert kept == {"x": "1", None: "2", "y": None}


def test_repeated_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    r = C.repeated_rows(df, "t").first()
    assert (r.rows, r.distinct_rows, r.repeated) == (3, 2, 1)


def test_equi_join_matches_null_keys_and_suffixes(spark):
    left = spark.createDataFrame([("k1", 1), (None, 2), ("k3", 3)], "k string, v int")
    right = spark.createDataFrame([("k1", 10), (None, 20), ("k2", 30)], "k string, v int")
    got = sorted(equi_join(left, right, "k", "left").collect(), key=lambda r: r.v_x)
    assert equi_join(left, right, "k", "left").columns == ["k", "v_x", "v_y"]
    assert [(r.k, r.v_x, r.v_y) for r in got] == [("k1", 1, 10), (None, 2, 20),
                                                  ("k3", 3, None)]
    outer = equi_join(left, right, "k", "outer").collect()
    assert sorted((r.k or "", r.v_x or 0, r.v_y or 0) for r in outer) == [
        ("", 2, 20), ("k1", 1, 10), ("k2", 0, 30), ("k3", 3, 0)]
    split = equi_join(left, right, "k", "left", right_skewed=True)
    assert sorted(split.collect(), key=lambda r: r.v_x) == got
    with pytest.raises(ValueError):
        projected_join(left, right, "k", "left", ["v"])


def test_time_of_day_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame(
            [(dt.datetime(2017, 10, 15, 0, 30),), (dt.datetime(2020, 1, 1, 9, 0, 0, 500000),)],
            "ts timestamp_ntz")
        out = D.split_timestamp(df, "ts", "d", "t", "dd", "mm", "yy").collect()
        assert [(r.d, r.t, r.dd, r.mm, r.yy) for r in out] == [
            (dt.date(2017, 10, 15), "00:30:00", 15, 10, 2017),
            (dt.date(2020, 1, 1), "09:00:00.5", 1, 1, 2020)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_strict_parse_fails_naming_the_column(spark):
    good = spark.createDataFrame([("a", "2023-02-28 10:00:00"), ("b", None)],
                                 "id string, ts string")
    out = D.strict_parse_timestamp(good, "ts").collect()
    assert out[0].ts == dt.datetime(2023, 2, 28, 10) and out[1].ts is None
    bad = spark.createDataFrame([("a", "2023-02-30 10:00:00")], "id string, ts string")
    with pytest.raises(Exception, match="ts"):
        D.strict_parse_timestamp(bad, "ts").collect()


def test_date_range_and_calendar(spark):
    bounds = spark.createDataFrame(
        [(dt.date(2020, 2, 27), dt.date(2020, 3, 1)), (dt.date(2020, 5, 2), dt.date(2020, 5, 1)),
         (dt.date(2021, 1, 1), dt.date(2021, 1, 1))], "s date, e date")
    days = sorted(r.day for r in D.date_range(bounds, "s", "e").collect())
    assert days == [dt.date(2020, 2, 27), dt.date(2020, 2, 28), dt.date(2020, 2, 29),
                    dt.date(2020, 3, 1), dt.date(2021, 1, 1)]
    ts = spark.createDataFrame([(dt.datetime(2019, 6, 1),), (dt.datetime(2020, 1, 2),)],
                               "t timestamp_ntz")
    assert D.full_year_calendar(ts, "t").count() == 365 + 366
    assert D.full_year_calendar(ts.limit(0), "t").count() == 0
    yb = D.year_bounds(ts.limit(0), "t").first()
    assert (yb.min_year, yb.max_year) == (None, None)


def test_required_column_fails_naming_it(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, s string")
    assert [r.s for r in df.filter("id = 1").select(D.required("s").alias("s")).collect()] == ["a"]
    with pytest.raises(Exception, match="column s holds a missing value"):
        df.select(D.required("s")).collect()
