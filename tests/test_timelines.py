"""Scans along time on hand-made rows, and one key spread over many days against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from starloom.operators.timelines import funnel, most_at_once, sessions, with_last_before

NOON = dt.datetime(2024, 3, 31, 12)


def at(hours: float) -> dt.datetime:
    return NOON + dt.timedelta(hours=hours)


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_last_before_skips_the_same_moment(spark):
    df = spark.createDataFrame(
        [("a", at(0), 5.0), ("a", at(0), 7.0), ("a", at(50), 6.0), ("a", at(50.5), 1.0), ("b", at(1), 2.0),
         (None, at(2), 3.0), ("a", None, 4.0)], "k string, at timestamp_ntz, price double")
    assert rows(with_last_before(df, "k", "at", "price", "then", "was")) == sorted([
        ("a", at(0), 5.0, None, None), ("a", at(0), 7.0, None, None), ("a", at(50), 6.0, at(0), 7.0),
        ("a", at(50.5), 1.0, at(50), 6.0), ("b", at(1), 2.0, None, None), (None, at(2), 3.0, None, None),
        ("a", None, 4.0, None, None)], key=repr)


def test_most_at_once(spark):
    spans = [("touching", 0, 1), ("touching", 1, 2), ("touching", 2, 80), ("nested", 0, 100), ("nested", 30, 60),
             ("nested", 31, 32), ("nested", 55, 90), ("twice", 0, 1), ("twice", 0, 1), ("twice", 5, 6), ("twice", 5, 6),
             ("never", 3, 3), ("never", 4, 2), ("open", 1, None), ("handover", 0, 5), ("handover", 1, 3),
             ("handover", 3, 4)]
    df = spark.createDataFrame([(k, at(a), None if b is None else at(b)) for k, a, b in spans],
                               "k string, a timestamp_ntz, b timestamp_ntz")
    assert rows(most_at_once(df, "k", "a", "b")) == sorted([
        ("touching", 1, at(0), at(80)), ("nested", 3, at(31), at(32)), ("twice", 2, at(0), at(1)),
        ("handover", 2, at(1), at(4))], key=repr)


def test_sessions_and_funnel_follow_a_loop(spark):
    rnd = random.Random(2)
    kinds = ["view", "click", "purchase", "other", None]
    events = [(rnd.choice([1, 1, 1, 2, None]), rnd.choice([None, *[at(rnd.randrange(4000) / 4)] * 20]), rnd.choice(kinds))
              for _ in range(900)]
    df = spark.createDataFrame(events, "u long, at timestamp_ntz, kind string").repartition(5)
    visits, reached = [], []
    for user in (1, 2):
        mine = sorted((t, k or "") for u, t, k in events if u == user and t)
        runs: list[list] = []
        for t, k in mine:
            if not runs or t - runs[-1][-1][0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append((t, k))
        visits += [(user, i, r[0][0], r[-1][0], len(r)) for i, r in enumerate(runs, 1)]
        day = dt.timedelta(hours=3)
        steps = {1: [t for t, k in mine if k == "view"]}
        steps[2] = [c for c, k in mine if k == "click" and any(v < c <= v + day for v in steps[1])]
        steps[3] = [p for p, k in mine if k == "purchase" and any(
            v < c < p <= v + day for v in steps[1] for c, kk in mine if kk == "click")]
        best = max(s for s in steps if steps[s])
        reached.append((user, best, min(steps[best])))
    assert rows(sessions(df, "u", "at", 1800, {"n": F.lit(1)})) == sorted(visits, key=repr)
    assert rows(funnel(df, "u", "at", "kind", ["view", "click", "purchase"], 3 * 3600)) == reached


def test_overlapping_attempts(spark):
    # The second view starts the attempt that succeeds; the first is too old by then.
    events = [("a", 0, "view"), ("a", 20, "view"), ("a", 21, "click"), ("a", 44, "purchase"), ("b", 0, "view"),
              ("b", 24, "click"), ("b", 24.5, "purchase"), ("c", 0, "click"), ("d", 1, "view"), ("d", 1, "click")]
    df = spark.createDataFrame([(u, at(h), k) for u, h, k in events], "u string, at timestamp_ntz, kind string")
    assert rows(funnel(df, "u", "at", "kind", ["view", "click", "purchase"], 86_400)) == [
        ("a", 3, at(44)), ("b", 2, at(24)), ("d", 1, at(1))]
    assert funnel(df.limit(0), "u", "at", "kind", ["view"], 1).count() == 0
