"""Scans along time: values in force before a moment, most at once, visits, and ordered steps.

Each key's rows are looked at in the order of time. A key that holds a third of all rows (the best seller,
an automated account) must not end up in one task, so time is cut into days: a window inside each day and
one over the days' totals give what a single window over the whole key would. Rows of one moment are merged
before that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import clock_micros
from .keys import running_total

DAY_MICROS = 86_400_000_000


def _scan(moments: DataFrame, name: str, by: str, at: str, value: Column, how: str,
          inclusive: bool) -> DataFrame:
    """Add the sum or maximum of ``value`` over the key's earlier moments (``inclusive``: and this one).
    ``moments`` has one row per key and moment."""
    placed = moments.withColumn("_at", clock_micros(at))
    return running_total(placed, name, "_at", weight=value, partition_by=[by], inclusive=inclusive,
                         block_rows=DAY_MICROS, how=how).drop("_at")


def with_last_before(rows: DataFrame, by: str, at: str, value: str, last_at: str, last_value: str
                     ) -> DataFrame:
    """Add the latest moment strictly before ``at`` that has a row with the same ``by``, and the largest
    ``value`` at that moment; both null where nothing came before.

    Rows of one moment never serve each other. Rows with a null ``by`` or ``at`` get nulls.
    """
    moments = (rows.where(F.col(by).isNotNull() & F.col(at).isNotNull()).groupBy(by, at)
               .agg(F.max(value).alias("_value")))
    found = _scan(moments, "_last", by, at, F.struct(F.col(at).alias("at"), "_value"), "max", False)
    return rows.join(found.select(by, at, F.col("_last.at").alias(last_at),
                                  F.col("_last._value").alias(last_value)), [by, at], "left").select(
        *rows.columns, last_at, last_value)


def most_at_once(spans: DataFrame, by: str, start: str, end: str) -> DataFrame:
    """Per ``by``: ``peak``, the most spans open at one moment, ``peak_start``, the first moment with as
    many, and ``peak_end``, the next one with fewer.

    A span holds its start but not its end; one that ends where another starts doesn't overlap it. Spans
    that don't end after their start, or lack a value, count nowhere.
    """
    real = spans.where(F.col(by).isNotNull() & (F.col(end) > F.col(start)))
    changes = (real.select(by, F.explode(F.array(
        F.struct(F.col(start).alias("at"), F.lit(1).alias("change")),
        F.struct(F.col(end).alias("at"), F.lit(-1).alias("change")))).alias("_c")).select(by, "_c.*")
        .groupBy(by, "at").agg(F.sum("change").alias("change")).where("change <> 0"))
    levels = _scan(changes, "open", by, "at", F.col("change"), "sum", True)
    peaks = levels.groupBy(by).agg(F.max("open").alias("peak"))
    # The number changes at every moment left, so the peak's first moment is the first to reach it.
    first = (levels.join(peaks, by).where("open = peak").groupBy(by, "peak")
             .agg(F.min("at").alias("peak_start")))
    return (levels.select(by, "open", "at").join(first, by).where("at > peak_start AND open < peak")
            .groupBy(by, "peak", "peak_start").agg(F.min("at").alias("peak_end")))


def sessions(events: DataFrame, by: str, at: str, gap_seconds: int, counts: dict[str, Column]
             ) -> DataFrame:
    """Per ``by`` and ``session`` (from 1, by time): ``started_at``, ``ended_at`` and the sums ``counts``.

    A session is a longest run of rows in which none comes more than ``gap_seconds`` after the one before.
    Rows without ``by`` or ``at`` are left out.
    """
    moments = (events.where(F.col(by).isNotNull() & F.col(at).isNotNull()).groupBy(by, at)
               .agg(*[F.sum(value).alias(name) for name, value in counts.items()]))
    seen = _scan(moments, "_last", by, at, clock_micros(at), "max", False)
    fresh = F.col("_last").isNull() | (clock_micros(at) - F.col("_last") > gap_seconds * 1_000_000)
    numbered = _scan(seen.withColumn("_fresh", fresh.cast("long")), "session", by, at, F.col("_fresh"),
                     "sum", True)
    return numbered.groupBy(by, "session").agg(
        F.min(at).alias("started_at"), F.max(at).alias("ended_at"),
        *[F.sum(name).cast("long").alias(name) for name in counts])


def funnel(events: DataFrame, by: str, at: str, kind: str, steps: Sequence[str], within_seconds: int
           ) -> DataFrame:
    """Per ``by`` with a row of the first step: ``reached``, how many ``steps`` it got through, and
    ``reached_at``, when it first completed the last of them.

    A step is completed by rows of all steps up to it, in this order, at strictly later moments, the last
    at most ``within_seconds`` after the first. Any such rows will do, whatever lies between them.
    """
    steps = list(steps)
    used = events.where(F.col(by).isNotNull() & F.col(at).isNotNull() & F.col(kind).isin(steps))
    moments = used.groupBy(by, at).agg(*[
        F.bool_or(F.col(kind) == step).alias(f"_is{i}") for i, step in enumerate(steps)])
    # ``_from``: the latest first step from which the rows so far lead here.
    now = clock_micros(at)
    moments = moments.withColumn("_from0", F.when(F.col("_is0"), now))
    for i in range(1, len(steps)):
        moments = _scan(moments, "_before", by, at, F.col(f"_from{i - 1}"), "max", False)
        moments = moments.withColumn(f"_from{i}", F.when(F.col(f"_is{i}"), F.col("_before"))).drop("_before")
    done = moments.groupBy(by).agg(*[
        F.min(F.when(now - F.col(f"_from{i}") <= within_seconds * 1_000_000, F.col(at))).alias(f"_done{i}")
        for i in range(len(steps))]).where(F.col("_done0").isNotNull())
    last = F.lit(None)
    for i in range(len(steps)):
        last = F.when(F.col(f"_done{i}").isNotNull(), F.struct(
            F.lit(i + 1).alias("reached"), F.col(f"_done{i}").alias("reached_at"))).otherwise(last)
    return done.select(by, last.alias("_last")).select(by, "_last.reached", "_last.reached_at")
