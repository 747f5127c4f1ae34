"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table


def _hang_on_least(links: DataFrame, upward: bool) -> DataFrame:
    """Tie each node's neighbours (``upward``: the larger ones, else the smaller ones and the
    node itself) to the least of node and neighbours."""
    near = links.union(links.select("b", "a")) if upward else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.min("b").alias("least")).select(
        "a", F.least("a", "least").alias("least"))
    tied = near.join(least, "a")
    if upward:
        tied = tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        tied = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b")))
    return tied.where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of ``links`` (two
    integer columns ``a`` and ``b``) that is not the least itself.

    Links are rewired towards smaller nodes until every one leads straight to its component;
    long chains halve in each pass. Each pass is written to the shared folder. Nodes without a
    link to another have no row.
    """
    links = stage_table(links.select("a", "b").where("a <> b").distinct(), "links")
    state = None
    while True:
        links = stage_table(_hang_on_least(_hang_on_least(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
