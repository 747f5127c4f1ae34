"""Centrality of the nodes of a weighted, undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage_table

MAX_PASSES = 200


def centrality(pairs: DataFrame, a: str, b: str, weight: str, damping: float = 0.85,
               error: float = 1e-5) -> DataFrame:
    """``node``, ``partners`` (how many nodes it is paired with) and ``score``.

    Scores add up to 1 and solve: ``1 - damping`` is shared evenly, and each node hands ``damping`` times its
    score to its partners in proportion to the pairs' weights. ``pairs`` names each pair once, with a
    positive weight; no pairs give no rows.

    Each pass is one join along the pairs and is written to the shared folder. Since weights count in both
    directions, passes can be combined (Chebyshev's iteration), which takes about a quarter as many as repeating
    the rule. They end once no score would change by more than ``error`` of itself.
    """
    links = pairs.select(F.col(a).alias("node"), F.col(b).alias("other"), F.col(weight).cast("double").alias("w"))
    links = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"), "w"))
    totals = links.groupBy("node").agg(F.sum("w").alias("total"), F.count("*").alias("partners"))
    nodes = stage_table(totals, "nodes")
    size = nodes.agg(F.count("*").alias("n"), F.sum("total").alias("w")).first()
    if not size.n:
        return nodes.select("node", "partners", F.col("total").alias("score"))
    shares = stage_table(links.join(nodes.select(F.col("node").alias("other"), "total"), "other")
                         .select("node", "other", (damping * F.col("w") / F.col("total")).alias("share")), "shares")
    # Without the even share, scores would be in proportion to the totals: a good start.
    now = nodes.select("node", "partners", (F.col("total") / size.w).alias("score"),
                       F.lit(0.0).alias("before"))
    step = 1.0
    for k in range(MAX_PASSES):
        handed = (shares.join(now.select(F.col("node").alias("other"), "score"), "other")
                  .groupBy("node").agg(F.sum(F.col("share") * F.col("score")).alias("handed")))
        ruled = F.col("handed") + (1 - damping) / size.n
        step = 1.0 if k == 0 else 1 / (1 - damping ** 2 / 2) if k == 1 else 1 / (1 - damping ** 2 * step / 4)
        now = stage_table(now.join(handed, "node").select(
            "node", "partners", (step * (ruled - F.col("before")) + F.col("before")).alias("score"),
            F.col("score").alias("before"), (F.abs(ruled - F.col("score")) / F.col("score")).alias("off")), "scores")
        if now.agg(F.max("off")).first()[0] <= error:
            break
    return now.select("node", "partners", "score")
