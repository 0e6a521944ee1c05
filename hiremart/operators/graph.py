"""Reachability with fewest hops over a directed edge table.

Level-by-level (semi-naive) breadth-first expansion: each round joins only
the pairs discovered in the previous round with the edges, and an anti join
against everything found so far keeps the first (shortest) hop count of a
pair.  Rounds end at the fixed point, when a round finds nothing new; that
takes at most as many rounds as the longest shortest path.  Every round is
checkpointed to the shared folder so the lineage does not grow with the
number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremart.session import shared_dir


def reachable_pairs(edges: DataFrame, src: str = "from_step", dst: str = "to_step",
                    hops: str = "min_hops") -> DataFrame:
    """(src, dst, hops) for every pair joined by a path of one or more edges."""
    shared_dir(edges.sparkSession)
    links = edges.select(F.col(src).alias("_a"), F.col(dst).alias("_b")).where(
        F.col("_a").isNotNull() & F.col("_b").isNotNull()).distinct().checkpoint()
    reach = links.select(F.col("_a").alias(src), F.col("_b").alias(dst),
                         F.lit(1).alias(hops)).checkpoint()
    frontier = reach
    level = 1
    while True:
        level += 1
        step = (frontier.join(links, frontier[dst] == links["_a"], "inner")
                .select(frontier[src], links["_b"].alias(dst)).distinct())
        fresh = (step.join(reach, [src, dst], "left_anti")
                 .select(src, dst, F.lit(level).alias(hops)).checkpoint())
        if fresh.isEmpty():
            return reach
        reach = reach.unionByName(fresh).checkpoint()
        frontier = fresh
