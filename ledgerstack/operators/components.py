"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstack.session import stored

#: Links or nodes that one task writes; later rounds have few, and need no more tasks than that.
ROWS_A_TASK = 50_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, directly or through others.

    ``pairs`` has two long columns, the linked nodes; rows with a null are ignored and nodes
    without a partner are not returned. Each round merges every node into its first neighbour
    in an order drawn anew, which halves the graph on average whatever its shape, so the
    number of rounds grows with the logarithm of the longest chain. No task needs all
    neighbours of a node or all nodes of a component.
    """
    a, b = (F.col(c) for c in pairs.columns)
    edges = pairs.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where((a != b)).distinct()
    edges, steps = stored(edges, "links"), []
    while left := edges.count():
        tasks = -(-2 * left // ROWS_A_TASK)
        mask = F.lit(random.Random(len(steps)).getrandbits(62))  # reorders the ids for this round
        ends = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        first = F.min(F.col("other").bitwiseXOR(mask))
        step = stored(ends.groupBy("node").agg(
            F.least(first, F.col("node").bitwiseXOR(mask)).bitwiseXOR(mask).alias("next")).coalesce(tasks), "merged-nodes")
        edges = (edges.join(step.select(F.col("node").alias("a"), F.col("next").alias("x")), "a")
                 .join(step.select(F.col("node").alias("b"), F.col("next").alias("y")), "b")
                 .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                 .where("a <> b").distinct())
        edges = stored(edges.coalesce(tasks), "links")
        steps.append(step)
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps.pop().select("node", F.col("next").alias("root"))
    while steps:
        later = roots.select(F.col("node").alias("next"), "root")
        roots = steps.pop().join(later, "next", "left").select("node", F.coalesce("root", "next").alias("root"))
    roots = stored(roots, "roots")
    least = stored(roots.groupBy("root").agg(F.min("node").alias("component")), "components")
    return roots.join(least, "root").select("node", "component")
