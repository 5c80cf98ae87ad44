"""Connected components of a graph given as an edge table.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then every node links its smaller neighbours
and itself to the smallest of them.  Each round keeps at most as many edges
as before and roughly squares the reach, so a chain of n nodes takes about
log n rounds.  The neighbours of a hub are spread over several tasks, in the
search for the smallest one as in the join with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.staging import Staged

# Parts over which the neighbours of one node are spread.
PARTS = 32


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _with_least(pairs: DataFrame, node: str, other: str) -> DataFrame:
    """``pairs`` with ``least``, the smallest ``other`` of their ``node``.

    Joins on the node and a part of its neighbours.  A node has one row for
    each part that occurs, so nodes with few neighbours are hardly repeated.
    """
    spread = pairs.withColumn("part", F.pmod(F.xxhash64(other), F.lit(PARTS)))
    parts = spread.groupBy(node, "part").agg(F.min(other).alias("least"))
    least = parts.groupBy(node).agg(F.min("least").alias("least"))
    return spread.join(parts.select(node, "part").join(least, node), [node, "part"]).drop("part")


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    ``edges`` has the long columns ``high`` and ``low``; repeated edges,
    loops and either order are fine.  Returns ``node`` and ``component``,
    the smallest node reachable.  No edges give no rows.
    """
    ordered = edges.where("high != low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low"))
    stage = Staged(ordered.distinct(), "edges")
    state = _state(stage.table)
    while True:
        e = stage.table
        both = e.union(e.select("low", "high")).toDF("node", "other")
        smallest = F.least("node", "least")
        upward = _with_least(both, "node", "other").where("other > node").select(F.col("other").alias("high"), smallest.alias("low"))
        down = upward.groupBy("high").agg(F.min("low").alias("least"))
        lower = _with_least(upward, "high", "low").where("low != least").select("low", "least")
        following = Staged(lower.union(down).toDF("high", "low").distinct(), "edges")
        previous, state = state, _state(following.table)
        stage.drop()
        stage = following
        if state == previous:
            break
    e = stage.table
    roots = e.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return e.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)
