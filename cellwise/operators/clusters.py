"""Connected components of an undirected graph held as a DataFrame of edges.

Uses the alternating large-star / small-star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014): every round is a
grouping and a join, the number of rounds grows with the logarithm of the
component size rather than its diameter, and no component is ever gathered
into one task.  Lineage is cut every round with a reliable ``checkpoint()``
into the session's checkpoint folder, so a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 64


def _large_star(e: DataFrame) -> DataFrame:
    """Every edge now ends at the smallest neighbour of the node where it ended."""
    lowest = e.groupBy(F.col("src").alias("dst")).agg(F.min("dst").alias("m"))
    return e.join(lowest, "dst", "left").select("src", F.coalesce("m", "dst").alias("dst"))


def _small_star(e: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours now point at the smallest of these."""
    lowest = e.groupBy("src").agg(F.min("dst").alias("m"))
    moved = e.join(lowest, "src").where(F.col("dst") > F.col("m")).select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return moved.unionByName(lowest.withColumnRenamed("m", "dst")).distinct()


def _signature(e: DataFrame):
    h = F.xxhash64("src", "dst")
    row = e.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(h).alias("x"), F.bit_xor(F.xxhash64(F.lit(7), "dst", "src")).alias("y")
                ).collect()[0]
    return row["n"], row["x"], row["y"]


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """``node, component`` for every node; the component is its smallest node id.

    ``edges`` has columns ``src`` and ``dst`` holding node ids; direction is
    ignored, and edges are kept from the larger to the smaller id.  Each round's edge set is checkpointed; the loop stops when a
    round leaves the (count, two xor checksums) signature of the edge set unchanged.
    """
    ends = edges.where(F.col("src") != F.col("dst"))
    e = ends.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct().checkpoint()
    previous = None
    for _ in range(MAX_ROUNDS):
        e = _small_star(_large_star(e)).checkpoint()
        sig = _signature(e)
        if sig == previous:
            break
        previous = sig
    else:
        raise RuntimeError("connected components did not converge")
    # Every edge now leads from a node to the smallest one of its component.
    ids = nodes.select(F.col(node).alias("src"))
    return (ids.join(e.withColumnRenamed("dst", "component"), "src", "left")
            .select(F.col("src").alias(node), F.coalesce("component", "src").alias("component")))
