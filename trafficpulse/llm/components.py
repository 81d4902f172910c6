"""Connected components of an undirected graph given as a distributed list of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficpulse.llm.storage import cut_lineage


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Map every node that has an edge to one node of its component: columns node, root.

    Each round points every node at the neighbour (or itself) that comes first in a random
    order and renames both ends of all edges accordingly, which shrinks the graph by a constant
    factor whatever its shape.  The number of rounds is logarithmic in the longest chain.  No
    step gathers a node's neighbours: the minimum is pre-aggregated before the shuffle.
    Self-loops, repeated edges and edges with a null end are ignored.
    """
    graph = cut_lineage(edges.select(F.col(left).alias("a"), F.col(right).alias("b"))
                        .where("a <> b").distinct())
    hops: list[DataFrame] = []
    while not graph.isEmpty():
        order = F.lit(len(hops))
        both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hop = cut_lineage(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.struct(F.xxhash64("b", order).alias("h"), F.col("b").alias("n"))).alias("best"))
            .withColumn("own", F.struct(F.xxhash64("node", order).alias("h"), F.col("node").alias("n")))
            .select("node", F.least("best", "own")["n"].alias("root")))
        hops.append(hop)
        to_a = hop.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        to_b = hop.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        graph = cut_lineage(graph.join(to_a, "a").join(to_b, "b").where("ra <> rb")
                            .select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b"))
                            .distinct())
    if not hops:
        return graph.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = hops.pop()
    while hops:                      # follow the renamings back to the original nodes
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("last"))
        roots = (hops.pop().join(later, "root", "left")
                 .select("node", F.coalesce("last", "root").alias("root")))
    return roots
