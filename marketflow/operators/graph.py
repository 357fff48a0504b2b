"""Connected components of an undirected graph by alternating star contractions.

Edges point from the larger to the smaller node.  A large-star step hooks every
larger neighbour of a node to the smallest node of its neighbourhood; a
small-star step does the same for the smaller neighbours.  Repeated, they turn
each component into a star around its smallest node in a number of rounds that
grows with the logarithm of the graph, even for long chains.  Every round is
written to the shared folder, so a lost executor recomputes at most one round.

All joins are merge joins.  A round joins several tables that Spark would
broadcast, and building all of them at once takes more memory than a small
driver has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketflow.session import stored


def connected_components(edges: DataFrame, src: str, dst: str, node: str = "node") -> DataFrame:
    """(node, component, size): component is the smallest node reachable.

    Edges with a null end are ignored; repeated edges count once; a node whose
    only edge leads to itself forms its own component.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    ends = stored(ends.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "graph")
    links = ends.where("hi != lo")
    state = _state(links)
    while state[0]:
        links = stored(_small_star(_large_star(links)), "graph")
        after = _state(links)
        if after == state:
            break
        state = after
    nodes = ends.select(F.col("hi").alias("v")).union(ends.select("lo")).distinct()
    labels = (nodes.join(links.withColumnRenamed("hi", "v").hint("merge"), "v", "left")
              .select("v", F.coalesce("lo", "v").alias("component")))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes.hint("merge"), "component").select(F.col("v").alias(node), "component", "size")


def _state(links: DataFrame) -> tuple:
    """A digest of the edge set; it stays the same once every component is a star."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo")), F.bit_xor(F.xxhash64("lo", "hi"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    around = links.select(F.col("lo").alias("v"), F.col("hi").alias("w")).union(links.select("hi", "lo"))
    least = around.groupBy(F.col("v").alias("lo")).agg(F.min("w").alias("m"))
    least = least.select("lo", F.least("lo", "m").alias("m"))
    return links.join(least.hint("merge"), "lo").select("hi", F.col("m").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("m"))
    hooked = links.join(least.hint("merge"), "hi").where("lo != m").select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
    return least.withColumnRenamed("m", "lo").union(hooked).distinct()
