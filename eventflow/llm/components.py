"""Connected components of a link table, by repeated contraction.

In each round every node hooks onto one neighbour (or stays), chosen by a hash that changes per
round, and links are carried over to the hooked nodes.  A round removes a constant share of the
nodes that still have links, so long chains also end after few rounds.  No node's links are ever
gathered: rounds consist of partial aggregates and joins whose large keys Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.common import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b); component is its smallest node.

    Links have no direction; repeated links and links of a node to itself are allowed.  Nodes
    are of any type with an order, and not null.
    """
    links = materialise(links.select("a", "b"))
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    places = materialise(nodes.select("node", F.col("node").alias("place")))
    links = materialise(links.where("a <> b").select("a", "b").distinct())
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select("b", "a"))
        rank = lambda name: F.struct(F.xxhash64(F.lit(turn), F.col(name)).alias("rank"),
                                     F.col(name).alias("node"))
        hooks = materialise(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                            .select(F.col("a").alias("old"),
                                    F.least(F.col("best"), rank("a"))["node"].alias("new")))
        first = links.join(hooks, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
        links = materialise(first.join(hooks, F.col("b") == F.col("old"))
                            .select("a", F.col("new").alias("b")).where("a <> b").distinct())
        places = materialise(places.join(hooks, F.col("place") == F.col("old"), "left")
                             .select("node", F.coalesce("new", "place").alias("place")))
    smallest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(smallest, "place").select("node", "component")
