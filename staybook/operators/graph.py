"""Connected components of an id graph, by contracting its edges.

In each round every node picks one node among itself and its neighbours, the
first in an order given by a hash of the ids. Edges then tie the picked nodes
instead, and those that have both ends in one node go. Nodes of a finished
component thus leave at once, and what is left shrinks by a constant share from
round to round, whatever the shape of the graph. Each round's edges are written
as a table in the shared checkpoint folder, which keeps the lineage short.

In the end the picks are followed back, from the last round's few nodes to all
of them. Picks are partial aggregates and the joins are left joins from the
edges or nodes, which adaptive execution splits where a node has very many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staybook.operators.groups import with_group
from staybook.sources.tables import materialise


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges `src, dst` tying every member of a group to the group's smallest
    node, instead of pairing all members."""
    firsts = members.groupBy(group).agg(F.min(node).alias("_hub"))
    return members.join(firsts, group).where(F.col(node) != F.col("_hub")) \
        .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))


def _order(node: Column) -> Column:
    """Sorts nodes by a hash; picks toward it end soon also along ordered chains."""
    return F.struct(F.xxhash64(node).alias("hash"), node.alias("node"))


def _picks(edges: DataFrame) -> DataFrame:
    """`node, pick`: the first of each node and its neighbours."""
    ends = edges.select(F.explode(F.array(
        F.struct(F.col("src").alias("node"), _order(F.col("dst")).alias("near")),
        F.struct(F.col("dst").alias("node"), _order(F.col("src")).alias("near")))).alias("end")).select("end.*")
    return ends.groupBy("node").agg(F.min("near").alias("near")) \
        .select("node", F.least("near", _order(F.col("node")))["node"].alias("pick"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("src") != F.col("dst")) \
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """`node, component` for every node that has an edge; `component` is the
    smallest node id of its connected component. `edges` has `src, dst`."""
    left = materialise(_distinct_edges(edges.select("src", "dst")), "graph-edges")
    rounds = []
    while left.limit(1).count():
        picks = materialise(_picks(left), "graph-picks")
        rounds.append(picks)
        moved = left
        for end in ("src", "dst"):
            moved = moved.join(picks.select(F.col("node").alias(end), F.col("pick").alias(f"_{end}")), end)
        left = materialise(_distinct_edges(moved.select(F.col("_src").alias("src"), F.col("_dst").alias("dst"))),
                           "graph-edges")
    if not rounds:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    found = rounds.pop()
    for picks in reversed(rounds):
        later = found.select(F.col("node").alias("pick"), F.col("pick").alias("_last"))
        found = picks.join(later, "pick", "left").select("node", F.coalesce("_last", "pick").alias("pick"))
    found = materialise(found, "graph-nodes")
    smallest = found.groupBy("pick").agg(F.min("node").alias("component"), F.count("*").alias("_size"))
    return with_group(found, smallest, "pick", "_size").select("node", "component")


def with_sizes(components: DataFrame) -> DataFrame:
    """Adds `size`, the number of nodes of each component."""
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return components.join(sizes, "component")
