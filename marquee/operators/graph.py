"""Connected components of a bipartite incidence graph, on DataFrames.

Nodes (titles) are linked through shared members (characters). The pairs of
nodes that share a member are never built: a member with m nodes would add m²
edges. Instead labels flow through the incidence table itself, alternating
node -> member (smallest label of the member's nodes) and member -> node
(smallest label of the node's members), and each round also jumps every label
to its own label's label, which halves long chains. Each round is a few joins
and grouped minimums; the labels are checkpointed to the shared folder every
round, so lineage stays one round deep and a lost executor recomputes at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bipartite_components(incidence: DataFrame, nodes: DataFrame, node: str, member: str) -> DataFrame:
    """``node, component, component_size``: component is the smallest node id
    reachable through shared members; nodes without members are alone."""
    links = incidence.select(node, member).where(F.col(node).isNotNull() & F.col(member).isNotNull()).distinct()
    links = links.join(nodes.select(node).distinct(), node, "left_semi").checkpoint()
    labels = nodes.select(node).distinct().select(node, F.col(node).alias("label")).checkpoint()
    while True:
        member_label = links.join(labels, node).groupBy(member).agg(F.min("label").alias("_ml"))
        node_label = links.join(member_label, member).groupBy(node).agg(F.min("_ml").alias("_nl"))
        stepped = (labels.join(node_label, node, "left")
                   .select(node, F.least("label", F.coalesce("_nl", "label")).alias("label")))
        parent = stepped.select(F.col(node).alias("_p"), F.col("label").alias("_pl"))
        jumped = (stepped.join(parent, stepped["label"] == parent["_p"], "left")
                  .select(node, F.least("label", F.coalesce("_pl", "label")).alias("label"))).checkpoint()
        changed = (jumped.join(labels.select(node, F.col("label").alias("_old")), node)
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(node, F.col("label").alias("component"), "component_size")
