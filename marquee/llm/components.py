"""Connected components of an edge table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Both directions: every node with each of its neighbours."""
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``u, v``), the
    component being its smallest reachable node.

    Large star: a node links its larger neighbours to the smallest node around
    it. Small star: it links its smaller ones, and itself, likewise. Both keep
    components and the number of edges never grows; when nothing changes, every
    node is linked to its component's smallest. Neighbourhoods are only reduced
    to their minimum, never collected, and each round is written to the shared
    folder."""
    ordered = lambda e: e.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    links, seen = stored(ordered(edges), "links"), None
    while True:
        near = _stars(links)
        least = near.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = near.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = ordered(large)
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = stored(ordered(small.unionByName(down.select("u", F.col("m").alias("v")))), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return nodes.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
