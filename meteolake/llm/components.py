"""Connected components of a large graph, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node: columns node, root.

    ``links`` has the columns a and b, longs in any order; a node linked to
    itself only, and rows with a NULL end, are left out.

    Alternates two steps until nothing changes (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014): each node passes its larger
    neighbours, then its smaller ones, on to its least neighbour. A component
    ends as a star around its least node after a logarithmic number of steps.
    Each step's least neighbours come from a partial aggregate and are stored,
    so that a node with very many links is one small row on one side of the
    join and can be split on the other.
    """
    edges = stored(links.where("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.selectExpr("v AS u", "u AS v"))
        least = stored(both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least")), "least")
        larger = both.where("v > u").join(least, "u").selectExpr("v AS u", "least AS v")
        # Every node here is larger than its new neighbour.
        edges = stored(larger.distinct(), "links")
        least = stored(edges.groupBy("u").agg(F.min("v").alias("least")), "least")
        smaller = edges.join(least, "u").where("v <> least").selectExpr("v AS u", "least AS v")
        edges = stored(smaller.union(least.selectExpr("u", "least AS v")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.selectExpr("u AS node", "v AS root").union(edges.selectExpr("v AS node", "v AS root").distinct())
        before = now
