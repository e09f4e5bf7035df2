"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.session import materialize


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """(node, component) for every node of `edges`; component is its smallest reachable node.

    Alternates the large-star and small-star steps: each hangs a node's neighbours on the
    smallest node known near it, until the graph is a set of stars. A node with very many
    edges is reduced by a partial minimum and then joined, so its edges stay spread over
    tasks. Every round is written to the checkpoint folder. Edges with a null end and
    edges from a node to itself are ignored; an empty table gives an empty result.
    """
    graph = (
        edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    graph, state = materialize(graph), None
    while (now := _state(graph)) != state:
        graph, state = materialize(_small_star(_large_star(graph))), now
    return graph.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        graph.select("low", "low").distinct()
    )


def _state(graph: DataFrame) -> tuple:
    return tuple(graph.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def _large_star(graph: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node among it and its neighbours."""
    both = graph.select(F.col("high").alias("node"), F.col("low").alias("other")).union(graph.select("low", "high"))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _small_star(graph: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = graph.groupBy("high").agg(F.min("low").alias("least"))
    moved = graph.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least).distinct()
