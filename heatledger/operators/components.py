"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from heatledger.sources.workspace import materialize


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest seeded hash among itself and its neighbours."""
    ranks = {column: xxhash64(lit(seed), column) for column in ("a", "b", "leader")}
    min_endpoint = when(ranks["a"] <= ranks["b"], col("a")).otherwise(col("b"))
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), min_endpoint.alias("leader")
        )
        .groupBy("node")
        .agg(min_by("leader", ranks["leader"]).alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint)
    endpoints = ("a_leader", "b_leader")
    return (
        edges.select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .filter("a != b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with a ``leader`` that identifies its connected component.

    Each iteration merges every node into a leader, which shrinks the graph by a constant factor on average,
    so even a long chain converges in a logarithmic number of iterations.
    """
    mappings = [materialize(_choose_leaders(edges, seed=0), "leaders")]
    while not (
        edges := materialize(_contract_edges(edges, mappings[-1]), "edges")
    ).isEmpty():
        mappings.append(
            materialize(_choose_leaders(edges, seed=len(mappings)), "leaders")
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = mapping.join(components.toDF("leader", "final"), "leader", "left")
        components = joined.select("node", coalesce("final", "leader").alias("leader"))
    return components
