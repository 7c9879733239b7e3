"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.workspace import Workspace
from larder.operators.joins import lookup_join


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``node, root`` for every non-root node, where ``root`` is the smallest id in its component.

    ``input_edges`` has two columns of node ids. In each iteration, a node takes its smallest neighbour as its parent.
    Parent edges are redirected to the grandparent, and all other edges to their endpoints' parents, until only stars
    remain (Liu and Tarjan's connect, shortcut and alter). The edge count never grows, long chains halve in each
    iteration, and the edges of a high-degree node are distributed across many tasks.
    """
    pairs = input_edges.toDF("one", "other").filter("one != other")
    edges = workspace.store(
        pairs.selectExpr("greatest(one, other) AS high", "least(one, other) AS low"),
        "links",
    )
    while True:
        parents = edges.groupBy("high").agg(F.min("low").alias("parent"))
        with_high_parent = lookup_join(edges.select("high", "low"), parents, "high")
        with_both_parents = lookup_join(
            with_high_parent, parents.toDF("low", "low_parent"), "low", "left"
        )
        redirected = with_both_parents.selectExpr(
            "IF(low = parent, high, parent) AS one",
            "coalesce(low_parent, low) AS other",
            "low != parent OR low_parent IS NOT NULL AS changed",
        )
        canonical_edges = redirected.selectExpr(
            "greatest(one, other) AS high", "least(one, other) AS low", "changed"
        )
        edges = workspace.store(canonical_edges.filter("high != low"), "links")
        if edges.filter("changed").isEmpty():
            return edges.selectExpr("high AS node", "low AS root").distinct()
