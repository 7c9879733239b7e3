"""Shortest paths over a directed edge list of ``source`` and ``target``, supporting cycles and unbounded depth.

Each iteration is written to shared storage, so query plans stay small and a lost executor costs only one task retry.
"""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join, union_all
from larder.sources.scratch import materialize

# A stride of k hops may generate at most this multiple of the candidate paths expected from k single hops.
STRIDE_OVERHEAD = 4
HOPS_PER_PASS = 4


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for every pair of distinct nodes with a path from ``source`` to ``target``.

    Uses path doubling: once all paths up to some length are known, extending the longest by any known path doubles
    the length in one iteration. Around high-degree nodes this generates far more candidates than new pairs, so each
    iteration counts them first and picks the longest stride that costs about as much as advancing hop by hop.
    """
    path_dfs = [materialize(_clean_edges(edges).withColumn("hops", F.lit(1)), "paths")]
    length = 1
    while True:
        known_paths = union_all(path_dfs)
        prefixes = (
            path_dfs[-1]
            .filter(f"hops = {length}")
            .selectExpr("source", "target AS via")
        )
        suffixes = known_paths.selectExpr("source AS via", "target", "hops")
        stride = _choose_stride(prefixes, suffixes)
        if stride == 0:
            return known_paths
        candidates = lookup_join(
            prefixes, suffixes.filter(f"hops <= {stride}"), "via"
        ).filter("source != target")
        shortest = candidates.groupBy("source", "target").agg(
            (F.min("hops") + length).alias("hops")
        )
        path_dfs.append(
            materialize(
                shortest.join(known_paths, ["source", "target"], "left_anti"), "paths"
            )
        )
        length += stride


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return every non-origin ``node`` reachable from ``origins``, with its ``hops`` and nearest ``origin``.

    ``origins`` must have a ``node`` column. Ties go to the origin that sorts first. The multi-source breadth-first
    search keeps one row per node rather than one per (origin, node) pair.
    """
    adjacency = materialize(
        _clean_edges(edges).withColumnRenamed("source", "node"), "edges"
    )
    seen = frontier = origins.selectExpr("node", "0 AS hops", "node AS origin")
    depth = 0
    while True:
        for _ in range(HOPS_PER_PASS - 1):
            frontier = _keep_nearest_origin(_expand_one_hop(frontier, adjacency))
        seen = materialize(
            _keep_nearest_origin(
                seen.unionByName(_expand_one_hop(frontier, adjacency))
            ),
            "reached",
        )
        depth += HOPS_PER_PASS
        frontier = seen.filter(f"hops = {depth}")
        if frontier.isEmpty():
            return seen.filter("hops > 0")


def _clean_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges, dropping self-loops and edges with a null endpoint."""
    return edges.filter("source != target").select("source", "target").distinct()


def _choose_stride(prefixes: DataFrame, suffixes: DataFrame) -> int:
    """Return the longest suffix length within the ``STRIDE_OVERHEAD`` budget, or 0 if no prefix can be extended."""
    prefix_counts = prefixes.groupBy("via").agg(F.count("*").alias("arriving"))
    counts_by_hops = (
        lookup_join(suffixes, prefix_counts, "via")
        .groupBy("hops")
        .agg(F.sum("arriving").alias("paths"))
    )
    costs = list(
        accumulate(num_paths for _, num_paths in sorted(counts_by_hops.collect()))
    )
    return max(
        (
            hops
            for hops, cost in enumerate(costs, 1)
            if cost <= STRIDE_OVERHEAD * hops * costs[0]
        ),
        default=0,
    )


def _expand_one_hop(frontier: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Return the frontier nodes plus their direct successors, which are one hop further from the same origins."""
    expand_expr = "inline(array(struct(node, hops), named_struct('node', target, 'hops', hops + 1)))"
    return (
        lookup_join(frontier, adjacency, "node", "left")
        .selectExpr(expand_expr, "origin")
        .filter("node IS NOT NULL")
    )


def _keep_nearest_origin(candidates: DataFrame) -> DataFrame:
    return (
        candidates.groupBy("node")
        .agg(F.min(F.struct("hops", "origin")).alias("best"))
        .select("node", "best.*")
    )
