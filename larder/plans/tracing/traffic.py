"""Traffic metrics for the call map's edges.

A trace completes an edge once it has visited both endpoints. The completing span is the later of the two
endpoints' first visits, so each trace is deduplicated to one visit per node before it is joined to the edges.
"""

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import total
from larder.functions.times import utc_minute
from larder.operators.joins import lookup_join
from larder.plans.tracing.call_map import NODE_FIELDS, CallMap
from larder.sources.span_lines import DURATION, DURATION_SUM

TRAFFIC_FIELDS = (*NODE_FIELDS, "trace_id", "ts", "dur_ms")
# Trailing windows for the traffic view. "1m" means one month.
WINDOWS = {
    "10m": timedelta(minutes=10),
    "1h": timedelta(hours=1),
    "1d": timedelta(days=1),
    "1w": timedelta(days=7),
    "1m": timedelta(days=30),
    "1y": timedelta(days=365),
}
DEFAULT_WINDOW = "1h"
LATENCY_PERCENTILES = (50, 95, 99)


def edge_buckets(spans: DataFrame, call_map: CallMap, now: datetime) -> DataFrame:
    """Count the traces that completed each edge per minute, and sum the completing spans' durations.

    Spans without a trace ID are skipped. Missing or invalid timestamps default to ``now``.
    """
    timestamped = spans.withColumn("ts", F.coalesce("ts", F.lit(now)))
    traces = combine_touches(
        to_node_visits(call_map.with_nodes(timestamped)), ["trace_id"]
    )
    return sum_buckets(find_edge_completions(traces, call_map.edges()))


def to_node_visits(mapped_spans: DataFrame) -> DataFrame:
    """Explode each span that has a trace ID into one row per node, with a single visit in ``touches``.

    A span without ``nodes`` yields a visit with a null node, because it still shows that its trace was active.
    """
    return (
        mapped_spans.filter("trace_id != ''")
        .selectExpr("trace_id", "seq", "ts", "coalesce(dur_ms, 0) AS dur_ms", "nodes")
        .selectExpr("*", "explode_outer(nodes) AS node")
        .selectExpr(
            "trace_id",
            "ts AS first_ts",
            "ts AS last_ts",
            "array(struct(seq, ts, dur_ms, node)) AS touches",
        )
    )


def combine_touches(traces: DataFrame, keys: list[str]) -> DataFrame:
    """Merge partial traces by ``keys``, keeping only the first visit to each node."""
    time_bounds = [
        F.expr("min(first_ts) AS first_ts"),
        F.expr("max(last_ts) AS last_ts"),
    ]
    first_visit_aggs = [
        F.expr(f"min_by({name}, seq) AS {name}") for name in ("ts", "dur_ms")
    ]
    visits = F.expr(
        "collect_list(struct(seq, ts, dur_ms, node)) FILTER (WHERE node IS NOT NULL) AS touches"
    )
    return (
        traces.selectExpr(*keys, "first_ts", "last_ts", "inline_outer(touches)")
        .groupBy(*keys, "node")
        .agg(*time_bounds, F.expr("min(seq) AS seq"), *first_visit_aggs)
        .groupBy(*keys)
        .agg(*time_bounds, visits)
    )


def find_edge_completions(
    traces: DataFrame, edges: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Return one bucket entry per trace and completed edge. A ``weight`` of -1 retracts a trace."""
    weighted = traces.select(
        "touches", (F.lit(1) if weight is None else weight).alias("trace_count")
    )
    start_visits = weighted.selectExpr(
        "*", "touches.node AS touched", "explode(touches) AS start"
    )
    outgoing_edges = lookup_join(
        start_visits.withColumn("from_node", F.expr("start.node")), edges, "from_node"
    )
    return (
        outgoing_edges.filter("array_contains(touched, to_node)")
        .selectExpr(
            "edge",
            "trace_count",
            "greatest(start, touches[array_position(touched, to_node) - 1]) AS later",
        )
        .selectExpr(
            "edge", "trace_count", "later.ts", "later.dur_ms * trace_count AS dur_sum"
        )
        .select(
            "edge", utc_minute("ts").alias("minute_start"), "trace_count", "dur_sum"
        )
    )


def sum_buckets(entries: DataFrame) -> DataFrame:
    """Sum bucket entries by edge and minute."""
    sums = (
        F.sum("trace_count").alias("trace_count"),
        total("dur_sum", DURATION_SUM).alias("dur_sum"),
    )
    return entries.groupBy("edge", "minute_start").agg(*sums)


def roll_up_buckets(
    buckets: DataFrame, now: datetime, windows: Iterable[str] = tuple(WINDOWS)
) -> DataFrame:
    """Compute ``trace_count`` and ``avg_ms`` per trailing window and edge. Unknown windows default to one hour."""

    def label_if_in_window(name: str) -> Column:
        start = (now - WINDOWS.get(name, WINDOWS[DEFAULT_WINDOW])).replace(
            second=0, microsecond=0
        )
        return F.when(F.col("minute_start") >= start, name)

    avg_duration = (total("dur_sum", DURATION_SUM) / F.sum("trace_count")).cast(
        DURATION
    )
    return (
        buckets.withColumn(
            "window_name",
            F.explode(F.array([label_if_in_window(name) for name in windows])),
        )
        .filter("window_name IS NOT NULL")
        .groupBy("window_name", "edge")
        .agg(F.sum("trace_count").alias("trace_count"), avg_duration.alias("avg_ms"))
    )


def with_heat(rollup: DataFrame) -> DataFrame:
    """Add ``heat``: each edge's log-scaled trace count, min-max normalized to [0, 1] within its window."""
    window_spec = Window.partitionBy("window_name")
    log_count = F.log1p("trace_count")
    log_min = F.min(log_count).over(window_spec)
    log_max = F.max(log_count).over(window_spec)
    return rollup.withColumn(
        "heat",
        F.coalesce(F.try_divide(log_count - log_min, log_max - log_min), F.lit(0.0)),
    )


def compute_handler_latencies(routed_spans: DataFrame) -> DataFrame:
    """Compute exact span and error counts and approximate latency percentiles for each handler."""
    quantiles = [percentile / 100 for percentile in LATENCY_PERCENTILES]
    by_handler = routed_spans.groupBy("handler").agg(
        F.count("*").alias("span_count"),
        F.expr("count_if(status = 'error') AS error_count"),
        F.percentile_approx(F.expr("double(dur_ms)"), quantiles).alias("durations"),
    )
    percentile_exprs = [
        f"durations[{i}] AS p{percentile}_ms"
        for i, percentile in enumerate(LATENCY_PERCENTILES)
    ]
    return by_handler.selectExpr(
        "handler", "span_count", "error_count", *percentile_exprs
    )
