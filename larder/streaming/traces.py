"""Streaming views over trace lines: gap-based trace sessions and per-minute edge traffic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.times import period_number
from larder.plans.tracing import traces, traffic
from larder.plans.tracing.call_map import CallMap
from larder.sources.span_lines import DURATION, DURATION_SUM, parse_spans
from larder.sources.warehouse import Warehouse
from larder.streaming import batches
from larder.streaming.compacted_log import CompactedLog
from larder.streaming.session_log import SessionLog

TRACE_SESSION_GAP = timedelta(seconds=3)
EDGE_SESSION_GAP = timedelta(seconds=120)


class TraceSessions:
    """Sessionizes spans by trace ID. An ID reused after the inactivity gap starts a new session."""

    def __init__(
        self,
        warehouse: Warehouse,
        lines: DataFrame,
        call_map: CallMap,
        gap: timedelta = TRACE_SESSION_GAP,
    ):
        self.warehouse = warehouse
        self.lines = lines
        self.call_map = call_map
        payload_schema = "step_count bigint, has_error boolean, nodes array<string>"
        self.log = SessionLog(
            warehouse, "streams.trace_sessions", gap, payload_schema, self._combine
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query; see ``batches.start``."""
        writer = self.lines.writeStream.foreachBatch(self._absorb)
        return batches.start(writer, self.warehouse, "trace_sessions", interval)

    def sessions(self) -> DataFrame:
        """Return every session so far with its time range, step count, nodes and error flag."""
        return self.log.sessions()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = _parse_timestamped_spans(batch_df, self.call_map, traces.SUMMARY_FIELDS)
        self.log.absorb(
            traces.to_trace_summaries(
                spans, F.expr("ts AS first_ts"), F.expr("ts AS last_ts")
            ),
            batch_id,
        )

    @staticmethod
    def _combine(fragments: DataFrame, keys: list[str]) -> DataFrame:
        time_bounds = (
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last_ts) AS last_ts"),
        )
        return traces.combine_summaries(fragments, keys, *time_bounds)


class EdgeBuckets:
    """Counts each session's completed edges per minute.

    A late span can move a completion to another minute or merge two sessions into one. Each batch therefore stores
    a delta: the counts of its new sessions minus those of the versions they supersede.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        lines: DataFrame,
        call_map: CallMap,
        gap: timedelta = EDGE_SESSION_GAP,
    ):
        self.warehouse = warehouse
        self.lines = lines
        self.call_map = call_map
        payload_schema = f"touches array<struct<seq: bigint, ts: timestamp, dur_ms: {DURATION}, node: string>>"
        self.log = SessionLog(
            warehouse,
            "streams.edge_sessions",
            gap,
            payload_schema,
            traffic.combine_touches,
        )
        bucket_schema = f"edge string, minute_start timestamp, trace_count bigint, dur_sum {DURATION_SUM}"
        day = period_number("minute_start", timedelta(days=1))
        self._differences = CompactedLog(
            warehouse,
            "streams.edge_buckets",
            bucket_schema,
            _compute_net_buckets,
            F.lit(0),
            day,
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query; see ``batches.start``."""
        writer = self.lines.writeStream.foreachBatch(self._absorb)
        return batches.start(writer, self.warehouse, "edge_buckets", interval)

    def buckets(self) -> DataFrame:
        """Return the current traffic totals per edge and minute."""
        return self._differences.read()

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        spans = _parse_timestamped_spans(
            batch_df, self.call_map, traffic.TRAFFIC_FIELDS
        )
        entries = self.log.absorb(traffic.to_node_visits(spans), batch_id)
        deltas = traffic.find_edge_completions(
            entries,
            self.call_map.edges(),
            weight=F.expr("IF(state = 'retracted', -1, 1)"),
        )
        self._differences.append(_compute_net_buckets(deltas), batch_id)


def _compute_net_buckets(entries: DataFrame) -> DataFrame:
    return traffic.sum_buckets(entries).filter("trace_count != 0 OR dur_sum != 0")


def _parse_timestamped_spans(
    lines: DataFrame, call_map: CallMap, fields: tuple[str, ...]
) -> DataFrame:
    return call_map.with_nodes(
        parse_spans(lines, {*fields, "ts"}).filter("ts IS NOT NULL")
    )
