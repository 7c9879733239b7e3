"""Tracing queries over the application's request log and its raw trace lines."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from larder.clock import NOW, TODAY
from larder.plans.tracing import archive, capture, traces, traffic
from larder.plans.tracing.call_map import HANDLER_FIELDS, NODE_FIELDS, CallMap
from larder.sources import span_lines
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse

SPAN_FILES = "traces.span_files"


def sql_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one span per logged SQL statement, with the tables it references."""
    requests = (
        SourceTables(spark, data_dir)
        .deliveries("request")
        .select("seq", "statements")
        .distinct()
    )
    return capture.build_sql_spans(requests, "seq").drop("layer", "node", "kind")


def request_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one span per logged API call or image request, with its status and referrer page."""
    spans = capture.build_request_spans(
        SourceTables(spark, data_dir).deliveries("request"), "seq", "ts"
    )
    output_columns = (
        "seq",
        "span_id",
        "ts",
        "kind",
        "node",
        "method",
        "detail",
        "page",
        "status",
        "dur_ms",
    )
    return spans.select(*output_columns).distinct()


def click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each API call's trace id and its triggering click, if one occurred less than two seconds earlier."""
    source = SourceTables(spark, data_dir)
    api_calls = (
        source.deliveries("request")
        .filter(capture.IS_API_CALL)
        .select("seq", "ts", "client_id", "path")
        .distinct()
    )
    attributed_calls = capture.attribute_to_clicks(
        api_calls, source.events("click", "submit")
    )
    return attributed_calls.select("seq", "click_seq", "click_trace_id", "trace_id")


def trace_capture(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the request log's spans to daily JSON Lines files and return stats on all stored spans per day and kind.

    Dates present in the log are overwritten, so the log must contain complete days. Other partitions are preserved.
    """
    source = SourceTables(spark, data_dir)
    output_dir = (warehouse or Warehouse(spark)).path(SPAN_FILES)
    spans = capture.capture_spans(
        source.events("request"), source.events("click", "submit")
    )
    span_lines.write_span_files(spans, output_dir)
    return capture.compute_daily_span_stats(
        span_lines.read_span_files(
            spark, output_dir, ["trace_id", "kind", "dur_ms", "status"]
        )
    )


def trace_capture_replay(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NOW,
    warehouse: Warehouse | None = None,
    replay_only: bool = False,
) -> DataFrame:
    """Capture spans from the request log, then replay all stored span files to rebuild per-minute edge traffic.

    With ``replay_only``, skip the request log and use only the span files already in the warehouse.
    """
    warehouse = warehouse or Warehouse(spark)
    if not replay_only:
        trace_capture(spark, data_dir, warehouse)
    fields = (*traffic.TRAFFIC_FIELDS, "request_seq", "span_id")
    spans = capture.with_capture_order(
        span_lines.read_span_files(spark, warehouse.path(SPAN_FILES), fields)
    )
    buckets = traffic.edge_buckets(spans, _load_call_map(spark, data_dir), as_of)
    return warehouse.replace("traces.captured_edge_buckets", buckets)


def span_log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw trace lines into typed spans, dropping malformed records."""
    return _read_spans(spark, data_dir, *span_lines.SPAN_FIELDS)


def span_retention(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Archive trace lines by date, drop partitions older than a week, and report line counts before and after."""
    lines = SourceTables(spark, data_dir).read("span_log")
    log_archive = archive.TraceLogArchive(lines)
    log_archive.expire(load_date)
    return archive.build_retention_report(lines, log_archive.read())


def path_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call map's distinct directed edges."""
    return _load_call_map(spark, data_dir).edges()


def route_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each HTTP span's handler by method and longest-prefix route match."""
    routed_requests = _read_routed_requests(spark, data_dir)
    return routed_requests.selectExpr(
        "seq", "request_method AS method", "request_path AS path", "handler"
    )


def span_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each call map node that each span touches."""
    spans_with_nodes = _load_call_map(spark, data_dir).with_nodes(
        _read_spans(spark, data_dir, *NODE_FIELDS, "trace_id")
    )
    # A plain explode would make Spark evaluate the nodes expression a second time to filter out empty arrays.
    return spans_with_nodes.selectExpr(
        "seq", "explode_outer(nodes) AS node", "trace_id"
    ).filter("node IS NOT NULL")


def trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's nodes, its step count and whether any step failed."""
    spans = _read_spans(spark, data_dir, *traces.SUMMARY_FIELDS)
    return traces.summarize_traces(_load_call_map(spark, data_dir).with_nodes(spans))


def trace_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trace's steps, numbered in order, with a readable label, status and duration."""
    return traces.number_steps(_read_spans(spark, data_dir, *traces.STEP_FIELDS))


def handler_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request and error counts and approximate median and tail latencies per handler."""
    return traffic.compute_handler_latencies(
        _read_routed_requests(spark, data_dir, "status", "dur_ms")
    )


def edge_minute_buckets(
    spark: SparkSession, data_dir: str, as_of: datetime = NOW
) -> DataFrame:
    """Return per-minute trace counts and durations for each call map edge."""
    return traffic.edge_buckets(
        _read_spans(spark, data_dir, *traffic.TRAFFIC_FIELDS),
        _load_call_map(spark, data_dir),
        as_of,
    )


def edge_rollup(spark: SparkSession, data_dir: str, as_of: datetime = NOW) -> DataFrame:
    """Return traffic, mean duration and heat per edge over six trailing windows, from ten minutes to a year."""
    return traffic.with_heat(
        traffic.roll_up_buckets(edge_minute_buckets(spark, data_dir, as_of), as_of)
    )


def trace_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = NOW,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Archive the trace lines, drop expired partitions, and rebuild the stored edge buckets from the retained lines."""
    log_archive = archive.TraceLogArchive(
        SourceTables(spark, data_dir).read("span_log")
    )
    log_archive.expire(as_of.date())
    spans = span_lines.parse_spans(log_archive.read(), traffic.TRAFFIC_FIELDS)
    buckets = traffic.edge_buckets(spans, _load_call_map(spark, data_dir), as_of)
    return (warehouse or Warehouse(spark)).replace("traces.edge_buckets", buckets)


def _read_spans(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return span_lines.parse_spans(
        SourceTables(spark, data_dir).read("span_log"), fields
    )


def _read_routed_requests(
    spark: SparkSession, data_dir: str, *fields: str
) -> DataFrame:
    lines = SourceTables(spark, data_dir).read("span_log")
    requests = span_lines.parse_spans_of_kind(lines, "http", HANDLER_FIELDS + fields)
    return _load_call_map(spark, data_dir).with_handler(requests)


def _load_call_map(spark: SparkSession, data_dir: str) -> CallMap:
    return CallMap(SourceTables(spark, data_dir).read("trace_map"))
