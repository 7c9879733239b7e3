"""Entry points that run each streaming job until all available input is processed.

When rerun against the same warehouse, each job processes only the files that arrived since its last run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.clock import TODAY
from larder.plans.tracing.call_map import CallMap
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse
from larder.streaming.span_ingest import SpanIngest
from larder.streaming.stock_levels import StockLevels
from larder.streaming.traces import EdgeBuckets, TraceSessions


def stream_span_ingest(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Ingest trace lines into a date-partitioned table and return daily span, error and malformed line counts."""
    job = SpanIngest(
        warehouse or Warehouse(spark), SourceTables(spark, data_dir).stream("span_log")
    )
    job.start().awaitTermination()
    return job.daily_counts()


def stream_trace_sessions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sessionize the stream of trace lines with a three-second inactivity gap."""
    source = SourceTables(spark, data_dir)
    job = TraceSessions(
        warehouse or Warehouse(spark),
        source.stream("span_log"),
        CallMap(source.read("trace_map")),
    )
    job.start().awaitTermination()
    return job.sessions()


def stream_edge_buckets(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Aggregate the stream of trace lines into per-minute edge counts, using a two-minute session gap."""
    source = SourceTables(spark, data_dir)
    job = EdgeBuckets(
        warehouse or Warehouse(spark),
        source.stream("span_log"),
        CallMap(source.read("trace_map")),
    )
    job.start().awaitTermination()
    return job.buckets()


def stream_stock_levels(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply the stream of stock corrections and return each product's level with applied and rejected counts."""
    source = SourceTables(spark, data_dir, load_date)
    job = StockLevels(
        warehouse or Warehouse(spark),
        source.stream("app_events"),
        source.current("products"),
    )
    job.start().awaitTermination()
    return job.levels()
