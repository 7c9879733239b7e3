"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and failures."""

import json
import random
import re
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from larder.clock import TODAY
from larder.plans.tracing.call_map import CallMap
from larder.sources.literals import create_literal_df
from larder.sources.schemas import SCHEMAS
from larder.sources.tables import SourceTables
from larder.streaming import compacted_log, stock_levels
from larder.streaming import queries as streaming
from larder.streaming.batches import BatchTable
from larder.streaming.session_log import SessionLog
from larder.streaming.span_ingest import SpanIngest
from larder.streaming.traces import TraceSessions
from tests.odd_tables import write_table
from tests.support import assert_same_result, collect_rows, run_sql, collect_sorted_rows

# (streaming query, source table, last table written in each micro-batch)
STATEFUL_STREAMS = [
    (streaming.stream_trace_sessions, "span_log", "trace_sessions"),
    (streaming.stream_edge_buckets, "span_log", "edge_buckets"),
    (streaming.stream_stock_levels, "app_events", "stock_levels"),
]


def deliveries(rows: list[dict]) -> list[list[dict]]:
    """Split rows into four batches: two in arrival order, one empty, and one of randomly sampled late rows."""
    rng = random.Random(17)
    on_time_rows, late_rows = [], []
    for row in sorted(rows, key=lambda row: row["seq"]):
        (late_rows if rng.random() < 0.15 else on_time_rows).append(row)
    return [
        on_time_rows[: len(on_time_rows) // 2],
        on_time_rows[len(on_time_rows) // 2 :],
        [],
        late_rows,
    ]


@pytest.mark.parametrize("query, feed, last_table", STATEFUL_STREAMS)
def test_stream_matches_sql_despite_late_data_restarts_and_crash(
    spark, tmp_path, odd_rows, warehouse, monkeypatch, query, feed, last_table
):
    data_dir = tmp_path / "source"
    for table in ("trace_map", "products"):
        write_table(data_dir, table, odd_rows[table])
    monkeypatch.setattr(compacted_log, "BATCHES_PER_SNAPSHOT", 2)
    monkeypatch.setattr(compacted_log, "BUCKETS", 3)
    monkeypatch.setattr(stock_levels, "SEQS_PER_PERIOD", 500)
    original_write = BatchTable.write

    def write_then_crash(table, df, batch_id):
        stored_df = original_write(table, df, batch_id)
        if table.path.endswith(last_table):
            raise ConnectionError(
                "the cluster went away before the batch was committed"
            )
        return stored_df

    for part, rows in enumerate(deliveries(odd_rows[feed])):
        write_table(data_dir, feed, rows, part)
        if part == 1:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(BatchTable, "write", write_then_crash)
                query(spark, str(data_dir), warehouse=warehouse)
        assert_same_result(
            query(spark, str(data_dir), warehouse=warehouse),
            run_sql(data_dir, query.__name__),
        )


def test_ingestion_is_exactly_once_across_restarts(
    spark, tmp_path, odd_rows, odd_dir, warehouse
):
    for part, rows in enumerate(deliveries(odd_rows["span_log"])):
        write_table(tmp_path, "span_log", rows, part)
        job = SpanIngest(
            warehouse, SourceTables(spark, str(tmp_path)).stream("span_log")
        )
        job.start().awaitTermination()
    job.start().awaitTermination()
    expected_spans = run_sql(odd_dir, "span_log_scan")
    assert_same_result(job.spans().select(expected_spans.column_names), expected_spans)
    malformed_rows = [
        tuple(row.values())
        for row in odd_rows["span_log"]
        if row["seq"] not in expected_spans["seq"].to_pylist()
    ]
    assert collect_sorted_rows(job.damaged_lines()) == malformed_rows


def test_idle_sessions_are_evicted_from_state_and_merged_by_late_span(
    spark, tmp_path, empty_dir, warehouse
):
    batches = [[("a", 0), ("a", 6), ("b", 20)], [("c", 40)], [("a", 3), ("c", 41)]]
    for part, spans in enumerate(batches):
        lines = [
            json.dumps(
                {"trace_id": trace_id, "ts": f"2025-06-30T09:00:{second:02}.000"}
            )
            for trace_id, second in spans
        ]
        rows = [
            {"seq": 10 * part + n, "file_date": TODAY, "line": line}
            for n, line in enumerate(lines)
        ]
        write_table(tmp_path, "span_log", rows, part)
    reader = spark.readStream.schema(SCHEMAS["span_log"]).option(
        "maxFilesPerTrigger", 1
    )
    call_map = CallMap(SourceTables(spark, empty_dir).read("trace_map"))
    job = TraceSessions(
        warehouse, reader.parquet(f"{tmp_path}/span_log.parquet"), call_map
    )

    query = job.start(interval="100 milliseconds")
    query.processAllAvailable()
    query.stop()

    open_traces_by_batch = [
        collect_rows(job.log.open_sessions(batch_id).select("trace_id"))
        for batch_id in range(3)
    ]
    assert open_traces_by_batch == [[("b",)], [("c",)], [("c",)]]
    assert collect_sorted_rows(job.sessions().select("trace_id", "step_count")) == [
        ("a", 3),
        ("b", 1),
        ("c", 2),
    ]


def test_late_span_lookup_prunes_partitions_after_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(compacted_log, "BATCHES_PER_SNAPSHOT", 6)

    def make_partial_sessions(*spans):
        rows = [
            (trace_id, datetime.fromtimestamp(3600 * hour + second, UTC))
            for trace_id, hour, second in spans
        ]
        df = create_literal_df(
            spark, rows, "trace_id string, first_ts timestamp"
        ).coalesce(1)
        return df.selectExpr("*", "first_ts AS last_ts", "1L AS steps")

    def merge_sessions(df, keys):
        agg_exprs = (
            "min(first_ts) AS first_ts",
            "max(last_ts) AS last_ts",
            "sum(steps) AS steps",
        )
        return df.groupBy(*keys).agg(*map(F.expr, agg_exprs))

    # Each batch adds two sessions for a new trace, plus a late span that merges the sessions from two hours earlier.
    log = SessionLog(
        warehouse,
        "streams.sessions",
        timedelta(seconds=3),
        "steps bigint",
        merge_sessions,
    )
    for hour in range(20):
        late_spans = [(f"t{hour - 2}", hour - 2, 13)] if hour >= 2 else []
        log.absorb(
            make_partial_sessions(
                (f"t{hour}", hour, 10), (f"t{hour}", hour, 16), *late_spans
            ),
            hour,
        )

    def get_input_dirs(df) -> set[str]:
        return {
            re.sub(r".*/streams/|/bucket=\d+|/part-.*", "", file)
            for file in df.inputFiles()
        }

    uncompacted_dirs = {"sessions/batch_id=18", "sessions/batch_id=19"}
    nearby_sessions_df = log.closed_sessions_near(
        make_partial_sessions(("t4", 4, 19)), before=20
    )
    assert collect_rows(nearby_sessions_df.select("trace_id", "steps")) == [("t4", 3)]
    assert get_input_dirs(nearby_sessions_df) == {
        "sessions_snapshots/batch_id=11/period=4",
        *uncompacted_dirs,
    }
    assert {
        path for path in get_input_dirs(log.sessions()) if "snapshots" not in path
    } == uncompacted_dirs
    assert collect_sorted_rows(log.sessions().groupBy("steps").count()) == [
        (1, 4),
        (3, 18),
    ]
