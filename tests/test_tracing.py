"""Tests for spans, the call map and edge traffic."""

import json
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.clock import NOW, TODAY
from larder.plans.tracing import archive, capture, traffic
from larder.plans.tracing import queries as tracing
from larder.plans.tracing.call_map import CallMap
from larder.sources.literals import create_literal_df
from larder.sources.tables import SourceTables
from tests.odd_tables import write_tables
from tests.support import assert_same_result, collect_rows, run_sql, collect_sorted_rows


@pytest.mark.parametrize(
    "sql, tables",
    [
        (
            "select 1 from stock s left join bins b using (id) JOIN stock t on true",
            ["stock", "bins"],
        ),
        ('Insert Into\n"Gift Cards" SELECT * FROM shop.Stock', ["Gift Cards", "Stock"]),
        ("UPDATE t商品 SET note = 'moved from attic'", ["t商品", "attic"]),
        ("SELECT éfrom x, valid_from y", ["不明"]),
        ("", ["不明"]),
    ],
)
def test_extracts_table_names_after_sql_keywords(spark, sql, tables):
    assert (
        spark.range(1).select(capture.extract_table_names(F.lit(sql))).first()[0]
        == tables
    )


def test_span_ids_grow_beyond_three_digits(spark, tmp_path):
    request = {
        "seq": 1,
        "ts": NOW,
        "event_type": "request",
        "path": "/api",
        "statements": [{}] * 1000,
    }
    data_dir = write_tables(tmp_path, app_events=[request])
    assert tracing.request_spans(spark, data_dir).first()["span_id"] == "s1001"
    assert (
        tracing.sql_spans(spark, data_dir).select("span_id").distinct().count() == 1000
    )


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_requests_inherit_click_trace_id_or_generate_new_id(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    attributions = tracing.click_attribution(spark, data_dir).toArrow()
    assert_same_result(
        attributions.drop_columns("trace_id"), run_sql(data_dir, "causing_clicks")
    )
    new_trace_ids = [
        trace_id
        for _, click, _, trace_id in collect_rows(attributions)
        if click is None
    ]
    click_trace_ids = {
        trace_id
        for (trace_id,) in collect_rows(
            SourceTables(spark, data_dir).read("app_events").select("trace_id")
        )
    }
    assert len(set(new_trace_ids) - click_trace_ids - {None}) == len(new_trace_ids)
    assert all(
        inherited_id == trace_id
        for _, click, inherited_id, trace_id in collect_rows(attributions)
        if click is not None
    )


def test_call_map_join_fallback_matches_sql(spark, odd_dir):
    call_map = CallMap(
        SourceTables(spark, odd_dir).read("trace_map"), max_inlined_rows=2
    )
    spans_df = tracing.span_log_scan(spark, odd_dir)
    handlers_df = call_map.with_handler(spans_df.filter("kind = 'http'")).select(
        "seq", "handler"
    )
    assert_same_result(
        handlers_df, run_sql(odd_dir, "route_match").select(["seq", "handler"])
    )
    nodes_df = call_map.with_nodes(spans_df).selectExpr(
        "seq", "explode(nodes) AS node", "trace_id"
    )
    assert_same_result(nodes_df, run_sql(odd_dir, "span_nodes"))


def test_edge_is_counted_once_per_trace_using_completing_span(spark, tmp_path):
    def make_span(trace_id, kind, duration_ms):
        fields = {
            "node": "/api/goods",
            "method": "GET",
            "tables": ["goods"],
            "ts": "2025-06-30T17:59:30.000",
        }
        return json.dumps(
            {"trace_id": trace_id, "kind": kind, "dur_ms": duration_ms, **fields}
        )

    lines = [
        make_span("a", "http", 5),
        make_span("a", "sql", 3),
        make_span("a", "sql", 99),
        make_span("b", "sql", 2),
        make_span("b", "http", 4),
    ]
    data_dir = write_tables(
        tmp_path,
        span_log=[
            {"seq": seq, "file_date": TODAY, "line": line}
            for seq, line in enumerate(lines)
        ],
        trace_map=[
            {
                "entry_id": 1,
                "entry_type": "route",
                "label": "/api/goods",
                "method": "GET",
                "node": "list",
            },
            {"entry_id": 2, "entry_type": "node", "node": "t_goods"},
            {
                "entry_id": 3,
                "entry_type": "path",
                "spine": ["cors", "list", "db"],
                "leaves": ["t_goods", "t_other"],
            },
        ],
    )
    rollup_df = (
        tracing.edge_rollup(spark, data_dir)
        .filter("window_name = '10m'")
        .drop("window_name")
    )
    assert collect_sorted_rows(rollup_df) == [
        ("cors>list", 2, 4.5, 0),
        ("db>t_goods", 2, 2.5, 0),
        ("list>db", 2, 3.5, 0),
    ]


def test_unknown_window_defaults_to_one_hour_with_inclusive_start(spark):
    rows = [("e", NOW - timedelta(minutes=age), 1, Decimal(1)) for age in (0, 60, 61)]
    buckets_df = create_literal_df(
        spark,
        rows,
        "edge string, minute_start timestamp, trace_count int, dur_sum decimal(22,2)",
    )
    assert collect_rows(
        traffic.roll_up_buckets(buckets_df, NOW + timedelta(seconds=30), ["soon"])
    ) == [("soon", "e", 2, 1)]


def test_expire_drops_old_partitions_and_preserves_other_files(spark, odd_dir):
    log_archive = archive.TraceLogArchive(SourceTables(spark, odd_dir).read("span_log"))
    files_before = log_archive.read().inputFiles()
    expired_dates = log_archive.expire(TODAY)
    assert expired_dates == [TODAY - timedelta(days=30), TODAY - timedelta(days=8)]
    assert log_archive.expire(TODAY) == []
    files_after = spark.read.parquet(
        files_before[0].split("/file_date=")[0]
    ).inputFiles()
    assert sorted(files_after) == sorted(
        file
        for file in files_before
        if not any(f"={day}" in file for day in expired_dates)
    )
