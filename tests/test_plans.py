"""Tests for the physical plan properties that let queries scale to very large tables."""

import inspect
import re

import pytest
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.operators.partitioning import ensure_parallelism
from larder.plans.forecasting.queries import EXPLORATORY_REPORTS
from larder.registry import QUERIES
from tests.support import get_physical_plan, settings

READ_ONLY_QUERIES = [
    name
    for name, query in QUERIES.items()
    if "warehouse" not in inspect.signature(query).parameters
]
READ_ONLY_QUERIES += [
    "lineage_check",
    "product_sales_distribution",
    *(report.__name__ for report in EXPLORATORY_REPORTS),
]
NO_AUTO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_queries_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    spark, odd_dir, name
):
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert not re.search("CartesianProduct|NestedLoop|BatchEvalPython", plan)
    assert "BroadcastExchange" not in plan or "TakeOrderedAndProject(limit=10" in plan


def test_marts_push_down_load_date_filter_and_prune_columns(spark, odd_dir):
    plan = get_physical_plan(QUERIES["sales_by_product"](spark, odd_dir))
    assert plan.count("EqualTo(load_date,2025-06-30)") == 3
    assert (
        "struct<order_id:bigint,order_date:date,load_date:date,extracted_at:timestamp>"
        in plan
    )


@pytest.mark.parametrize("name", ["silver_orders", "silver_order_details"])
def test_partial_deduplication_runs_before_shuffle(spark, odd_dir, name):
    pre_shuffle_plan = get_physical_plan(QUERIES[name](spark, odd_dir)).split(
        "Exchange"
    )[1]
    assert re.search(r"partial_max_by|WindowGroupLimit.*Partial", pre_shuffle_plan)


@pytest.mark.parametrize(
    "name",
    [
        "sales_by_product",
        "sales_by_customer",
        "sales_by_category",
        "order_summary",
        "revenue_reconciliation",
    ],
)
def test_order_lines_are_shuffled_once_before_aggregation(spark, odd_dir, name):
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        plan = get_physical_plan(QUERIES[name](spark, odd_dir))
    assert count_shuffles_before_aggregation(plan, "order_details") == 1
    # The reconciliation also has to look up each order's customer.
    assert count_shuffles_before_aggregation(plan, "order_headers") == (
        3 if name == "revenue_reconciliation" else 1
    )


def count_shuffles_before_aggregation(plan: str, table: str) -> int:
    """Count the Exchange nodes between a table's only scan and the first partial sum."""
    nodes = [(len(re.match(r"[ :+-]*", line)[0]), line) for line in plan.splitlines()]
    (scan_index,) = [
        index for index, (_, line) in enumerate(nodes) if f"{table}.parquet" in line
    ]
    depth, shuffle_count = nodes[scan_index][0], 0
    for indent, line in reversed(nodes[:scan_index]):
        if indent < depth:
            if "partial_sum" in line:
                break
            depth = indent
            shuffle_count = shuffle_count + ("Exchange" in line)
    return shuffle_count


def test_order_id_filter_is_pushed_down(spark, odd_dir):
    assert "In(order_id, [1,2])" in get_physical_plan(
        QUERIES["order_lines"](spark, odd_dir, order_ids=[1, 2])
    )


def test_search_uses_category_as_join_key(spark, odd_dir):
    plan = get_physical_plan(QUERIES["storefront_search"](spark, odd_dir))
    assert re.search(r"Join \[coalesce\(_gram[^]]*search_category", plan)


def test_recent_orders_pushes_down_order_id_filter(spark, odd_dir):
    assert "In(order_id" in get_physical_plan(QUERIES["recent_orders"](spark, odd_dir))


@pytest.mark.parametrize(
    "name", ["span_log_scan", "span_nodes", "trace_summary", "edge_minute_buckets"]
)
def test_each_trace_line_is_parsed_once(spark, odd_dir, name):
    assert get_physical_plan(QUERIES[name](spark, odd_dir)).count("from_json") == 1


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    fact_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 1, id) AS key", "xxhash64(id) AS noise"
    )
    lookup_df = spark.range(60_000).groupBy(F.expr("id % 50000 AS key")).count()
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS | skew_settings):
        result_df = (
            lookup_join(fact_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.max("noise"), F.max("count"))
        )
        result_df.collect()
        assert "skew=true" in get_physical_plan(result_df)


def test_ensure_parallelism_skips_shuffle_with_enough_partitions(spark):
    assert "Exchange" not in get_physical_plan(
        ensure_parallelism(spark.range(0, 100, numPartitions=1000))
    )
