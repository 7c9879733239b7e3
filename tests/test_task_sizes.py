"""Tests that more order lines increase the task count rather than the task size, without changing results."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.clock import TODAY
from larder.operators import partitioning
from larder.plans.sales import marts
from larder.registry import QUERIES
from larder.sources.tables import DailyLoad
from tests.odd_tables import make_extract_row, write_tables
from tests.small_shop import TABLES, YESTERDAY, table
from tests.support import (
    assert_same_result,
    get_physical_plan,
    collect_rows,
    run_sql,
    settings,
)
from tests.test_plans import (
    NO_AUTO_BROADCAST_SETTINGS,
    count_shuffles_before_aggregation,
)

SMALL_TASK_SIZE = 400
# Lines are hash-partitioned by order, so some partitions are larger than average.
MAX_SKEW_RATIO = 1.5
LARGE_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"
}
SALES_REPORTS = [
    "mart_describe",
    "gold_aggregate",
    "category_trend",
    "correlation_matrix",
    "ml_training_sales",
    "monthly_trend",
    "product_totals",
    "regression_metrics",
    "sales_by_category",
    "sales_by_product",
    "sales_mart_incremental_refresh",
    "sales_mart_overview",
    "top_products_trend",
]
SALES_MODELS = [
    "sales_feature_importance",
    "sales_forecast_scoring",
    "sales_model_selection",
]


def get_partition_sizes(df: DataFrame) -> list[int]:
    return [
        size for _, size in collect_rows(df.groupBy(F.spark_partition_id()).count())
    ]


def is_loaded(row: dict, load_date: date) -> bool:
    return load_date == TODAY or row.get("order_id", 0) < 950


@pytest.fixture(scope="module")
def sales_dir(tmp_path_factory) -> str:
    """Write a year of synthetic orders with four lines each. Today's load has 50 more orders than yesterday's."""
    products = table(
        "product_id product_name category_id unit_price discontinued",
        *(
            (product_id, f"Jam {product_id}", 1 + product_id % 2, 1.0 + product_id, 0)
            for product_id in range(25)
        ),
    )
    orders = table(
        "order_id customer_id order_date",
        *(
            (order_id, "ALPHA", date(2024, 1 + order_id % 12, 1 + order_id % 28))
            for order_id in range(1_000)
        ),
    )
    order_lines = table(
        "order_id product_id unit_price quantity discount",
        *(
            (i // 4, i % 25, 1.0 + i % 25, 1 + i % 7, 0.25 * (i % 2))
            for i in range(4_000)
        ),
    )
    extracts = {
        name: [
            make_extract_row(day, **row)
            for day in (YESTERDAY, TODAY)
            for row in rows
            if is_loaded(row, day)
        ]
        for name, rows in {
            "products": products,
            "order_headers": orders,
            "order_details": order_lines,
        }.items()
    }
    return write_tables(tmp_path_factory.mktemp("sales"), **TABLES | extracts)


@pytest.fixture
def lines_per_task(spark, monkeypatch) -> list[int]:
    """Lower ROWS_PER_TASK to simulate large tables and record how many sold lines each task aggregates."""
    sizes, original_sold_lines = [], marts.sold_lines

    def sold_lines_spy(lines_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        sizes.extend(
            get_partition_sizes(sold_df := original_sold_lines(lines_df, orders_df))
        )
        return sold_df

    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", SMALL_TASK_SIZE)
    monkeypatch.setattr(marts, "sold_lines", sold_lines_spy)
    with settings(spark, NO_AUTO_BROADCAST_SETTINGS):
        yield sizes


def test_large_load_scales_beyond_configured_shuffle_partitions(spark):
    class LargeLoad(DailyLoad):
        def load(self, table: str) -> DataFrame:
            columns = (
                "id div 4 AS order_id",
                "id % 4 AS product_id",
                "timestamp_seconds(0) AS extracted_at",
            )
            return spark.range(1_200_000).selectExpr(*columns)

    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        sizes = get_partition_sizes(
            LargeLoad().current("order_details", partition_by="order_id")
        )
    assert sum(sizes) == 1_200_000 and max(sizes) <= 500_000


def test_repartition_by_size_is_not_coalesced_by_aqe(spark):
    with settings(spark, LARGE_PARTITION_SETTINGS):
        sizes = get_partition_sizes(
            partitioning.repartition_by_size(spark.range(900_000), "id")
        )
    assert sum(sizes) == 900_000 and max(sizes) <= 500_000


@pytest.mark.parametrize("partitions", ["2", "50"])
def test_order_lines_repartitioned_by_size_are_shuffled_once(
    spark, sales_dir, monkeypatch, partitions
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", SMALL_TASK_SIZE)
    with settings(
        spark, NO_AUTO_BROADCAST_SETTINGS | {"spark.sql.shuffle.partitions": partitions}
    ):
        assert (
            count_shuffles_before_aggregation(
                get_physical_plan(QUERIES["sales_by_product"](spark, sales_dir)),
                "order_details",
            )
            == 1
        )


@pytest.mark.parametrize("name", SALES_REPORTS)
def test_report_matches_sql_with_small_partitions(
    spark, sales_dir, lines_per_task, name
):
    assert_same_result(QUERIES[name](spark, sales_dir), run_sql(sales_dir, name))
    assert max(lines_per_task) <= MAX_SKEW_RATIO * SMALL_TASK_SIZE < sum(lines_per_task)


@pytest.mark.parametrize("name", SALES_REPORTS)
def test_report_keeps_small_partitions_despite_aqe_coalescing(
    spark, sales_dir, lines_per_task, monkeypatch, name
):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 2_000)
    with settings(spark, LARGE_PARTITION_SETTINGS):
        assert_same_result(QUERIES[name](spark, sales_dir), run_sql(sales_dir, name))
    assert max(lines_per_task) <= 2_000 < sum(lines_per_task)


@pytest.mark.parametrize("name", SALES_MODELS)
def test_model_training_data_is_built_from_small_partitions(
    spark, sales_dir, warehouse, lines_per_task, name
):
    assert QUERIES[name](spark, sales_dir, warehouse=warehouse).collect()
    assert_same_result(
        warehouse.read("gold.ml_training_sales"),
        run_sql(sales_dir, "ml_training_sales"),
    )
    assert max(lines_per_task) <= MAX_SKEW_RATIO * SMALL_TASK_SIZE < sum(lines_per_task)
