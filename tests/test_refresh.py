"""Tests for the daily refresh: output tables, logging, reruns, failure recovery and missing sources."""

import csv
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from larder.clock import TODAY
from larder.plans.governance import queries as governance
from larder.plans.governance import runs
from larder.plans.refresh import bronze, daily, merge, quality
from larder.plans.refresh import queries as refresh
from larder.plans.refresh.run import MissingSource
from larder.plans.sales import queries as sales
from larder.plans.sales.silver import SILVER_SOURCES
from larder.sources.literals import create_literal_df
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse
from tests.odd_tables import make_extract_row, write_tables
from tests.support import (
    assert_same_result,
    list_data_files,
    get_physical_plan,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)

YESTERDAY = date(2025, 6, 29)


def fail(*_):
    raise ConnectionError("the cluster went away")


@pytest.fixture(scope="module")
def eventful_warehouse(spark, odd_dir, tmp_path_factory):
    """Return a warehouse after yesterday's run, a failed run today, and a retry with no tables registered."""
    initial_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("eventful")))
    refresh.daily_sales_refresh(spark, odd_dir, YESTERDAY, initial_warehouse)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(daily, "store_marts", fail)
        refresh.daily_sales_refresh(spark, odd_dir, TODAY, initial_warehouse)
    restarted_warehouse = Warehouse(
        spark, initial_warehouse.location, name=f"{initial_warehouse.name}_restarted"
    )
    refresh.daily_sales_refresh(spark, odd_dir, TODAY, restarted_warehouse)
    return restarted_warehouse


@pytest.mark.parametrize(
    "table", [*(f"silver.{name}" for name in SILVER_SOURCES), *daily.MART_SOURCES]
)
def test_earlier_loads_and_restarts_do_not_affect_results(
    eventful_warehouse, odd_dir, table
):
    query_name = table.replace("silver.", "silver_").removeprefix("gold.")
    assert_same_result(eventful_warehouse.read(table), run_sql(odd_dir, query_name))


@pytest.mark.parametrize("load_date", [YESTERDAY, TODAY])
def test_bronze_stores_raw_loads_partitioned_by_date(
    spark, eventful_warehouse, odd_dir, load_date
):
    stored_df = bronze.BronzeLoad(eventful_warehouse, load_date).load("order_details")
    assert_same_result(
        stored_df, SourceTables(spark, odd_dir, load_date).load("order_details")
    )
    assert (
        f"= {load_date})]" in get_physical_plan(stored_df).split("PartitionFilters")[1]
    )


def test_all_logs_record_every_run_by_run_id(eventful_warehouse):
    job_runs_df = eventful_warehouse.read("ops.job_runs").orderBy("start_time")
    assert collect_rows(job_runs_df.select("status")) == [
        ("SUCCESS",),
        ("FAILURE",),
        ("SUCCESS",),
    ]
    for log_table, entries_per_run in {
        "ops.ingestion_log": 8,
        "ops.dq_results": 3,
    }.items():
        counts_df = eventful_warehouse.read(log_table).groupBy("run_id").count()
        assert collect_sorted_rows(counts_df) == sorted(
            (run["run_id"], entries_per_run) for run in job_runs_df.collect()
        )
    assert (
        collect_rows(
            runs.summarize_ingestion(job_runs_df).select(
                "tables_attempted", "tables_loaded"
            )
        )
        == [(8, 7)] * 3
    )


def test_run_records_lineage_for_completed_writes(eventful_warehouse):
    job_runs_df = eventful_warehouse.read("ops.job_runs")
    assert collect_rows(
        job_runs_df.orderBy("start_time").selectExpr("size(lineage)")
    ) == [(16,), (4,), (16,)]
    assert (
        governance.lineage_check(
            eventful_warehouse.spark, "", eventful_warehouse
        ).first()["found_count"]
        == 16
    )
    assert all(eventful_warehouse.exists(source) for source, _ in daily.LINEAGE_EDGES)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_ingestion_log_and_quality_results(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    log_df = refresh.bronze_ingest(spark, data_dir)
    assert_same_result(
        log_df.drop("run_id", "duration_sec"), run_sql(data_dir, "bronze_load_outcomes")
    )
    assert log_df.filter("(status = 'FAILURE') != (duration_sec = 0)").isEmpty()
    assert_same_result(
        refresh.silver_transform(spark, data_dir).drop("run_id"),
        run_sql(data_dir, "silver_rule_outcomes"),
    )


def test_reloading_from_empty_source_clears_partition(
    spark, odd_dir, empty_dir, warehouse
):
    refresh.bronze_ingest(spark, odd_dir, warehouse=warehouse)
    refresh.bronze_ingest(spark, empty_dir, warehouse=warehouse)
    assert warehouse.read("bronze.customers").isEmpty()


def test_unreadable_table_is_reported_and_other_tables_are_ingested(
    spark, tmp_path, odd_rows, warehouse
):
    data_dir = write_tables(tmp_path / "source", **odd_rows)
    # Simulate a corrupt Parquet file.
    Path(data_dir, "products.parquet").write_text("this is no Parquet file")
    assert ("products", "MISSING", None, None) in collect_rows(
        refresh.table_counts(spark, data_dir)
    )
    errors_df = (
        refresh.duplicate_key_audit(spark, data_dir)
        .filter("verdict = 'ERROR'")
        .select("layer", "table_name")
    )
    assert collect_sorted_rows(errors_df) == [
        ("bronze", "products"),
        ("silver", "products"),
    ]

    with pytest.raises(MissingSource, match="products"):
        refresh.daily_sales_refresh(spark, data_dir, warehouse=warehouse)
    assert warehouse.read("ops.ingestion_log").filter("status = 'SUCCESS'").count() == 6
    assert not warehouse.exists("silver.orders")


def test_bronze_accepts_added_column_and_rejects_missing_column(
    spark, tmp_path, warehouse
):
    customers = [
        make_extract_row(day, customer_id="ALPHA") for day in (YESTERDAY, TODAY)
    ]
    data_dir = write_tables(tmp_path / "source", customers=customers)
    refresh.bronze_ingest(spark, data_dir, YESTERDAY, warehouse)
    customers_path, details_path = (
        f"{data_dir}/{table}.parquet" for table in ("customers", "order_details")
    )
    pq.write_table(
        pq.read_table(customers_path).append_column("tier", [["gold"] * 2]),
        customers_path,
    )
    pq.write_table(pq.read_table(details_path).drop_columns("discount"), details_path)

    failed_df = (
        refresh.bronze_ingest(spark, data_dir, TODAY, warehouse)
        .filter("status = 'FAILURE'")
        .select("table_name")
    )
    assert collect_sorted_rows(failed_df) == [("order_details",), ("territories",)]
    for instance in (
        warehouse,
        Warehouse(spark, warehouse.location, name=f"{warehouse.name}_later"),
    ):
        stored_df = instance.read("bronze.customers").select("load_date", "tier")
        assert collect_sorted_rows(stored_df) == [(YESTERDAY, None), (TODAY, "gold")]


def test_quality_rules_compare_violation_count_to_threshold(spark):
    df = create_literal_df(
        spark, [(1, -1), (1, 0), (1, None), (2, -5)], "key int, price int"
    )
    rules = [
        quality.QualityRule("unique", "t", quality.unique("key")),
        quality.QualityRule("filled", "t", quality.not_null("price"), threshold=1),
        quality.QualityRule(
            "positive", "t", quality.non_negative("price"), threshold=1
        ),
    ]
    results_df = quality.evaluate(rules, lambda _: df).select(
        "rule_name", "fail_count", "result"
    )
    assert collect_sorted_rows(results_df) == [
        ("filled", 1, "PASS"),
        ("positive", 2, "FAIL"),
        ("unique", 2, "FAIL"),
    ]


def test_incremental_merges_match_full_rebuild_and_are_idempotent(
    spark, odd_dir, warehouse
):
    refresh.daily_sales_refresh(spark, odd_dir, YESTERDAY, warehouse)
    merge_jobs = {
        "silver.orders": (refresh.silver_orders_merge, "silver_orders"),
        "gold.sales_by_product": (
            refresh.sales_mart_incremental_refresh,
            "sales_by_product",
        ),
    }
    for table, (job, query_name) in merge_jobs.items():
        assert (
            not job(spark, odd_dir, TODAY, warehouse)
            .filter("change_type != 'unchanged'")
            .isEmpty()
        )
        assert_same_result(warehouse.read(table), run_sql(odd_dir, query_name))
        files_before = list_data_files(warehouse.path(table))
        assert (
            job(spark, odd_dir, TODAY, warehouse)
            .filter("change_type != 'unchanged'")
            .isEmpty()
        )
        with pytest.raises(MissingSource):
            job(spark, odd_dir, date(2025, 7, 1), warehouse)
        assert list_data_files(warehouse.path(table)) == files_before


def test_merge_rewrites_only_changed_partitions_and_recovers_from_failure(
    spark, tmp_path, warehouse, monkeypatch
):
    def make_order(load_date, order_id, month):
        return make_extract_row(
            load_date, order_id=order_id, order_date=date(2025, month, 1)
        )

    orders = [
        make_order(YESTERDAY, 1, 1),
        make_order(YESTERDAY, 2, 2),
        make_order(TODAY, 1, 1),
        make_order(TODAY, 2, 3),
    ]
    data_dir = write_tables(tmp_path / "source", order_headers=orders)
    merge.ORDERS.store(warehouse, sales.silver_orders(spark, data_dir, YESTERDAY))
    january_files = list_data_files(
        Path(warehouse.path(merge.ORDERS.name), "_partition=2025-01")
    )

    replace_partitions = warehouse.replace_partitions
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            warehouse,
            "replace_partitions",
            lambda *args: fail(replace_partitions(*args[:3])),
        )
        refresh.silver_orders_merge(spark, data_dir, warehouse=warehouse)
    report_df = refresh.silver_orders_merge(spark, data_dir, warehouse=warehouse)

    assert collect_sorted_rows(report_df.select("order_id", "change_type")) == [
        (1, "unchanged"),
        (2, "updated"),
    ]
    assert_same_result(
        warehouse.read("silver.orders"), run_sql(data_dir, "silver_orders")
    )
    assert (
        january_files
        and list_data_files(
            Path(warehouse.path(merge.ORDERS.name), "_partition=2025-01")
        )
        == january_files
    )


def test_export_writes_small_tables_in_full_and_samples_large_tables(spark, tmp_path):
    def make_employees(count):
        return [
            {"employee_id": n, "notes": 'two\nlines, "quoted"', "photo": b"\x00\xff"}
            for n in range(count)
        ]

    suppliers = [{"supplier_id": supplier_id} for supplier_id in range(101)]
    data_dir = write_tables(
        tmp_path / "source", employees=make_employees(100), suppliers=suppliers
    )
    manifest_df = refresh.sample_export(spark, data_dir, str(tmp_path / "exports"))
    assert collect_sorted_rows(manifest_df) == [
        ("employees", 100, 100, "full"),
        ("suppliers", 101, 10, "sample"),
    ]
    (csv_path,) = tmp_path.glob("exports/20*/bronze/employees/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        assert {(row["notes"], row["photo"]) for row in csv.DictReader(csv_file)} == {
            ('two\nlines, "quoted"', "00FF")
        }
