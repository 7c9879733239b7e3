"""Tests for jobs that read upstream output from a shared warehouse instead of the source directory."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from larder.clock import TODAY
from larder.plans.forecasting import queries as forecasting
from larder.plans.governance import catalog
from larder.plans.governance import queries as governance
from larder.plans.refresh import bronze, daily
from larder.plans.refresh import queries as refresh
from larder.plans.refresh.run import MissingSource, Run
from larder.plans.tracing import queries as tracing
from larder.sources.schemas import DAILY_EXTRACTS
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse
from tests.odd_tables import MALFORMED_LINES, write_tables
from tests.small_shop import TABLES, YESTERDAY
from tests.support import (
    assert_same_result,
    list_data_files,
    collect_rows,
    run_sql,
    collect_sorted_rows,
)

MISSING_DATA_DIR = "no-such-folder"
TOMORROW = TODAY + timedelta(days=1)


@pytest.fixture(scope="module")
def staged(spark, shop_dir, tmp_path_factory) -> Warehouse:
    """Return a warehouse populated by running the bronze, silver and gold jobs separately."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("staged")))
    refresh.bronze_ingest(spark, shop_dir, TODAY, warehouse)
    refresh.silver_transform(spark, MISSING_DATA_DIR, TODAY, warehouse)
    silver_files = list_data_files(warehouse.path("silver"))
    refresh.gold_aggregate(spark, MISSING_DATA_DIR, TODAY, warehouse)
    assert list_data_files(warehouse.path("silver")) == silver_files
    return warehouse


def list_derived_table_files(warehouse: Warehouse) -> list[dict]:
    return [list_data_files(warehouse.path(table)) for table in daily.TABLE_SOURCES]


def test_analysis_reads_stored_marts_without_modifying_them(spark, shop_dir, staged):
    files_before = list_derived_table_files(staged)
    results = {
        name: metrics
        for name, *metrics in collect_rows(
            forecasting.sales_analysis_run(spark, MISSING_DATA_DIR, TODAY, staged)
        )
    }
    assert len(results) == 13 and list_derived_table_files(staged) == files_before
    assert results["monthly_trend"] == [3, Decimal("60.26")] and results[
        "product_coverage"
    ] == [2, Decimal("60.26")]
    assert results["correlation_matrix"] == [9, None] and results[
        "sales_model_selection"
    ] == [0, None]
    for table in (
        forecasting.TRAINING_TABLE,
        *(f"reports.{report.__name__}" for report in forecasting.EXPLORATORY_REPORTS),
    ):
        assert_same_result(staged.read(table), run_sql(shop_dir, table.split(".")[1]))


def test_data_dictionary_profiles_stored_tables_and_supports_tag_search(spark, staged):
    dictionary_rows = governance.warehouse_data_dictionary(
        spark, MISSING_DATA_DIR, warehouse=staged
    ).collect()
    counts = {
        (row.schema_name, row.table_name, row.column_name): (
            row.row_count,
            row.null_count,
        )
        for row in dictionary_rows
    }
    assert (
        counts["bronze", "order_headers", "freight"],
        counts["silver", "orders", "freight"],
    ) == ((6, 4), (4, 0))
    assert len({key[:2] for key in counts}) == 18 and all(
        row.column_comment for row in dictionary_rows
    )
    searches = {
        "sales": catalog.match_tables_by_tags(domain="sales"),
        "personal tables": catalog.match_tables_by_tags(pii="true"),
        "personal columns": catalog.match_columns_by_tags(pii="true"),
        "marts": catalog.match_tables_by_tags(layer="gold", data_type="aggregate"),
    }
    match_counts_df = (
        catalog.search(staged.read("ops.catalog_tables"), searches)
        .groupBy("search_name")
        .count()
    )
    assert dict(collect_rows(match_counts_df)) == {
        "sales": 8,
        "personal tables": 3,
        "personal columns": 12,
        "marts": 4,
    }


def test_export_discovers_all_tables_and_skips_unreadable_table(
    spark, staged, tmp_path, caplog
):
    staged.replace_all(
        {"lab.trial": spark.range(101), "lab._temporary_copy": spark.range(1)}
    )
    # Simulate a corrupt table.
    Path(staged.path("lab.broken")).mkdir()
    Path(staged.path("lab.broken"), "part.parquet").write_text(
        "this is no Parquet file"
    )
    files_before = list_data_files(staged.location)
    restarted_warehouse = Warehouse(spark, staged.location, f"{staged.name}_restarted")

    sheets = collect_rows(
        refresh.warehouse_sample_export(
            spark,
            MISSING_DATA_DIR,
            warehouse=restarted_warehouse,
            export_dir=f"{tmp_path}/new",
        )
    )
    assert list(dict.fromkeys(sheet[0] for sheet in sheets)) == [
        "gold",
        "silver",
        "bronze",
        "ops",
    ]
    assert [sheet[3] for sheet in sheets] == list(range(1, len(sheets) + 1)) and len(
        sheets
    ) >= 18
    assert [sheet[4:] for sheet in sheets if sheet[2] == "orders (silver)"] == [
        (4, 4, "full")
    ]
    assert [table_dir.name for table_dir in tmp_path.glob("new/20*/lab/*")] == ["trial"]
    assert (
        "Could not read lab.broken" in caplog.text
        and list_data_files(staged.location) == files_before
    )


@pytest.mark.parametrize("absent", daily.REQUIRED_SOURCES)
def test_missing_source_fails_jobs_without_modifying_derived_tables(
    spark, staged, tmp_path, absent
):
    next_day_extracts = {
        table: [row | {"load_date": TOMORROW} for row in TABLES[table]]
        for table in DAILY_EXTRACTS
    }
    data_dir = write_tables(tmp_path, **TABLES | next_day_extracts | {absent: []})
    files_before = list_derived_table_files(staged)
    jobs = [
        refresh.daily_sales_refresh,
        refresh.gold_aggregate,
        refresh.silver_transform,
    ]
    for job in jobs:
        with pytest.raises(MissingSource, match=f"{absent} has no rows for {TOMORROW}"):
            job(spark, data_dir, TOMORROW, staged)
    assert list_derived_table_files(staged) == files_before
    latest_runs = (
        staged.read("ops.job_runs")
        .orderBy("start_time")
        .select("job_name", "status")
        .tail(3)
    )
    assert latest_runs == [(job.__name__, "FAILURE") for job in jobs]


def test_backfill_continues_after_missing_day_and_allow_empty_overrides_check(
    spark, shop_dir, empty_dir, warehouse
):
    report_df = refresh.warehouse_backfill(spark, shop_dir, warehouse=warehouse)
    details_report_df = report_df.filter("table_name = 'order_details'").select(
        "load_date", "status", "row_count", "total_sales"
    )
    assert report_df.count() == 32 and collect_sorted_rows(details_report_df) == [
        (date(2025, 6, 28), "SUCCESS", 0, None),
        (YESTERDAY, "SUCCESS", 1, Decimal("20.00")),
        (TODAY, "SUCCESS", 5, Decimal("67.26")),
        (TOMORROW, "FAILURE", 5, Decimal("67.26")),
    ]
    assert collect_sorted_rows(
        warehouse.read("ops.job_runs").groupBy("status").count()
    ) == [("FAILURE", 1), ("SUCCESS", 3)]
    assert warehouse.read("ops.dq_results").count() == 9

    daily_sources = [
        SourceTables(spark, shop_dir, YESTERDAY),
        SourceTables(spark, shop_dir, date(2025, 6, 28)),
    ]
    assert [status for _, status in daily.backfill(warehouse, daily_sources)] == [
        "FAILURE",
        "SUCCESS",
    ]

    bronze.ingest(
        Run(warehouse, TODAY), SourceTables(spark, empty_dir), ["order_headers"]
    )
    refresh.silver_transform(
        spark, MISSING_DATA_DIR, TODAY, warehouse, allow_empty=True
    )
    assert not warehouse.has_rows("silver.orders") and warehouse.has_rows(
        "silver.products"
    )


def test_trace_capture_is_idempotent_and_replays_from_stored_spans(
    spark, shop_dir, tmp_path, warehouse
):
    expected_counts = tracing.trace_capture(spark, shop_dir, warehouse).toArrow()
    expected_buckets = tracing.trace_capture_replay(
        spark, shop_dir, warehouse=warehouse
    ).toArrow()
    map_only_dir = write_tables(tmp_path / "source", trace_map=TABLES["trace_map"])
    Path(
        warehouse.path(tracing.SPAN_FILES), f"file_date={TODAY}", "torn.json"
    ).write_text("\n".join(MALFORMED_LINES))
    replayed_df = tracing.trace_capture_replay(
        spark, map_only_dir, warehouse=warehouse, replay_only=True
    )
    assert_same_result(replayed_df, expected_buckets)
    assert_same_result(
        tracing.trace_capture(spark, map_only_dir, warehouse), expected_counts
    )
