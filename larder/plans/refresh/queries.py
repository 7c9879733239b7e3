"""Warehouse jobs and audits. If no warehouse is passed, a job creates one in the scratch directory.

Each stage reads the persisted upstream layer, which is built from the input directory only if it is missing.
Jobs never overwrite existing rows with an empty load unless ``allow_empty`` is set.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from larder.clock import TODAY
from larder.functions.money import REPORT_TOTAL_TYPE
from larder.operators.integrity import count_orphans
from larder.plans.forecasting import queries as forecasting
from larder.plans.refresh import audits, bronze, daily, merge, quality, samples
from larder.plans.refresh.run import Run
from larder.plans.sales import queries as sales
from larder.plans.sales.silver import SILVER_SOURCES, Silver
from larder.sources.literals import create_literal_df
from larder.sources.schemas import (
    DAILY_EXTRACTS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    SHOP_TABLES,
)
from larder.sources.scratch import materialize, scratch_path
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse


def daily_sales_refresh(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Run the daily job from the extracts to the four marts, and report the size of every stored table."""
    warehouse = warehouse or Warehouse(spark)
    daily.refresh(
        warehouse, SourceTables(spark, data_dir, load_date), load_date, allow_empty
    )
    return audits.compute_table_metrics(
        warehouse, daily.DATA_TABLES + daily.LOG_TABLES
    ).drop("line_count")


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest the source tables for ``load_date`` into the bronze layer and return the ingestion log."""
    return bronze.ingest(
        Run(warehouse or Warehouse(spark), load_date),
        SourceTables(spark, data_dir, load_date),
    )


def silver_transform(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Build the silver layer from the daily bronze load, log the run, and return the data quality results."""
    run = Run(warehouse or Warehouse(spark), load_date)
    with run.logged("silver_transform", __name__):
        _ensure_bronze_loaded(run, data_dir, allow_empty)
        daily.write_silver(run)
        return daily.run_silver_quality_checks(run)


def gold_aggregate(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Build and write the four marts from the silver layer, log the run, and return each mart's totals."""
    run = Run(warehouse or Warehouse(spark), load_date)
    with run.logged("gold_aggregate", __name__):
        _ensure_bronze_loaded(run, data_dir, allow_empty)
        if not all(map(run.warehouse.exists, daily.SILVER_TABLES)):
            daily.write_silver(run)
        daily.store_marts(run)
    return audits.compute_table_metrics(run.warehouse, daily.MART_SOURCES).drop("layer")


def warehouse_backfill(
    spark: SparkSession,
    data_dir: str,
    first_date: date = TODAY - timedelta(days=2),
    last_date: date = TODAY + timedelta(days=1),
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Backfill a range of load dates and report silver and gold table metrics after each date."""
    warehouse = warehouse or Warehouse(spark)
    dates = [
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    ]
    report_rows = [
        (
            load_date,
            metrics.layer,
            metrics.table_name,
            status,
            metrics.row_count,
            metrics.total_sales,
        )
        for load_date, status in daily.backfill(
            warehouse, [SourceTables(spark, data_dir, day) for day in dates]
        )
        for metrics in audits.compute_table_metrics(
            warehouse, daily.TABLE_SOURCES
        ).collect()
    ]
    schema = "load_date date, layer string, table_name string, status string, row_count bigint"
    return create_literal_df(
        spark, report_rows, f"{schema}, total_sales {REPORT_TOTAL_TYPE}"
    )


def rerun_idempotency_check(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the daily job twice for one date and compare row counts. Fails if a silver key is no longer unique."""
    warehouse = warehouse or Warehouse(spark)
    source = SourceTables(spark, data_dir, load_date)
    daily.refresh(warehouse, source, load_date)
    first_run_metrics = materialize(
        audits.compute_table_metrics(warehouse, daily.DATA_TABLES).coalesce(1),
        "row-counts",
    )
    daily.refresh(warehouse, source, load_date)

    silver_tables = [
        audits.KeyedTable(
            "silver",
            name,
            PRIMARY_KEYS[source_name],
            partial(warehouse.read, f"silver.{name}"),
        )
        for name, source_name in SILVER_SOURCES.items()
    ]
    if (
        violations := audits.audit_primary_keys(spark, silver_tables)
        .filter("verdict != 'OK'")
        .collect()
    ):
        raise RuntimeError(
            f"After the second run, silver keys are not unique: {violations}"
        )
    return audits.compare_counts(
        first_run_metrics, audits.compute_table_metrics(warehouse, daily.DATA_TABLES)
    )


def silver_orders_merge(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Merge the daily orders snapshot into the previous day's table and return each order's change type."""
    warehouse = warehouse or Warehouse(spark)
    changes = merge.ORDERS.advance(
        warehouse, partial(sales.silver_orders, spark, data_dir), load_date, allow_empty
    )
    return (
        warehouse.read(merge.ORDERS.name)
        .join(changes.select("order_id", "change_type"), "order_id", "full")
        .fillna({"change_type": "unchanged"})
        .select("order_id", "change_type", "order_date", "shipped_date", "ship_country")
    )


def sales_mart_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    allow_empty: bool = False,
) -> DataFrame:
    """Incrementally refresh the previous day's product mart and return the restated product-month rows.

    The extracts are full snapshots with no change log, so detecting deleted order lines requires a full scan
    anyway. The same scan computes the new totals; the diff and the writes only process aggregated mart rows.
    """
    build_mart = partial(sales.sales_by_product, spark, data_dir)
    changes = merge.PRODUCT_MART.advance(
        warehouse or Warehouse(spark), build_mart, load_date, allow_empty
    )
    total_exprs = (
        "old.total_sales AS old_total_sales",
        "new.total_sales AS new_total_sales",
    )
    return changes.selectExpr(*merge.PRODUCT_MART.keys, "change_type", *total_exprs)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each raw source table, flagging unreadable tables."""
    source = SourceTables(spark, data_dir)
    return audits.count_tables(
        spark,
        bronze.SOURCE_TABLES,
        lambda table: spark.read.parquet(source.path(table)),
    )


def load_date_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per extract and load date to detect partial or duplicate loads."""
    source = SourceTables(spark, data_dir)
    return audits.count_by_load_date(
        {table: source.read(table) for table in DAILY_EXTRACTS}
    )


def duplicate_key_audit(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Count primary key duplicates in the raw tables across all loads and in the silver tables for ``load_date``."""
    source = SourceTables(spark, data_dir, load_date)
    raw_tables = [
        audits.KeyedTable("bronze", name, keys, partial(source.read, name))
        for name, keys in PRIMARY_KEYS.items()
    ]
    silver_tables = [
        audits.KeyedTable(
            "silver",
            name,
            PRIMARY_KEYS[source_name],
            partial(getattr, Silver(source), name),
        )
        for name, source_name in SILVER_SOURCES.items()
    ]
    return audits.audit_primary_keys(spark, raw_tables + silver_tables)


def raw_quality_checks(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Run the silver data quality rules on the raw load to expose issues in the source data."""
    return quality.evaluate(
        quality.RAW_RULES, SourceTables(spark, data_dir, load_date).load
    )


def foreign_key_audit(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Count orphaned rows in the current data for each foreign key in the shop schema."""
    source = SourceTables(spark, data_dir, load_date)
    return count_orphans(
        {table: source.current(table) for table in SHOP_TABLES}, FOREIGN_KEYS
    )


def sample_export(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export small source tables in full and ten rows of each large one as CSV, and return an export summary."""
    source = SourceTables(spark, data_dir)
    table_paths = {f"bronze.{table}": source.path(table) for table in SHOP_TABLES}
    export_root = export_dir or scratch_path(spark, "exports")
    exports = samples.export_samples(
        spark,
        table_paths,
        lambda table: spark.read.parquet(table_paths[table]),
        export_root,
    )
    return samples.build_table_of_contents(spark, exports).select(
        "table_name", "total_rows", "exported_rows", "mode"
    )


def warehouse_sample_export(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    export_dir: str | None = None,
) -> DataFrame:
    """Export samples of all warehouse tables and return a summary for the daily job's tables and the training table.

    If a warehouse is passed, its tables are not modified. ``export_dir`` defaults to the warehouse's ``exports``
    directory.
    """
    if warehouse is None:
        warehouse = daily.filled(None, SourceTables(spark, data_dir, load_date))
        forecasting.ml_training_sales(spark, data_dir, load_date, warehouse)
    export_root = export_dir or warehouse.path("exports")
    exports = samples.export_samples(
        spark, samples.find_tables(warehouse), warehouse.read, export_root
    )
    summary_tables = {*daily.DATA_TABLES, *daily.LOG_TABLES, forecasting.TRAINING_TABLE}
    return samples.build_table_of_contents(
        spark,
        [
            export
            for export in exports
            if f"{export.layer}.{export.table_name}" in summary_tables
        ],
    )


def _ensure_bronze_loaded(run: Run, data_dir: str, allow_empty: bool) -> None:
    if not run.warehouse.tables("bronze"):
        bronze.ingest(
            run,
            SourceTables(run.warehouse.spark, data_dir, run.load_date),
            daily.REQUIRED_SOURCES,
        )
    daily.validate_sources(run, allow_empty)
