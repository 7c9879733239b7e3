"""Post-ingestion stages of the daily refresh, and the jobs that orchestrate them.

Stages exchange data only through warehouse tables and overwrite their output, so each can run independently and a
run that fails at any point can safely be rerun.
"""

import logging
from collections.abc import Iterable, Iterator
from datetime import date
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.partitioning import repartition_by_size
from larder.plans.refresh import bronze, merge, quality
from larder.plans.refresh.run import FAILURE, SUCCESS, MissingSource, Run
from larder.plans.sales import marts
from larder.plans.sales.silver import SILVER_SOURCES, Silver
from larder.session import run_concurrently
from larder.sources.schemas import SHOP_TABLES
from larder.sources.tables import DailyLoad, SourceTables
from larder.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold", "ops")
SILVER_TABLES = tuple(f"silver.{table}" for table in SILVER_SOURCES)
# Upstream tables for each mart.
MART_SOURCES = {
    "gold.sales_by_product": (
        "silver.order_details",
        "silver.orders",
        "silver.products",
    ),
    "gold.sales_by_customer": (
        "silver.order_details",
        "silver.orders",
        "silver.customers",
    ),
    "gold.sales_by_category": (
        "silver.order_details",
        "silver.orders",
        "silver.products",
        "bronze.categories",
    ),
    "gold.order_summary": ("silver.order_details", "silver.orders"),
}
TABLE_SOURCES = {
    f"silver.{table}": (f"bronze.{source}",) for table, source in SILVER_SOURCES.items()
} | MART_SOURCES
LINEAGE_EDGES = tuple(
    (source, table) for table, sources in TABLE_SOURCES.items() for source in sources
)
DATA_TABLES = (*(f"bronze.{table}" for table in SHOP_TABLES), *TABLE_SOURCES)
LOG_TABLES = ("ops.ingestion_log", "ops.dq_results", "ops.job_runs")
# Map each source required by the marts to the first downstream table that would be empty without it.
REQUIRED_SOURCES = {
    source.removeprefix("bronze."): table
    for source, table in LINEAGE_EDGES
    if source.startswith("bronze.")
}
_MONTHLY_TABLES = {table.name: table for table in (merge.ORDERS, merge.PRODUCT_MART)}


def refresh(
    warehouse: Warehouse, source: DailyLoad, load_date: date, allow_empty: bool = False
) -> Run:
    """Process a daily load through bronze, silver and gold under a single run ID, and log the run.

    Failures in optional sources are tolerated. If ``validate_sources`` rejects the load, the run stops after
    ingestion and leaves the existing silver and gold tables unchanged.
    """
    for layer in LAYERS:
        warehouse.create_layer(layer)
    run = Run(warehouse, load_date)
    with run.logged("daily_sales_refresh", __name__):
        bronze.ingest(run, source)
        _build_silver_and_gold(run, allow_empty)
    return run


def filled(warehouse: Warehouse | None, source: SourceTables) -> Warehouse:
    """Return the warehouse, creating one if none is given. Populate it from the source's daily load only if empty."""
    warehouse = warehouse or Warehouse(source.spark)
    if not warehouse.layers():
        refresh(warehouse, source, source.load_date)
    return warehouse


def backfill(
    warehouse: Warehouse, days: Iterable[SourceTables]
) -> Iterator[tuple[date, str]]:
    """Ingest all days, then build silver and gold in date order, yielding each status before the next day overwrites them.

    A day that fails source validation is logged as a failure and leaves silver and gold unchanged; later days still run.
    """
    runs = []
    for source in sorted(days, key=lambda source: source.load_date):
        runs.append(Run(warehouse, source.load_date))
        bronze.ingest(runs[-1], source)
    for run in runs:
        try:
            with run.logged("warehouse_backfill", __name__):
                _build_silver_and_gold(run, allow_empty=False)
        except MissingSource as error:
            logger.warning("%s", error)
            yield run.load_date, FAILURE
        else:
            yield run.load_date, SUCCESS


def validate_sources(
    run: Run, allow_empty: bool = False, sources: Iterable[str] = REQUIRED_SOURCES
) -> None:
    """Raise ``MissingSource`` if the day's bronze load lacks a required source. Every job calls this before writing.

    Validation fails if a required source failed to load, or is empty while its downstream table has rows.
    Set ``allow_empty`` to accept a source that is legitimately empty. A low row count alone does not fail validation.
    """
    warehouse = run.warehouse
    bronze_load = bronze.BronzeLoad(run.warehouse, run.load_date)
    failed_tables = {load.table_name for load in run.loads if load.status == FAILURE}
    for source in sources:
        target_table = REQUIRED_SOURCES[source]
        if source in failed_tables or not warehouse.exists(f"bronze.{source}"):
            raise MissingSource(f"{source} was not loaded for {run.load_date}.")
        if (
            not allow_empty
            and warehouse.has_rows(target_table)
            and bronze_load.load(source).isEmpty()
        ):
            raise MissingSource(
                f"{source} has no rows for {run.load_date}, which would empty {target_table}."
            )


def write_silver(run: Run) -> None:
    """Overwrite the four silver tables with cleaned rows from the day's bronze load."""
    silver = Silver(bronze.BronzeLoad(run.warehouse, run.load_date))
    _write_tables(
        run, {f"silver.{table}": getattr(silver, table) for table in SILVER_SOURCES}
    )


def run_silver_quality_checks(run: Run) -> DataFrame:
    """Run the quality rules on the stored silver tables, append to ``ops.dq_results`` and return this run's rows."""
    results = quality.evaluate(quality.SILVER_RULES, run.warehouse.read)
    log_df = results.select(
        "rule_name", F.lit(run.run_id).alias("run_id"), *results.columns[1:]
    )
    return run.warehouse.append("ops.dq_results", log_df.coalesce(1)).filter(
        F.col("run_id") == run.run_id
    )


def store_marts(run: Run) -> None:
    """Rebuild the four marts from the stored silver tables and the day's categories, scanning the order lines once."""
    customers, orders, order_lines, products = map(run.warehouse.read, SILVER_TABLES)
    categories = bronze.BronzeLoad(run.warehouse, run.load_date).current("categories")
    sales = marts.sold_lines(repartition_by_size(order_lines, "order_id"), orders)
    monthly_product_sales, daily_customer_sales = (
        marts.aggregate_sales_by_grouping_sets(
            sales,
            ["product_id", *marts.MONTH_COLUMNS],
            ["customer_id", "order_date", *marts.MONTH_COLUMNS],
        )
    )
    gold_tables = {
        "gold.sales_by_product": marts.sales_by_product(
            monthly_product_sales, products
        ),
        "gold.sales_by_customer": marts.sales_by_customer(
            daily_customer_sales, customers
        ),
        "gold.sales_by_category": marts.sales_by_category(
            monthly_product_sales, products, categories
        ),
        "gold.order_summary": marts.order_summary(daily_customer_sales),
    }
    _write_tables(run, gold_tables)


def _build_silver_and_gold(run: Run, allow_empty: bool) -> None:
    validate_sources(run, allow_empty)
    write_silver(run)
    run_concurrently(
        run.warehouse.spark,
        call,
        [lambda: store_marts(run), lambda: run_silver_quality_checks(run)],
    )


def _write_tables(run: Run, tables: dict[str, DataFrame]) -> None:
    def write_table(table: str) -> None:
        if table in _MONTHLY_TABLES:
            _MONTHLY_TABLES[table].store(run.warehouse, tables[table])
        else:
            run.warehouse.replace(table, tables[table])
        run.record_flow(TABLE_SOURCES[table], table)

    run_concurrently(run.warehouse.spark, write_table, tables)
