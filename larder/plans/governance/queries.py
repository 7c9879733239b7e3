"""Queries on the platform's run log, catalog and lineage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.clock import TODAY
from larder.operators.joins import union_all
from larder.operators.profiling import count_nulls
from larder.plans.governance import annotations, catalog, lineage, runs
from larder.plans.refresh import bronze, daily
from larder.plans.refresh.run import Run
from larder.sources.schemas import EXTRACT_COLUMNS, SHOP_TABLES
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse


def recent_job_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently started job runs."""
    return runs.get_latest_runs(
        SourceTables(spark, data_dir).runs(
            "job_name", "status", "start_time", "end_time"
        )
    )


def job_run_summary(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Count runs by date, job and status over the last seven days."""
    return runs.summarize_daily_runs(
        SourceTables(spark, data_dir).runs("job_name", "status", "start_time"),
        load_date,
    )


def job_success_rate(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Check whether the job success rate over the last seven days is at least 80 percent."""
    return runs.compute_success_rate(
        SourceTables(spark, data_dir).runs("status", "start_time"), load_date
    )


def ingestion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of tables and rows loaded by each ingestion run."""
    return runs.summarize_ingestion(
        SourceTables(spark, data_dir).runs("load_date", "loads")
    )


def ingestion_for_day(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return all table loads logged for the load date, including failures."""
    return runs.get_table_loads_for_date(
        SourceTables(spark, data_dir).runs("load_date", "loads"), load_date
    )


def missing_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each of the 25 expected tables exists in the catalog."""
    return catalog.check_tables(_read_catalog_tables(spark, data_dir))


def metadata_snapshot(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write and return a snapshot of all table and column comments across the four layers."""
    snapshot = catalog.comment_snapshot(_read_catalog_tables(spark, data_dir))
    return (warehouse or Warehouse(spark)).replace("ops.metadata_snapshot", snapshot)


def tag_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all table and column tags in the catalog, one per row."""
    return catalog.list_tags(_read_catalog_tables(spark, data_dir))


def catalog_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run six predefined searches to check that tables are discoverable by their tags and comments."""
    searches = {
        "sales_domain": catalog.match_tables_by_tags(domain="sales"),
        "pii_tables": catalog.match_tables_by_tags(pii="true"),
        "pii_columns": catalog.match_columns_by_tags(pii="true"),
        "aggregates": catalog.match_tables_by_tags(data_type="aggregate"),
        "gold_sales": catalog.match_tables_by_tags(layer="gold", domain="sales"),
        "keyword": catalog.match_tables_by_comment("売上"),
    }
    return catalog.search(_read_catalog_tables(spark, data_dir), searches)


def catalog_annotate(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Ingest the bronze tables, apply comments and tags, and return the catalog metadata for each source column."""
    warehouse = warehouse or Warehouse(spark)
    bronze.ingest(
        Run(warehouse, load_date), SourceTables(spark, data_dir, load_date), SHOP_TABLES
    )
    tables = [f"bronze.{table}" for table in SHOP_TABLES]
    annotations.annotate_from_glossary(warehouse, tables)
    report = annotations.build_column_report(
        annotations.read_annotations(warehouse, tables)
    )
    return report.filter(
        ~F.col("column_name").isin(*EXTRACT_COLUMNS, *bronze.AUDIT_COLUMNS)
    )


def warehouse_data_dictionary(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the description, type, row count and null count of each column in the daily job's tables.

    A populated warehouse is not refreshed. Tables without annotations are annotated from the glossary.
    """
    warehouse = daily.filled(warehouse, SourceTables(spark, data_dir, load_date))
    tables = list(filter(warehouse.exists, daily.DATA_TABLES + daily.LOG_TABLES))
    if unannotated_tables := set(tables).difference(
        warehouse.partitions(annotations.ANNOTATIONS_TABLE)
    ):
        annotations.annotate_from_glossary(warehouse, unannotated_tables)

    def profile_table(table: str) -> DataFrame:
        name_columns = dict(
            zip(("schema_name", "table_name"), map(F.lit, table.split(".")))
        )
        return count_nulls(warehouse.read(table)).withColumns(name_columns)

    comments_df = catalog.comment_snapshot(
        annotations.read_annotations(warehouse, tables)
    )
    return union_all(map(profile_table, tables)).join(
        comments_df, ["schema_name", "table_name", "column_name"], "left"
    )


def lineage_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded lineage edges whose source or target is in the project's catalog."""
    return lineage.filter_lineage_by_catalog(
        SourceTables(spark, data_dir).runs("lineage"), catalog.CATALOG
    )


def lineage_check(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Check the 16 expected silver and gold lineage edges against the platform's run log, or the warehouse's if given."""
    if warehouse:
        return lineage.check_lineage_edges(
            warehouse.read("ops.job_runs"), warehouse.name, daily.LINEAGE_EDGES
        )
    return lineage.check_lineage_edges(
        SourceTables(spark, data_dir).read("job_runs"), catalog.CATALOG
    )


def lineage_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's downstream tables with hop counts, for impact analysis."""
    return lineage.find_downstream_tables(
        SourceTables(spark, data_dir).read("job_runs")
    )


def pii_lineage_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables that are downstream of PII but are not tagged as containing it."""
    source = SourceTables(spark, data_dir)
    return lineage.find_pii_exposed_tables(
        source.read("job_runs"), source.read("catalog_tables")
    )


def _read_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        SourceTables(spark, data_dir)
        .read("catalog_tables")
        .filter(F.col("catalog_name") == catalog.CATALOG)
    )
