"""Bronze layer ingestion: raw source tables with audit columns, partitioned by load date."""

import logging
import time
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.refresh.run import FAILURE, SUCCESS, Run, TableLoadResult
from larder.session import SPARK_ERRORS, run_concurrently
from larder.sources.literals import create_literal_df
from larder.sources.schemas import SHOP_TABLES, SchemaMismatchError
from larder.sources.tables import DailyLoad
from larder.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

SOURCE_TABLES = (*SHOP_TABLES, "territories")
SOURCE_SYSTEM = "shop_database"
AUDIT_COLUMNS = ("_run_id", "_ingest_ts", "_source_system", "_load_date")
INGESTION_LOG_SCHEMA = """
    table_name string, run_id string, row_count bigint, duration_sec double, load_date string, status string"""


@dataclass(frozen=True)
class BronzeLoad(DailyLoad):
    """A daily load backed by the bronze layer. Reads only the partition for ``load_date``."""

    warehouse: Warehouse
    load_date: date

    def load(self, table: str) -> DataFrame:
        return (
            self.warehouse.read(f"bronze.{table}")
            .filter(f"_load_date = '{self.load_date}'")
            .drop(*AUDIT_COLUMNS)
        )


def add_audit_columns(
    df: DataFrame, run_id: str, load_date: date, source_system: str = SOURCE_SYSTEM
) -> DataFrame:
    """Add audit columns for the run ID, ingestion timestamp, source system and load date."""
    values = (
        F.lit(run_id),
        F.current_timestamp(),
        F.lit(source_system),
        F.lit(load_date.isoformat()),
    )
    return df.withColumns(dict(zip(AUDIT_COLUMNS, values)))


def ingest(
    run: Run, source: DailyLoad, tables: Iterable[str] = SOURCE_TABLES
) -> DataFrame:
    """Load each table, overwriting the partition for the load date, and return this run's ingestion log.

    New source columns are kept through schema evolution. A table that fails to load or is missing a declared column
    is logged with a row count of 0 and does not block the others.
    """
    spark = run.warehouse.spark
    loads = run_concurrently(
        spark, lambda table: _load_table(run, source, table), tables
    )
    run.loads.extend(loads)
    log_entries = [
        (
            load.table_name,
            run.run_id,
            load.row_count,
            load.duration_sec,
            run.load_date.isoformat(),
            load.status,
        )
        for load in loads
    ]
    log_df = run.warehouse.append(
        "ops.ingestion_log",
        create_literal_df(spark, log_entries, INGESTION_LOG_SCHEMA).coalesce(1),
    )
    return log_df.filter(F.col("run_id") == run.run_id)


def _load_table(run: Run, source: DailyLoad, table: str) -> TableLoadResult:
    start_time = time.monotonic()
    try:
        bronze_df = run.warehouse.widen(
            f"bronze.{table}",
            add_audit_columns(source.delivered(table), run.run_id, run.load_date),
        )
        row_count = run.warehouse.replace_partitions(
            f"bronze.{table}", bronze_df, "_load_date", [run.load_date.isoformat()]
        )
    except (*SPARK_ERRORS, SchemaMismatchError) as error:
        logger.warning("Could not load %s: %.500s", table, error)
        return TableLoadResult(table, 0, 0.0, FAILURE)
    return TableLoadResult(table, row_count, time.monotonic() - start_time, SUCCESS)
