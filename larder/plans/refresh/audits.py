"""Table audits: row counts, daily load volumes and duplicate primary keys."""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import REPORT_TOTAL_TYPE, total
from larder.operators.integrity import count_keys
from larder.operators.joins import union_all
from larder.session import SPARK_ERRORS, run_concurrently
from larder.sources.literals import create_literal_df
from larder.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Candidate column names for sales amounts and order line counts.
SALES_COLUMNS = ("line_total", "total_sales", "monthly_sales", "lifetime_sales")
LINE_COUNT_COLUMNS = ("order_count", "line_count")


class KeyedTable(NamedTuple):
    """A table to audit. Reading is deferred until the audit runs so that read failures can be reported."""

    layer: str
    name: str
    keys: Sequence[str]
    read: Callable[[], DataFrame]


def count_tables(
    spark: SparkSession,
    table_names: Iterable[str],
    read_table: Callable[[str], DataFrame],
) -> DataFrame:
    """Count rows and columns per table. Unreadable tables are marked MISSING without blocking the others."""

    def count_table(name: str) -> tuple:
        try:
            df = read_table(name)
            return name, "OK", df.count(), len(df.columns)
        except SPARK_ERRORS as error:
            logger.warning("Could not count %s: %.500s", name, error)
            return name, "MISSING", None, None

    schema = "table_name string, status string, row_count bigint, column_count int"
    return create_literal_df(
        spark, run_concurrently(spark, count_table, table_names), schema
    )


def audit_primary_keys(spark: SparkSession, tables: Iterable[KeyedTable]) -> DataFrame:
    """Count duplicate rows by primary key and mark each table as OK, DUP, or ERROR if it cannot be read."""

    def audit_table(table: KeyedTable) -> tuple:
        try:
            counts = count_keys(table.read(), table.keys).first()
            return (
                table.layer,
                table.name,
                *counts,
                "DUP" if counts["duplicate_rows"] else "OK",
            )
        except SPARK_ERRORS as error:
            logger.warning(
                "Could not audit %s.%s: %.500s", table.layer, table.name, error
            )
            return table.layer, table.name, None, None, None, "ERROR"

    schema = """
        layer string, table_name string, total_rows bigint, unique_keys bigint, duplicate_rows bigint, verdict string"""
    return create_literal_df(
        spark, run_concurrently(spark, audit_table, tables), schema
    )


def count_by_load_date(
    tables: Mapping[str, DataFrame], date_column: str = "load_date"
) -> DataFrame:
    """Count rows by table and load date. Low counts indicate incomplete loads; high counts indicate duplicate loads."""
    combined_df = union_all(
        df.select(F.lit(name).alias("table_name"), date_column)
        for name, df in tables.items()
    )
    return combined_df.groupBy("table_name", date_column).agg(
        F.count("*").alias("row_count")
    )


def compute_table_metrics(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Compute each table's ``row_count`` (0 if missing), plus ``total_sales`` and ``line_count`` where available."""

    def select_metric_columns(index: int, table: str) -> DataFrame:
        df = (
            warehouse.read(table)
            if warehouse.exists(table)
            else warehouse.spark.range(0)
        )
        sales_expr = next(
            (column for column in SALES_COLUMNS if column in df.columns), "NULL"
        )
        line_count_expr = next(
            (column for column in LINE_COUNT_COLUMNS if column in df.columns), "0"
        )
        return df.selectExpr(
            f"{index} AS number",
            f"CAST({sales_expr} AS {REPORT_TOTAL_TYPE}) AS sales",
            f"{line_count_expr} AS lines",
        )

    tables = list(tables)
    metrics_df = (
        union_all(
            select_metric_columns(index, table) for index, table in enumerate(tables)
        )
        .groupBy("number")
        .agg(
            F.count("*").alias("row_count"),
            total("sales").alias("total_sales"),
            F.sum("lines").alias("line_count"),
        )
    )
    indexed_names = [(index, *table.split(".")) for index, table in enumerate(tables)]
    tables_df = create_literal_df(
        warehouse.spark, indexed_names, "number int, layer string, table_name string"
    )
    return (
        tables_df.join(metrics_df, "number", "left")
        .drop("number")
        .fillna(0, ["row_count", "line_count"])
    )


def compare_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two ``compute_table_metrics`` results and flag whether each table's row count is unchanged."""
    join_keys = ["layer", "table_name"]
    return (
        before.selectExpr(*join_keys, "row_count AS rows_before")
        .join(
            after.selectExpr(*join_keys, "row_count AS rows_after"), join_keys, "full"
        )
        .withColumn("unchanged", F.expr("rows_before <=> rows_after"))
    )
