"""Search and validate catalog metadata. The input has one row per table, with nested tags and columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import flag_found_values
from larder.sources.literals import create_literal_df

CATALOG = "trade"
# Tables required by the platform design, by layer.
EXPECTED_TABLES = {
    "bronze": (
        "categories",
        "customers",
        "employees",
        "suppliers",
        "shippers",
        "products",
        "region",
        "orders",
        "order_details",
        "territories",
        "us_states",
        "employee_territories",
        "customer_demographics",
        "customer_customer_demo",
    ),
    "silver": ("customers", "orders", "order_details", "products"),
    "gold": (
        "sales_by_product",
        "sales_by_customer",
        "sales_by_category",
        "order_summary",
    ),
    "ops": ("job_runs", "ingestion_log", "dq_results"),
}
_TABLE_KEYS = ("schema_name", "table_name")


def check_tables(
    tables: DataFrame, expected: Mapping[str, Iterable[str]] = EXPECTED_TABLES
) -> DataFrame:
    """Mark each expected table as OK or MISSING. Other tables are ignored."""
    expected_rows = [
        (schema, table)
        for schema, table_names in expected.items()
        for table in table_names
    ]
    expected_df = create_literal_df(
        tables.sparkSession, expected_rows, "schema_name string, table_name string"
    )
    return flag_found_values(expected_df, tables).selectExpr(
        *_TABLE_KEYS, "IF(found, 'OK', 'MISSING') AS status"
    )


def comment_snapshot(
    tables: DataFrame, schemas: Iterable[str] = tuple(EXPECTED_TABLES)
) -> DataFrame:
    """Return one row per column with its table and column comments, replacing null comments with empty strings.

    Column names that are empty or start with ``#`` are section headers in the table description and are excluded.
    """
    return (
        tables.filter(F.col("schema_name").isin(*schemas))
        .selectExpr(*_TABLE_KEYS, "table_comment", "inline(table_columns)")
        .filter("column_name != '' AND NOT startswith(column_name, '#')")
        .select(*_TABLE_KEYS, "column_name", "table_comment", "column_comment")
        .fillna("", ["table_comment", "column_comment"])
    )


def list_tags(tables: DataFrame) -> DataFrame:
    """Return one row per table-level or column-level tag."""
    tag_targets_sql = """
        concat(array(struct('table' AS tag_level, string(NULL) AS column_name, tags)),
               transform(coalesce(table_columns, array()),
                         column -> struct('column' AS tag_level, column.column_name, column.tags)))"""
    tag_targets_df = tables.selectExpr(*_TABLE_KEYS, f"inline({tag_targets_sql})")
    return tag_targets_df.selectExpr(
        "tag_level", *_TABLE_KEYS, "column_name", "inline(tags)"
    )


def has_tags(tags: Column, required_tags: Mapping[str, str]) -> Column:
    """Check whether a tag array contains an exact match for every required name-value pair."""
    tag_structs = [
        F.struct(F.lit(name).alias("tag_name"), F.lit(value).alias("tag_value"))
        for name, value in required_tags.items()
    ]
    return reduce(and_, [F.array_contains(tags, tag) for tag in tag_structs])


def match_tables_by_tags(**required_tags: str) -> Column:
    """Build a search expression for tables that have all the given tags."""
    return _table_level_match(has_tags(F.col("tags"), required_tags))


def match_tables_by_comment(keyword: str) -> Column:
    """Build a search expression for tables whose comment contains the keyword."""
    return _table_level_match(F.col("table_comment").contains(keyword))


def match_columns_by_tags(**required_tags: str) -> Column:
    """Build a search expression for columns that have all the given tags."""
    return F.array_distinct(
        F.filter(
            "table_columns", lambda column: has_tags(column["tags"], required_tags)
        )["column_name"]
    )


def search(tables: DataFrame, searches: Mapping[str, Column]) -> DataFrame:
    """Run named searches in one pass. Each returns matching column names; a null name indicates a table-level match."""
    result_structs = [
        F.struct(F.lit(name).alias("search_name"), hits.alias("hits"))
        for name, hits in searches.items()
    ]
    results_df = tables.select(*_TABLE_KEYS, F.inline(F.array(result_structs)))
    return results_df.select(
        "search_name", *_TABLE_KEYS, F.explode("hits").alias("column_name")
    )


def _table_level_match(condition: Column) -> Column:
    return F.when(condition, F.expr("array(string(NULL))"))
