"""Data quality rules that count violating rows. Failures are recorded but do not drop rows or fail the job."""

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.integrity import count_keys
from larder.operators.joins import union_all
from larder.plans.sales.silver import SILVER_SOURCES

# Aggregates a table to a single row with a fail_count column.
Check = Callable[[DataFrame], DataFrame]


class QualityRule(NamedTuple):
    """A check on one table that passes if at most ``threshold`` rows violate it."""

    name: str
    table: str
    check: Check
    threshold: int = 0


def not_null(column: str) -> Check:
    """Return a check that counts nulls. Empty strings pass."""
    return lambda df: df.selectExpr(f"count_if(`{column}` IS NULL) AS fail_count")


def non_negative(column: str) -> Check:
    """Return a check that counts negative values. Zero and null pass."""
    return lambda df: df.selectExpr(f"count_if(`{column}` < 0) AS fail_count")


def unique(*keys: str) -> Check:
    """Return a check that counts duplicate rows, excluding the first row for each key."""
    return lambda df: count_keys(df, keys).selectExpr("duplicate_rows AS fail_count")


SILVER_RULES = (
    QualityRule(
        "null_check_company_name", "silver.customers", not_null("company_name")
    ),
    QualityRule("dup_check_order_id", "silver.orders", unique("order_id")),
    QualityRule(
        "positive_unit_price", "silver.order_details", non_negative("unit_price")
    ),
)
# The same rules applied to the raw daily load, before orders are deduplicated.
RAW_RULES = tuple(
    rule._replace(table=SILVER_SOURCES[rule.table.removeprefix("silver.")])
    for rule in SILVER_RULES
)


def evaluate(
    rules: Iterable[QualityRule], read_table: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one row per rule with its ``fail_count`` and ``result``. ``read_table`` loads a table by name."""
    fail_counts = union_all(
        rule.check(read_table(rule.table)).select(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.table).alias("table_name"),
            "fail_count",
            F.lit(rule.threshold).cast("bigint").alias("threshold"),
        )
        for rule in rules
    )
    return fail_counts.withColumn(
        "result", F.expr("IF(fail_count <= threshold, 'PASS', 'FAIL')")
    )
