"""The four sales marts of the gold layer.

Order lines are aggregated by ID before dimensions are joined. This avoids join skew from high-volume products and
customers, and keeps name columns out of the large shuffles. All measures are additive, so a mart can be built from
``sold_lines`` or from any ``aggregate_sales`` result at the same or a finer grain than the mart.

Marts sum line totals that are already rounded to cents, and their ``order_count`` counts order lines, not orders.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.money import MART_TOTAL_TYPE, mean_price, total
from larder.sources.scratch import materialize

MONTH_COLUMNS = ("order_year", "order_month")
MEASURES = ("total_sales", "total_quantity", "order_count")
# Averages exclude lines with a null total, so they divide by priced_lines.
_COUNT_COLUMNS = ("total_quantity", "order_count", "priced_lines")


def sold_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join order lines to orders, adding the customer, date, month and line-level measures.

    Orders without a date are grouped under a null year and month. Lines are not skewed on ``order_id``, so this
    is a plain join, which can reuse the existing partitioning of its inputs.
    """
    return lines.join(
        orders.select("order_id", "customer_id", "order_date"), "order_id"
    ).selectExpr(
        "*",
        "year(order_date) AS order_year",
        "month(order_date) AS order_month",
        "line_total AS total_sales",
        "quantity AS total_quantity",
        "1 AS order_count",
        "int(line_total IS NOT NULL) AS priced_lines",
    )


def aggregate_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum sales and any count columns present, grouped by ``keys``."""
    return sales.groupBy(*keys).agg(*_sums(sales))


def aggregate_sales_by_grouping_sets(
    sales: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Return the ``aggregate_sales`` result for each grouping set, computed in a single pass and materialized."""
    all_keys = list(dict.fromkeys(key for keys in grouping_sets for key in keys))
    grouped = sales.groupingSets([list(keys) for keys in grouping_sets], *all_keys)
    aggregates = materialize(
        grouped.agg(F.grouping_id().alias("left_out"), *_sums(sales)), "sales-sums"
    )

    def select_grouping_set(keys: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, key in enumerate(reversed(all_keys)) if key not in keys
        )
        return aggregates.filter(f"left_out = {grouping_id}").drop(
            "left_out", *set(all_keys).difference(keys)
        )

    return [select_grouping_set(keys) for keys in grouping_sets]


def sales_by_product(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build the monthly product mart, excluding sales with no matching product."""
    product_sales = aggregate_sales(sales, "product_id", *MONTH_COLUMNS).join(
        products, "product_id"
    )
    return product_sales.select("product_id", "product_name", *MONTH_COLUMNS, *MEASURES)


def sales_by_category(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Build the monthly category mart, excluding sales with no matching product or category."""
    product_sales = aggregate_sales(sales, "product_id", *MONTH_COLUMNS).join(
        products.select("product_id", "category_id"), "product_id"
    )
    category_sales = aggregate_sales(product_sales, "category_id", *MONTH_COLUMNS).join(
        categories, "category_id"
    )
    return category_sales.select(
        "category_id", "category_name", *MONTH_COLUMNS, *MEASURES
    )


def sales_by_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Build the monthly customer mart, excluding sales with no matching customer.

    ``avg_order_value`` is the average per order line, not per order.
    """
    customer_sales = aggregate_sales(sales, "customer_id", *MONTH_COLUMNS).join(
        customers, "customer_id"
    )
    measures = (
        "total_sales",
        "order_count",
        _avg_line_value().alias("avg_order_value"),
    )
    return customer_sales.select(
        "customer_id", "company_name", "country", *MONTH_COLUMNS, *measures
    )


def order_summary(sales: DataFrame) -> DataFrame:
    """Build the daily order summary mart."""
    measures = (
        F.col("order_count").alias("line_count"),
        "total_sales",
        _avg_line_value().alias("avg_line_value"),
    )
    return aggregate_sales(sales, "order_date").select("order_date", *measures)


def _sums(sales: DataFrame) -> list[Column]:
    count_aggs = [
        F.expr(f"sum({column}) AS {column}")
        for column in _COUNT_COLUMNS
        if column in sales.columns
    ]
    return [total("total_sales", MART_TOTAL_TYPE).alias("total_sales"), *count_aggs]


def _avg_line_value() -> Column:
    return mean_price(F.col("total_sales"), F.col("priced_lines"))
