"""Sales rankings for management reports. Unlike the marts, these sum unrounded line amounts and round at the end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.money import net_amount, total
from larder.operators.joins import lookup_join


def aggregate_exact_sales(lines: DataFrame, key: str) -> DataFrame:
    """Aggregate order lines by ``key`` into unrounded ``exact_sales`` and total ``quantity``."""
    return lines.groupBy(key).agg(
        F.sum(net_amount()).alias("exact_sales"), F.sum("quantity").alias("quantity")
    )


def rank_countries(
    lines: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank customer countries by sales, including order counts. Pre-aggregating by order avoids a distinct count."""
    country_sales = (
        aggregate_exact_sales(lines, "order_id")
        .join(orders, "order_id")
        .groupBy("customer_id")
        .agg(
            F.sum("exact_sales").alias("exact_sales"), F.count("*").alias("order_count")
        )
        .join(customers, "customer_id")
        .groupBy("country")
        .agg(
            total("exact_sales").alias("total_sales"),
            F.sum("order_count").alias("order_count"),
        )
    )
    return _add_rank(country_sales, "country")


def rank_categories(
    lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Rank category names by sales, including the quantity sold. Lines with no matching order are still counted."""
    product_sales = aggregate_exact_sales(lines, "product_id").join(
        products, "product_id"
    )
    category_sales = (
        lookup_join(product_sales, categories, "category_id")
        .groupBy("category_name")
        .agg(
            total("exact_sales").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
        )
    )
    return _add_rank(category_sales, "category_name")


def top_customers(
    sold_lines: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` companies by sales. Customers with the same name and country count as one company."""
    company_keys = ("company_name", "country")
    customer_sales = aggregate_exact_sales(sold_lines, "customer_id").join(
        customers, "customer_id"
    )
    company_sales = customer_sales.groupBy(*company_keys).agg(
        total("exact_sales").alias("total_sales")
    )
    return _add_rank(
        company_sales.orderBy(_sales_sort_order(*company_keys)).limit(top_n),
        *company_keys
    )


def _sales_sort_order(*tie_breakers: str) -> list[Column]:
    return [F.desc_nulls_last("total_sales"), *map(F.asc_nulls_last, tie_breakers)]


def _add_rank(df: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add a ``sales_rank`` column.

    The window is unpartitioned, so use this only on small, bounded inputs such as countries, categories or a top N.
    """
    return df.withColumn(
        "sales_rank",
        F.row_number().over(Window.orderBy(_sales_sort_order(*tie_breakers))),
    )
