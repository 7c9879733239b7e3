"""Trends, totals and distributions computed from the sales marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.money import total
from larder.functions.times import month_start
from larder.operators.joins import lookup_join
from larder.plans.sales.marts import MEASURES, MONTH_COLUMNS

SALES_PERCENTILES = (1, 10, 25, 50, 75, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_REGISTER_BITS = 14


def summarize_product_mart(product_mart: DataFrame) -> DataFrame:
    """Return a single-row summary of the product mart's date range, size, and null and zero counts."""
    return product_mart.withColumn("month", month_start()).selectExpr(
        "min(month) AS min_date",
        "max(month) AS max_date",
        "count(DISTINCT product_name) AS product_count",
        "count(DISTINCT month) AS month_count",
        "count(*) AS total_rows",
        "count_if(total_sales IS NULL) AS null_sales",
        "count_if(total_sales = 0) AS zero_sales",
        "count_if(total_quantity IS NULL) AS null_qty",
        "count_if(order_count IS NULL) AS null_orders",
    )


def product_coverage(product_mart: DataFrame) -> DataFrame:
    """Return the mart row count and lifetime sales per product name, sorted by sales descending."""
    return (
        product_mart.groupBy("product_name")
        .agg(
            F.count("*").alias("month_count"),
            total("total_sales").alias("lifetime_sales"),
        )
        .orderBy(F.desc("lifetime_sales"), "product_name")
    )


def monthly_trend(product_mart: DataFrame) -> DataFrame:
    """Aggregate company-wide sales, quantity and order line count by month."""
    return product_mart.groupBy(*MONTH_COLUMNS).agg(
        month_start().alias("order_date"),
        total("total_sales").alias("monthly_sales"),
        F.sum("total_quantity").alias("monthly_quantity"),
        F.sum("order_count").alias("monthly_orders"),
    )


def compute_seasonality(product_mart: DataFrame) -> DataFrame:
    """Aggregate sales by calendar month across all years. ``avg_sales`` is the average per product-month row."""
    return product_mart.groupBy("order_month").agg(
        F.expr("double(sum(total_sales)) / count(total_sales) AS avg_sales"),
        total("total_sales").alias("total_sales"),
        F.count("*").alias("data_points"),
    )


def category_trend(category_mart: DataFrame) -> DataFrame:
    """Return the monthly time series for each category, sorted by date."""
    return _select_time_series(category_mart, "category_id", "category_name").orderBy(
        "order_date", "category_name"
    )


def product_totals(product_mart: DataFrame) -> DataFrame:
    """Return lifetime sales and quantity per product, and its average sales over the months in which it sold."""
    return product_mart.groupBy("product_id", "product_name").agg(
        total("total_sales").alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
        F.expr("double(sum(total_sales)) / count(total_sales) AS avg_monthly_sales"),
    )


def top_products_trend(product_mart: DataFrame, top_n: int = 10) -> DataFrame:
    """Return time series for the ``top_n`` products by sales and any that share their names. Scans the mart twice."""
    top_products = (
        product_totals(product_mart)
        .orderBy(F.desc("total_sales"), "product_id")
        .limit(top_n)
    )
    top_product_sales = product_mart.join(
        F.broadcast(top_products.select("product_name")), "product_name", "left_semi"
    )
    return _select_time_series(top_product_sales, "product_id", "product_name")


def compute_sales_distribution(
    product_mart: DataFrame, percentiles: Sequence[int] = SALES_PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of lifetime sales across products, without interpolating between totals."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        product_totals(product_mart)
        .agg(
            F.count("total_sales").alias("product_count"),
            F.percentile_approx("total_sales", quantiles, PERCENTILE_ACCURACY).alias(
                "sales_values"
            ),
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .selectExpr("percentile", "product_count", "sales_values[place] AS sales_value")
    )


def customer_totals(customer_mart: DataFrame) -> DataFrame:
    """Return lifetime sales and order line count per company, sorted by sales descending.

    ``avg_order_value`` is the unweighted mean of the monthly average line values.
    """
    return (
        customer_mart.groupBy("company_name", "country")
        .agg(
            total("total_sales").alias("total_sales"),
            F.sum("order_count").alias("total_orders"),
            F.expr(
                "double(sum(avg_order_value)) / count(avg_order_value) AS avg_order_value"
            ),
        )
        .orderBy(F.desc("total_sales"), "company_name", "country")
    )


def country_totals(customer_mart: DataFrame) -> DataFrame:
    """Return sales and the number of distinct company names per country, sorted by sales descending."""
    return (
        customer_mart.groupBy("country")
        .agg(
            total("total_sales").alias("total_sales"),
            F.count_distinct("company_name").alias("customer_count"),
        )
        .orderBy(F.desc("total_sales"), "country")
    )


def estimate_category_reach(
    sold_lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Return the exact line count and approximate distinct order and customer counts per category and month."""
    product_categories = lookup_join(
        products.select("product_id", "category_id"),
        categories,
        "category_id",
        "left_semi",
    )
    lines_with_category = lookup_join(sold_lines, product_categories, "product_id")
    return lines_with_category.groupBy("category_id", *MONTH_COLUMNS).agg(
        F.count("*").alias("line_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", SKETCH_REGISTER_BITS)).alias(
            "approx_orders"
        ),
        F.hll_sketch_estimate(
            F.hll_sketch_agg("customer_id", SKETCH_REGISTER_BITS)
        ).alias("approx_customers"),
    )


def _select_time_series(mart: DataFrame, *dimensions: str) -> DataFrame:
    return mart.select(
        *dimensions, *MONTH_COLUMNS, month_start().alias("order_date"), *MEASURES
    )
