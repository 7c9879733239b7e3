"""Sales queries over a single daily load. If a warehouse is passed, reports read its stored marts instead."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.clock import TODAY
from larder.operators import profiling
from larder.operators.joins import union_all
from larder.plans.sales import analysis, marts, rankings, reconciliation
from larder.plans.sales.silver import Silver
from larder.sources.scratch import materialize
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse


def silver_customers(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return one cleaned row per customer."""
    return _load_silver(spark, data_dir, load_date).customers


def silver_orders(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return one cleaned row per order."""
    return _load_silver(spark, data_dir, load_date).orders


def silver_order_details(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return one row per order line, with exact decimal amounts and the line total."""
    return _load_silver(spark, data_dir, load_date).order_details


def silver_products(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return one cleaned row per product."""
    return _load_silver(spark, data_dir, load_date).products


def sales_by_product(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return sales, quantity and order line count per product and month."""
    silver = _load_silver(spark, data_dir, load_date)
    return marts.sales_by_product(_get_sold_lines(silver), silver.products)


def sales_by_category(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return sales, quantity and order line count per category and month."""
    silver = _load_silver(spark, data_dir, load_date)
    return marts.sales_by_category(
        _get_sold_lines(silver), silver.products, silver.categories
    )


def sales_by_customer(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return sales, order line count and average line value per customer and month."""
    silver = _load_silver(spark, data_dir, load_date)
    return marts.sales_by_customer(_get_sold_lines(silver), silver.customers)


def order_summary(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return order line count, sales and average line value per order date."""
    return marts.order_summary(
        _get_sold_lines(_load_silver(spark, data_dir, load_date))
    )


def country_ranking(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Rank customer countries by sales, including their order counts."""
    silver = _load_silver(spark, data_dir, load_date)
    return rankings.rank_countries(
        silver.lines_by_order, silver.orders, silver.customers
    )


def category_ranking(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Rank category names by sales, including the quantity sold."""
    silver = _load_silver(spark, data_dir, load_date)
    return rankings.rank_categories(
        silver.order_details, silver.products, silver.categories
    )


def top_customers(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return the top ten companies by sales."""
    silver = _load_silver(spark, data_dir, load_date)
    return rankings.top_customers(_get_sold_lines(silver), silver.customers)


def monthly_trend(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return company-wide sales, quantity and order line count per month."""
    return analysis.monthly_trend(
        _read_or_build_mart(sales_by_product, spark, data_dir, load_date, warehouse)
    )


def category_trend(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return each category's monthly sales as a time series for plotting."""
    return analysis.category_trend(
        _read_or_build_mart(sales_by_category, spark, data_dir, load_date, warehouse)
    )


def product_totals(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return lifetime sales, quantity and average monthly sales per product, sorted by sales descending."""
    totals = analysis.product_totals(
        _read_or_build_mart(sales_by_product, spark, data_dir, load_date, warehouse)
    )
    return totals.orderBy(F.desc("total_sales"), "product_id")


def top_products_trend(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the monthly time series for the top ten products by sales."""
    mart = _read_or_build_mart(sales_by_product, spark, data_dir, load_date, warehouse)
    return analysis.top_products_trend(
        mart if warehouse else materialize(mart, "product-mart")
    )


def seasonality(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return sales per calendar month across all years to show seasonality."""
    return analysis.compute_seasonality(
        _read_or_build_mart(sales_by_product, spark, data_dir, load_date, warehouse)
    )


def customer_totals(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return lifetime sales and the mean of the monthly average line values per company."""
    return analysis.customer_totals(
        _read_or_build_mart(sales_by_customer, spark, data_dir, load_date, warehouse)
    )


def country_totals(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return sales and the number of companies with purchases per country."""
    return analysis.country_totals(
        _read_or_build_mart(sales_by_customer, spark, data_dir, load_date, warehouse)
    )


def sales_mart_overview(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Summarize the product mart's date range and its null and zero counts."""
    return analysis.summarize_product_mart(
        _read_or_build_mart(sales_by_product, spark, data_dir, load_date, warehouse)
    )


def product_coverage(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the length of sales history per product name, to identify products that can be forecast."""
    return analysis.product_coverage(
        _read_or_build_mart(sales_by_product, spark, data_dir, load_date, warehouse)
    )


def product_sales_distribution(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return approximate percentiles of lifetime sales across products, to show how skewed sales are."""
    return analysis.compute_sales_distribution(
        _read_or_build_mart(sales_by_product, spark, data_dir, load_date, warehouse)
    )


def category_monthly_reach(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return approximate distinct order and customer counts per category and month."""
    silver = _load_silver(spark, data_dir, load_date)
    return analysis.estimate_category_reach(
        _get_sold_lines(silver), silver.products, silver.categories
    )


def mart_describe(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return summary statistics for the columns of the product mart and the daily mart."""
    if warehouse:
        product_mart = warehouse.read("gold.sales_by_product")
        daily_mart = warehouse.read("gold.order_summary")
    else:
        silver = _load_silver(spark, data_dir, load_date)
        product_sales, daily_sales = marts.aggregate_sales_by_grouping_sets(
            _get_sold_lines(silver),
            ["product_id", *marts.MONTH_COLUMNS],
            ["order_date"],
        )
        product_mart = marts.sales_by_product(product_sales, silver.products)
        daily_mart = marts.order_summary(daily_sales)
    marts_to_profile = {
        "sales_by_product": product_mart.drop("product_id"),
        "order_summary": daily_mart.drop("order_date"),
    }
    return union_all(
        profiling.describe_columns(mart).select(F.lit(name).alias("table_name"), "*")
        for name, mart in marts_to_profile.items()
    )


def correlation_matrix(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return the correlation matrix of monthly product sales, quantity and order line count."""
    return profiling.correlation_matrix(
        _read_or_build_mart(sales_by_product, spark, data_dir, load_date, warehouse),
        marts.MEASURES,
    )


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Reconcile mart and ranking totals, which differ because of unmatched lines and rounding."""
    silver = _load_silver(spark, data_dir, load_date)
    return reconciliation.reconcile_revenue(
        silver.lines_by_order,
        silver.orders,
        silver.customers,
        silver.products,
        silver.categories,
    )


def order_lines_quarantine(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Validate and write the daily load's order lines, and return the quarantined ones with their failure reasons.

    Accepted and quarantined lines are partitions of ``silver.screened_order_lines``, so one pass writes both.
    """
    warehouse = warehouse or Warehouse(spark)
    silver = _load_silver(spark, data_dir, load_date)
    validated_lines = reconciliation.validate_order_lines(
        silver.order_details, silver.orders, silver.products
    )
    warehouse.replace_partitions(
        "silver.screened_order_lines",
        validated_lines,
        "verdict",
        ["accepted", "quarantined"],
    )
    return (
        warehouse.read("silver.screened_order_lines")
        .filter("verdict = 'quarantined'")
        .drop("discount", "verdict")
    )


def _load_silver(spark: SparkSession, data_dir: str, load_date: date) -> Silver:
    return Silver(SourceTables(spark, data_dir, load_date))


def _get_sold_lines(silver: Silver) -> DataFrame:
    return marts.sold_lines(silver.lines_by_order, silver.orders)


def _read_or_build_mart(
    query: Callable[..., DataFrame],
    spark: SparkSession,
    data_dir: str,
    load_date: date,
    warehouse: Warehouse | None,
) -> DataFrame:
    return (
        warehouse.read(f"gold.{query.__name__}")
        if warehouse
        else query(spark, data_dir, load_date)
    )
