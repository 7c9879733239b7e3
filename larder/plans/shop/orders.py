"""Order views for customers and the back office. Amounts are exact decimals with a scale of 4."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.money import EXACT_TOTAL_TYPE, net_amount
from larder.operators.joins import lookup_join, filter_by_keys
from larder.operators.numbering import number_rows
from larder.plans.sales.rankings import aggregate_exact_sales
from larder.sources.literals import create_literal_df
from larder.sources.scratch import materialize
from larder.sources.tables import DailyLoad

_ORDER_TOTAL = f"CAST(coalesce(exact_sales, 0) AS {EXACT_TOTAL_TYPE}) AS total"


class CustomerOrders(DailyLoad):
    """A daily load whose orders and order lines are filtered to the given customers before deduplication."""

    def __init__(self, day: DailyLoad, customer_ids: Collection[str] | DataFrame):
        self._day, self._customer_ids = day, customer_ids
        customer_orders = filter_by_keys(
            day.load("order_headers"), "customer_id", customer_ids
        )
        self._order_ids = materialize(customer_orders.select("order_id"), "order-ids")

    def load(self, table: str) -> DataFrame:
        df = self._day.load(table)
        return (
            df.join(self._order_ids, "order_id", "left_semi")
            if "order_id" in df.columns
            else df
        )

    def current(self, table: str, partition_by: str | None = None) -> DataFrame:
        df = super().current(table, partition_by)
        # Filter again, because a later version of an order may belong to a different customer.
        return (
            filter_by_keys(df, "customer_id", self._customer_ids)
            if table == "order_headers"
            else df
        )


def order_lines(cleaned_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each order line with its product name (null for unknown products) and unrounded subtotal."""
    enriched_lines = lookup_join(
        cleaned_lines,
        products.select("product_id", "product_name"),
        "product_id",
        "left",
    )
    subtotal = net_amount().cast(EXACT_TOTAL_TYPE).alias("subtotal")
    return enriched_lines.select(
        "order_id",
        "product_id",
        "product_name",
        "unit_price",
        "quantity",
        "discount",
        subtotal,
    )


def order_history(
    orders: DataFrame, cleaned_lines: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return each order with its shipper, shipping status and total excluding freight."""
    shippers = suppliers.filter("is_shipper").selectExpr(
        "supplier_id AS ship_via", "company_name AS shipper_name"
    )
    orders_with_totals = orders.join(
        aggregate_exact_sales(cleaned_lines, "order_id"), "order_id", "left"
    )
    return lookup_join(orders_with_totals, shippers, "ship_via", "left").selectExpr(
        "order_id",
        "customer_id",
        "order_date",
        "shipped_date",
        "ship_name",
        "shipper_name",
        "IF(shipped_date IS NULL, 'processing', 'shipped') AS status",
        _ORDER_TOTAL,
    )


def build_history_pages(history: DataFrame, lines: DataFrame) -> DataFrame:
    """Number each customer's orders in ``history`` by descending id, then left join their enriched ``lines``."""
    materialized_history = materialize(
        history.withColumn("age", F.bitwise_not("order_id")), "order-history"
    )
    numbered_orders = number_rows(
        materialized_history, "age", "order_position", within=["customer_id"]
    )
    order_columns = (
        "order_date",
        "shipped_date",
        "ship_name",
        "shipper_name",
        "status",
        "total AS order_total",
    )
    return numbered_orders.join(lines, "order_id", "left").selectExpr(
        "customer_id",
        "order_position",
        "order_id",
        *order_columns,
        *lines.drop("order_id").columns,
    )


def recent_orders(
    orders: DataFrame, cleaned_lines: DataFrame, customers: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the ``limit`` orders with the highest ids, with customer name and total.

    The orders are collected first so that their ids can be pushed down to the order line and customer scans.
    """
    latest_orders = (
        orders.select("order_id", "customer_id", "order_date")
        .orderBy(F.desc("order_id"))
        .take(limit)
    )
    matching_lines = cleaned_lines.filter(
        F.col("order_id").isin([order["order_id"] for order in latest_orders])
    )
    matching_customers = customers.filter(
        F.col("customer_id").isin([order["customer_id"] for order in latest_orders])
    )
    return (
        create_literal_df(
            orders.sparkSession,
            latest_orders,
            "order_id bigint, customer_id string, order_date date",
        )
        .join(
            matching_customers.select("customer_id", "company_name"),
            "customer_id",
            "left",
        )
        .join(aggregate_exact_sales(matching_lines, "order_id"), "order_id", "left")
        .selectExpr("order_id", "company_name", "order_date", _ORDER_TOTAL)
        .coalesce(1)
        .sortWithinPartitions(F.desc("order_id"))
    )
