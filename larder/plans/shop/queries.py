"""Storefront and back-office queries over the current source rows, which are uncleaned unless stated otherwise."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from larder.clock import TODAY
from larder.operators.joins import filter_by_keys
from larder.plans.sales.silver import Silver
from larder.plans.shop import back_office, carts, orders, products
from larder.sources.tables import DailyLoad, SourceTables

IS_HISTORY_REQUEST = "method = 'GET' AND path = '/api/purchases'"


def product_catalog(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    category: str = "",
    search: str = "",
) -> DataFrame:
    """Return the sorted catalog with category and supplier names, optionally filtered by category and search text."""
    source = SourceTables(spark, data_dir, load_date)
    return products.catalog(
        *map(source.current, ("products", "categories", "suppliers")), category, search
    )


def storefront_products(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return all storefront products and whether each can be ordered."""
    source = SourceTables(spark, data_dir, load_date)
    return products.get_storefront_products(
        source.current("products"), source.current("categories")
    )


def storefront_search(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return the products matching each distinct storefront search."""
    searches = SourceTables(spark, data_dir).deliveries("search")
    return products.search_products(
        searches, storefront_products(spark, data_dir, load_date)
    )


def stock_status(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return each product's stock status (discontinued, reorder or normal) and alert level."""
    return products.stock_status(
        SourceTables(spark, data_dir, load_date).current("products")
    )


def out_of_stock(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return active products that are out of stock. Reads the cleaned products, so null stock counts as 0."""
    source = SourceTables(spark, data_dir, load_date)
    return products.get_out_of_stock_products(
        Silver(source).products,
        source.current("categories"),
        source.current("suppliers"),
    )


def reorder_alerts(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return active products at or below their reorder level, lowest stock first."""
    source = SourceTables(spark, data_dir, load_date)
    return products.reorder_alerts(
        source.current("products"), source.current("categories")
    )


def dashboard_kpis(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return the dashboard counts of active products, orders and stock alerts."""
    source = SourceTables(spark, data_dir, load_date)
    return back_office.compute_dashboard_metrics(
        source.current("products"), source.current("order_headers")
    )


def pick_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered dropdown entries for categories, suppliers, shippers and employees."""
    source = SourceTables(spark, data_dir)
    return back_office.pick_lists(
        source.read("categories"), source.read("suppliers"), source.read("employees")
    )


def order_lines(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    order_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return order lines with product name and exact subtotal, optionally filtered by ``order_ids``."""
    source = SourceTables(spark, data_dir, load_date)
    lines = filter_by_keys(Silver(source).order_details, "order_id", order_ids)
    return orders.order_lines(lines, source.current("products"))


def order_history(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    customer_ids: Collection[str] | None = None,
) -> DataFrame:
    """Return orders with shipper, status and total, optionally filtered by ``customer_ids``."""
    source = SourceTables(spark, data_dir, load_date)
    return _load_order_history(
        source if customer_ids is None else orders.CustomerOrders(source, customer_ids)
    )


def customer_order_lookup(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    customer_ids: Collection[str] | None = None,
) -> DataFrame:
    """Return orders and their lines, numbered newest first, for the given customers or all who requested history."""
    source = SourceTables(spark, data_dir, load_date)
    history_requests = source.read("app_events").filter(
        f"event_type = 'request' AND {IS_HISTORY_REQUEST}"
    )
    customer_orders = orders.CustomerOrders(
        source, history_requests if customer_ids is None else customer_ids
    )
    lines = orders.order_lines(
        Silver(customer_orders).order_details, source.current("products")
    )
    return orders.build_history_pages(_load_order_history(customer_orders), lines)


def recent_orders(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return the ten orders with the highest ids, with customer name and total."""
    source = SourceTables(spark, data_dir, load_date)
    headers = source.current("order_headers")
    customers = source.current("customers")
    return orders.recent_orders(headers, Silver(source).order_details, customers)


def customer_lookup(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return the name and address of each customer whose id appears in a store login event."""
    source = SourceTables(spark, data_dir, load_date)
    return back_office.look_up_customers(
        source.deliveries("store_login"), source.current("customers")
    )


def employee_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee record for each view event, with birth date and home phone masked for non-admins."""
    source = SourceTables(spark, data_dir)
    return back_office.mask_employee_views(
        source.events("view_employee"), source.read("employees")
    )


def cart_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products left in each client's cart, with quantity and price."""
    return carts.get_cart_items(
        SourceTables(spark, data_dir).deliveries(*carts.CART_ACTIONS)
    )


def cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final total and item count of each client's cart."""
    return carts.compute_cart_totals(
        SourceTables(spark, data_dir).deliveries(*carts.CART_ACTIONS)
    )


def _load_order_history(day: DailyLoad) -> DataFrame:
    return orders.order_history(
        day.current("order_headers"),
        Silver(day).lines_by_order,
        day.current("suppliers"),
    )
