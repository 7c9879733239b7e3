"""Order intake. Orders are atomic: each is either placed in full or rejected with no effect."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from larder.functions.money import REPORT_TOTAL_TYPE, is_finite
from larder.operators.joins import flag_existing_keys, lookup_join
from larder.plans.changes.ids import assign_ids

# Defaults for web orders.
ORDER_ID_OFFSET = 10_000
WEB_EMPLOYEE_ID = 1
DELIVERY_TIME = timedelta(days=14)

REQUIRED_FIELDS = (
    "ship_via",
    "order_items",
    "shipment.ship_name",
    "shipment.ship_address",
    "shipment.ship_city",
    "shipment.ship_country",
)
IS_PLACED = "outcome = 'placed'"


def validate_orders(
    requests: DataFrame, customers: DataFrame, products: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Add each request's ``outcome``: forbidden, invalid, unknown_key, repeated_product or placed."""
    items = requests.selectExpr("seq", "explode(order_items.product_id) AS product_id")
    unmatched_items = lookup_join(
        items, products.select("product_id"), "product_id", "left_anti"
    )
    shippers = suppliers.filter("is_shipper").selectExpr("supplier_id AS ship_via")

    flagged = flag_existing_keys(requests, customers, "customer_id", "known_customer")
    flagged = flag_existing_keys(flagged, shippers, "ship_via", "known_shipper")
    flagged = flag_existing_keys(
        flagged, unmatched_items.select("seq").distinct(), "seq", "unknown_product"
    )

    has_missing_field = " OR ".join(f"{field} IS NULL" for field in REQUIRED_FIELDS)
    is_invalid_item = f"item.product_id IS NULL OR item.quantity IS NULL OR NOT {is_finite('item.unit_price')}"
    outcome = f"""
        CASE WHEN customer_id IS NULL THEN 'forbidden'
             WHEN {has_missing_field} OR exists(order_items, item -> {is_invalid_item}) THEN 'invalid'
             WHEN NOT known_customer OR NOT known_shipper OR unknown_product THEN 'unknown_key'
             WHEN size(array_distinct(order_items.product_id)) < size(order_items) THEN 'repeated_product'
             ELSE 'placed' END"""
    return flagged.selectExpr(*requests.columns, f"{outcome} AS outcome")


def assign_order_ids(validated: DataFrame, orders: DataFrame) -> DataFrame:
    """Filter to placed requests and assign each a new ``order_id``."""
    return assign_ids(validated.filter(IS_PLACED), orders, "order_id", ORDER_ID_OFFSET)


def build_order_headers(placed: DataFrame, order_date: date) -> DataFrame:
    """Build order headers from placed requests with assigned ids."""
    return placed.selectExpr(
        "order_id",
        "customer_id",
        f"{WEB_EMPLOYEE_ID}L AS employee_id",
        f"DATE '{order_date}' AS order_date",
        f"DATE '{order_date + DELIVERY_TIME}' AS required_date",
        "date(NULL) AS shipped_date",
        "ship_via",
        "float(0) AS freight",
        "shipment.*",
    )


def build_order_lines(placed: DataFrame) -> DataFrame:
    """Build one undiscounted order line per item from placed requests with assigned ids."""
    price = f"float(try_cast(unit_price AS {REPORT_TOTAL_TYPE})) AS unit_price"
    items = placed.selectExpr("order_id", "inline(order_items)")
    return items.selectExpr(
        "order_id", "product_id", price, "quantity", "float(0) AS discount"
    )


def explode_order_items(validated: DataFrame) -> DataFrame:
    """Explode placed requests into one row per item, with ``seq``, ``product_id`` and ``quantity``."""
    return (
        validated.filter(IS_PLACED)
        .selectExpr("seq", "inline(order_items)")
        .drop("unit_price")
    )


def build_order_results(validated: DataFrame, placed: DataFrame) -> DataFrame:
    """Return one row per request with its outcome and, if it was placed, its order id, line count and total."""
    price = f"try_cast(item.unit_price AS {REPORT_TOTAL_TYPE})"
    add_item = f"(total, item) -> try_cast(try_add(total, try_multiply({price}, item.quantity)) AS {REPORT_TOTAL_TYPE})"
    confirmed = placed.selectExpr(
        "seq",
        "outcome",
        "order_id",
        "bigint(size(order_items)) AS line_count",
        f"aggregate(order_items, CAST(0 AS {REPORT_TOTAL_TYPE}), {add_item}) AS total",
    )
    return confirmed.unionByName(
        validated.filter(f"NOT {IS_PLACED}").select("seq", "outcome"),
        allowMissingColumns=True,
    )
