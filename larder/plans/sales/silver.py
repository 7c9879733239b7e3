"""Silver-layer cleaning rules, producing one row per customer, order, order line and product."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from larder.functions.money import (
    DISCOUNT_TYPE,
    PRICE_TYPE,
    net_amount,
    round_to_decimal,
    round_float_to_decimal,
)
from larder.sources.tables import DailyLoad

# Maps each silver table to its source table.
SILVER_SOURCES = {
    "customers": "customers",
    "orders": "order_headers",
    "order_details": "order_details",
    "products": "products",
}


def clean_customers(customers: DataFrame) -> DataFrame:
    """Trim name and location columns, uppercase the country, and fill null regions and postal codes."""
    return customers.withColumns(
        {
            **{name: F.trim(name) for name in ("company_name", "contact_name", "city")},
            "region": F.expr("coalesce(trim(region), 'N/A')"),
            "postal_code": F.expr("coalesce(trim(postal_code), '')"),
            "country": F.expr("upper(trim(country))"),
        }
    )


def clean_orders(orders: DataFrame) -> DataFrame:
    """Cast the date columns, default null freight to 0, and trim and uppercase the ship country."""
    return orders.withColumns(
        {
            **{
                name: F.expr(f"date({name})")
                for name in ("order_date", "required_date", "shipped_date")
            },
            "freight": F.expr("coalesce(double(freight), 0)"),
            "ship_country": F.expr("upper(trim(ship_country))"),
        }
    )


def clean_order_details(lines: DataFrame) -> DataFrame:
    """Round price and discount to decimals before computing ``line_total``, which is rounded to cents."""
    decimal_columns = {
        "unit_price": _round_to_decimal(lines, "unit_price", PRICE_TYPE),
        "discount": _round_to_decimal(lines, "discount", DISCOUNT_TYPE),
    }
    return lines.withColumns(decimal_columns).withColumn(
        "line_total", round_to_decimal(net_amount(), PRICE_TYPE)
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Trim product names, round the unit price to a decimal, and default null stock figures to 0."""
    return products.withColumns(
        {
            "product_name": F.trim("product_name"),
            "unit_price": _round_to_decimal(products, "unit_price", PRICE_TYPE),
            **{
                name: F.expr(f"coalesce({name}, 0)")
                for name in ("units_in_stock", "units_on_order", "reorder_level")
            },
        }
    )


def _round_to_decimal(df: DataFrame, column: str, decimal_type: str) -> Column:
    is_float = isinstance(df.schema[column].dataType, FloatType)
    return (
        round_float_to_decimal(column, decimal_type)
        if is_float
        else round_to_decimal(column, decimal_type)
    )


class Silver:
    """The silver tables for one daily load. Each table is loaded lazily on first access."""

    def __init__(self, day: DailyLoad):
        self.day = day

    @cached_property
    def customers(self) -> DataFrame:
        """One cleaned row per customer."""
        return clean_customers(self.day.current("customers"))

    @cached_property
    def orders(self) -> DataFrame:
        """One cleaned row per order."""
        return clean_orders(self.day.current("order_headers"))

    @cached_property
    def order_details(self) -> DataFrame:
        """One cleaned row per order and product."""
        return clean_order_details(self.day.current("order_details"))

    @cached_property
    def lines_by_order(self) -> DataFrame:
        """``order_details`` co-partitioned with ``orders``, so joining them needs no extra shuffle."""
        return clean_order_details(
            self.day.current("order_details", partition_by="order_id")
        )

    @cached_property
    def products(self) -> DataFrame:
        """One cleaned row per product."""
        return clean_products(self.day.current("products"))

    @cached_property
    def categories(self) -> DataFrame:
        """Categories need no cleaning, but must come from the same single load or join fan-out would inflate sales."""
        return self.day.current("categories")
