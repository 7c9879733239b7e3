"""Product catalog, storefront search and stock reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import null_to_empty
from larder.operators.joins import lookup_join
from larder.operators.text_search import contains_search, search_join

IS_ACTIVE = "discontinued = 0"
# A null stock count or reorder level does not trigger an alert.
NEEDS_REORDER = f"{IS_ACTIVE} AND units_in_stock <= reorder_level"


def with_category_name(
    products: DataFrame, categories: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``category_name``."""
    return lookup_join(
        products, categories.select("category_id", "category_name"), "category_id", how
    )


def with_supplier_name(
    products: DataFrame, suppliers: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``supplier_name``."""
    supplier_names = suppliers.selectExpr(
        "supplier_id", "company_name AS supplier_name"
    )
    return lookup_join(products, supplier_names, "supplier_id", how)


def catalog(
    products: DataFrame,
    categories: DataFrame,
    suppliers: DataFrame,
    category: str = "",
    search: str = "",
) -> DataFrame:
    """Return products with category and supplier names, optionally filtered by category and search text."""
    catalog_products = with_supplier_name(
        with_category_name(products, categories), suppliers
    )
    if category:
        catalog_products = catalog_products.filter(F.col("category_name") == category)
    if search:
        catalog_products = catalog_products.filter(
            contains_search("product_name", F.lit(search))
        )
    return catalog_products.orderBy(
        F.asc_nulls_last("category_name"), "product_name", "product_id"
    )


def get_storefront_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return active products for the storefront. Out-of-stock products are included but are not ``orderable``."""
    active_products = with_category_name(products.filter(IS_ACTIVE), categories)
    listing_columns = (
        "product_id",
        "product_name",
        "category_name",
        "quantity_per_unit",
        "unit_price",
    )
    return active_products.selectExpr(
        *listing_columns, "coalesce(units_in_stock > 0, false) AS orderable"
    )


def search_products(searches: DataFrame, storefront_products: DataFrame) -> DataFrame:
    """Return the storefront products matching each distinct search. An empty category or text applies no filter."""
    search_terms = searches.select(
        *[
            null_to_empty(name).alias(name)
            for name in ("search_category", "search_text")
        ]
    )
    searchable_products = storefront_products.withColumn(
        "search_category",
        F.expr("array_distinct(array('', coalesce(category_name, '')))"),
    )
    results = search_join(
        search_terms,
        searchable_products,
        "search_text",
        "product_name",
        scope="search_category",
    )
    return results.select(
        *search_terms.columns, "product_id", "product_name", "orderable"
    )


def stock_status(products: DataFrame) -> DataFrame:
    """Assign each product a status and alert level. As on the inventory screen, the status treats null figures as 0."""
    status_expr = f"""CASE WHEN NOT {IS_ACTIVE} THEN 'discontinued'
                      WHEN coalesce(units_in_stock, 0) <= coalesce(reorder_level, 0) THEN 'reorder'
                      ELSE 'normal' END"""
    alert_level_expr = (
        "IF(status = 'reorder', IF(units_in_stock = 0, 'danger', 'warning'), NULL)"
    )
    classified_products = products.withColumn("status", F.expr(status_expr)).withColumn(
        "alert_level", F.expr(alert_level_expr)
    )
    return classified_products.select(
        "product_id",
        "product_name",
        "units_in_stock",
        "reorder_level",
        "status",
        "alert_level",
    )


def get_out_of_stock_products(
    cleaned_products: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Return active products with exactly 0 units in stock and a known category and supplier."""
    out_of_stock = cleaned_products.filter(f"{IS_ACTIVE} AND units_in_stock = 0")
    enriched_products = with_supplier_name(
        with_category_name(out_of_stock, categories, "inner"), suppliers, "inner"
    )
    return enriched_products.select(
        "product_id", "product_name", "category_name", "supplier_name"
    )


def reorder_alerts(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return active products at or below their reorder level, lowest stock first."""
    return (
        with_category_name(products.filter(NEEDS_REORDER), categories)
        .select(
            "product_id",
            "product_name",
            "units_in_stock",
            "reorder_level",
            "category_name",
        )
        .orderBy("units_in_stock", "product_id")
    )
