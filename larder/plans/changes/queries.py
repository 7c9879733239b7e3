"""Jobs that apply a batch of change requests. Each writes to its own namespace to avoid overwriting the others."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from larder.clock import TODAY
from larder.operators.joins import filter_by_keys
from larder.plans.changes import edits, next_day, orders, stock
from larder.plans.refresh import daily
from larder.sources.scratch import materialize
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse


def place_orders(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Place the valid orders, write the updated headers, lines and stock, and return each request's result."""
    return orders.build_order_results(
        *_place_orders(
            SourceTables(spark, data_dir, load_date), warehouse or Warehouse(spark)
        )
    )


def shop_orders_to_marts(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the daily job before and after placing the orders, and compare the ordered products' sales and stock."""
    source = SourceTables(spark, data_dir, load_date)
    warehouse = warehouse or Warehouse(spark)
    daily.refresh(warehouse, source, load_date)
    _, placed = _place_orders(source, warehouse)
    snapshot = next_day.get_product_snapshot(warehouse, load_date, month=load_date)
    before = materialize(
        filter_by_keys(snapshot, "product_id", orders.explode_order_items(placed)),
        "standing-before",
    )

    next_date = load_date + timedelta(days=1)
    daily.refresh(
        warehouse, next_day.PostOrderLoad(warehouse, source, next_date), next_date
    )
    return next_day.compare_product_snapshots(
        before, next_day.get_product_snapshot(warehouse, next_date, month=load_date)
    )


def adjust_stock(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply stock corrections in arrival order, write the product table, and return each correction's outcome."""
    source = SourceTables(spark, data_dir, load_date)
    products = source.current("products")
    movements = stock.corrections_to_movements(source.events("adjust_stock"))
    outcomes = materialize(
        stock.apply_stock_movements(movements, products), "stock-outcomes"
    )
    corrected = stock.with_updated_stock(
        products, outcomes.filter("outcome = 'applied'")
    )
    (warehouse or Warehouse(spark)).replace("stock_corrections.products", corrected)
    return outcomes.selectExpr(
        "seq", "product_id", "int(amount) AS adjustment", "outcome", "stock_after"
    )


def inventory_replay(
    spark: SparkSession, data_dir: str, load_date: date = TODAY
) -> DataFrame:
    """Return each product's closing stock after replaying orders and corrections together in arrival order."""
    source = SourceTables(spark, data_dir, load_date)
    return stock.build_stock_reconciliation(
        source.current("products"), _replay_stock_movements(source)
    )


def insert_products(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Insert the valid new products with consecutive ids, write the table, and return each request's outcome."""
    source = SourceTables(spark, data_dir, load_date)
    products = source.current("products")
    forms = materialize(
        _validate_product_requests(source, source.events("insert_product")),
        "product-forms",
    )
    inserted = edits.build_new_products(forms, products)
    all_products = stock.cast_stock_to_bigint(
        products.unionByName(inserted.drop("seq"))
    )
    (warehouse or Warehouse(spark)).replace("product_inserts.products", all_products)
    return edits.build_insert_results(forms, inserted)


def update_products(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply each product's latest valid edit, then write and return the product table."""
    source = SourceTables(spark, data_dir, load_date)
    forms = _validate_product_requests(source, source.deliveries("update_product"))
    updated = edits.update_products(source.current("products"), forms)
    stored = (warehouse or Warehouse(spark)).replace(
        "product_edits.products", stock.cast_stock_to_bigint(updated)
    )
    return stored.to(updated.schema.toNullable())


def update_employees(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply each employee's latest valid edit, write the table, and return names, titles and addresses."""
    source = SourceTables(spark, data_dir)
    requests = source.deliveries("update_employee")
    updated = edits.update_employees(source.read("employees"), requests)
    stored = (warehouse or Warehouse(spark)).replace(
        "employee_edits.employees", updated
    )
    return stored.select(
        "employee_id",
        *requests.schema["employee"].dataType.names,
        "hire_date",
        "applied_seq"
    )


def closing_products(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Apply the full batch of edits, orders, corrections and inserts, then write and return the product table.

    Requests can only reference products in the day's load, because new products have no id until the batch has run.
    """
    source = SourceTables(spark, data_dir, load_date)
    products = source.current("products")
    edited = edits.update_products(
        products,
        _validate_product_requests(source, source.deliveries("update_product")),
    )
    applied_movements = _replay_stock_movements(source).filter("outcome = 'applied'")
    forms = materialize(
        _validate_product_requests(source, source.events("insert_product")),
        "product-forms",
    )
    inserted = edits.build_new_products(forms, products).drop("seq")
    final_products = stock.with_updated_stock(
        edited.drop("applied_seq"), applied_movements
    ).unionByName(inserted)
    return (warehouse or Warehouse(spark)).replace("shop.products", final_products)


def _place_orders(
    source: SourceTables, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Write the three updated tables, and return all requests with their outcomes and the placed orders."""
    validated = materialize(_load_validated_orders(source), "order-requests")
    placed = materialize(
        orders.assign_order_ids(validated, source.load("order_headers")),
        "placed-orders",
    )
    order_movements = stock.order_items_to_movements(orders.explode_order_items(placed))
    updated_tables = {
        "order_headers": source.current("order_headers").unionByName(
            orders.build_order_headers(placed, source.load_date)
        ),
        "order_details": source.current("order_details").unionByName(
            orders.build_order_lines(placed)
        ),
        "products": stock.with_updated_stock(
            source.current("products"), order_movements
        ),
    }
    warehouse.replace_all(
        {next_day.INTAKE_TABLES[table]: df for table, df in updated_tables.items()}
    )
    return validated, placed


def _replay_stock_movements(source: SourceTables) -> DataFrame:
    order_movements = stock.order_items_to_movements(
        orders.explode_order_items(_load_validated_orders(source))
    )
    movements = stock.corrections_to_movements(
        source.events("adjust_stock")
    ).unionByName(order_movements)
    return stock.apply_stock_movements(movements, source.current("products"))


def _load_validated_orders(source: SourceTables) -> DataFrame:
    lookup_tables = (
        source.current(table) for table in ("customers", "products", "suppliers")
    )
    return orders.validate_orders(source.events("place_order"), *lookup_tables)


def _validate_product_requests(source: SourceTables, requests: DataFrame) -> DataFrame:
    return edits.validate_product_forms(
        requests, source.read("categories"), source.read("suppliers")
    )
