"""Tests for the tables written by the change jobs."""

from datetime import date
from decimal import Decimal
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from larder.clock import NOW, TODAY
from larder.operators import ledger
from larder.plans.changes import queries as changes
from larder.plans.shop import queries as shop
from tests.odd_tables import make_extract_row, write_tables
from tests.support import assert_same_result, collect_rows, run_sql, collect_sorted_rows

SHIPMENT = {
    "ship_name": "Ann",
    "ship_address": "1 Quay",
    "ship_city": "Port",
    "ship_country": "Tamoré",
}


def events(*requests: dict) -> list[dict]:
    return [{"seq": seq, "ts": NOW, **request} for seq, request in enumerate(requests)]


def test_place_orders_is_idempotent(spark, tmp_path, warehouse):
    def make_order_event(*product_ids):
        items = [
            {"product_id": product_id, "unit_price": 1.125, "quantity": 5}
            for product_id in product_ids
        ]
        payload = {
            "customer_id": "ALPHA",
            "ship_via": 1,
            "shipment": SHIPMENT,
            "order_items": items,
        }
        return {"event_type": "place_order", **payload}

    data_dir = write_tables(
        tmp_path / "source",
        customers=[make_extract_row(customer_id="ALPHA")],
        suppliers=[{"supplier_id": 1, "is_shipper": True}],
        products=[
            make_extract_row(product_id=1, units_in_stock=2),
            make_extract_row(product_id=2),
        ],
        app_events=events(
            make_order_event(1, 404), make_order_event(1, 1), make_order_event(1, 2)
        ),
    )
    for _ in range(2):
        receipts_df = changes.place_orders(spark, data_dir, warehouse=warehouse)
    assert collect_sorted_rows(receipts_df) == [
        (0, "unknown_key", None, None, None),
        (1, "repeated_product", None, None, None),
        (2, "placed", 10001, 2, Decimal("11.30")),
    ]
    assert collect_rows(warehouse.read("order_intake.orders")) == [
        (
            10001,
            "ALPHA",
            1,
            TODAY,
            date(2025, 7, 14),
            None,
            1,
            0.0,
            "Ann",
            "1 Quay",
            "Port",
            None,
            None,
            "Tamoré",
        )
    ]
    order_lines = collect_sorted_rows(warehouse.read("order_intake.order_details"))
    assert order_lines == [
        (10001, product_id, pytest.approx(1.13), 5, 0.0) for product_id in (1, 2)
    ]
    stock_df = warehouse.read("order_intake.products").select(
        "product_id", "units_in_stock"
    )
    assert collect_sorted_rows(stock_df) == [(1, -3), (2, None)]


def test_stored_stock_reflects_last_applied_adjustment_per_product(
    spark, odd_dir, warehouse
):
    changes.adjust_stock(spark, odd_dir, warehouse=warehouse)
    expected = {}
    for statement in ("current_products", "stream_stock_levels"):
        expected |= collect_rows(
            run_sql(odd_dir, statement).select(["product_id", "units_in_stock"])
        )
    stored_df = warehouse.read("stock_corrections.products").select(
        "product_id", "units_in_stock"
    )
    assert collect_sorted_rows(stored_df) == sorted(expected.items())


@pytest.mark.parametrize("query", [changes.adjust_stock, changes.inventory_replay])
def test_stock_matches_sql_when_hot_key_is_replayed_in_segments(
    spark, sample_dir, monkeypatch, query
):
    settle_openings_spy = Mock(wraps=ledger._settle_openings)
    monkeypatch.setattr(ledger, "_settle_openings", settle_openings_spy)
    monkeypatch.setattr(ledger, "MIN_MOVES_PER_SEGMENT", 1)
    assert_same_result(query(spark, sample_dir), run_sql(sample_dir, query.__name__))
    assert settle_openings_spy.called


def test_insert_products_appends_idempotently(spark, odd_dir, warehouse):
    for _ in range(2):
        receipts_df = changes.insert_products(spark, odd_dir, warehouse=warehouse)
    current_df = spark.createDataFrame(run_sql(odd_dir, "current_products"))
    inserted_df = receipts_df.filter("outcome = 'inserted'").select(current_df.columns)
    expected_df = current_df.union(inserted_df).withColumn(
        "units_in_stock", F.expr("bigint(units_in_stock)")
    )
    assert_same_result(warehouse.read("product_inserts.products"), expected_df)


def test_update_employees_preserves_other_columns(spark, odd_dir, warehouse):
    updated_columns = (
        changes.update_employees(spark, odd_dir, warehouse)
        .drop("employee_id", "hire_date")
        .columns
    )
    original_df = spark.read.parquet(f"{odd_dir}/employees.parquet")
    assert_same_result(
        warehouse.read("employee_edits.employees").drop(*updated_columns),
        original_df.drop(*updated_columns),
    )


def test_cart_keeps_first_price_until_product_is_removed(spark, tmp_path):
    def make_cart_event(client_id, action, quantity=None, price=None):
        item = {"product_id": 1, "quantity": quantity, "unit_price": price}
        return {"event_type": f"cart_{action}", "client_id": client_id, **item}

    cart_events = events(
        *[
            make_cart_event("kept", *step)
            for step in [
                ("add", 2, 10.0),
                ("add", 1, 12.0),
                ("set", 5),
                ("add", 1, 12.0),
            ]
        ],
        *[
            make_cart_event("removed", *step)
            for step in [("add", 2, 10.0), ("remove",), ("set", 9), ("add", 1, 12.0)]
        ],
        *[
            make_cart_event("cleared", *step)
            for step in [("add", 2, 10.0), ("clear",), ("set", 9)]
        ],
    )
    totals_df = shop.cart_totals(
        spark, write_tables(tmp_path, app_events=cart_events + cart_events)
    )
    assert collect_sorted_rows(totals_df) == [
        ("cleared", 0, 0),
        ("kept", 6, 60),
        ("removed", 1, 12),
    ]
