"""Tests for sales metrics, using datasets small enough to verify by hand."""

from datetime import date
from decimal import Decimal

import pytest

from larder.plans.sales import queries as sales
from larder.plans.shop import products
from larder.plans.shop import queries as shop
from larder.sources.tables import SourceTables
from tests.odd_tables import make_extract_row, write_tables
from tests.support import assert_same_result, collect_rows, run_sql, collect_sorted_rows


@pytest.fixture(scope="module")
def small_shop(spark, tmp_path_factory):
    def make_order_line(
        order_id, product_id, price, quantity, discount=0.0, **extract_metadata
    ):
        key = {"order_id": order_id, "product_id": product_id}
        return make_extract_row(
            **extract_metadata,
            **key,
            unit_price=price,
            quantity=quantity,
            discount=discount,
        )

    def make_product(product_id, category_id, **stock_fields):
        fields = {
            "product_name": f"Oats {product_id}",
            "category_id": category_id,
            "supplier_id": 1,
            "discontinued": 0,
        }
        return make_extract_row(product_id=product_id, **fields, **stock_fields)

    return write_tables(
        tmp_path_factory.mktemp("small_shop"),
        categories=[
            {"category_id": 1, "category_name": "Grain"},
            {"category_id": 2, "category_name": "Sweets"},
        ],
        suppliers=[{"supplier_id": 1, "company_name": "Mill", "is_shipper": False}],
        customers=[
            make_extract_row(customer_id="ALPHA", company_name="Alpha", country=" fr ")
        ],
        products=[
            make_product(1, 1, reorder_level=5),
            *(make_product(n, n // 2, units_in_stock=9) for n in (2, 3, 4, 5)),
        ],
        order_headers=[
            make_extract_row(
                order_id=1, customer_id="ALPHA", order_date=date(2025, 1, 5)
            ),
            make_extract_row(order_id=2, order_date=date(2025, 2, 5)),
        ],
        order_details=[
            make_order_line(1, 1, 99.0, 1, load_date=date(2025, 6, 29)),
            make_order_line(1, 1, 77.0, 1, hour=0),
            make_order_line(1, 1, 14.0, 12),
            make_order_line(1, 1, 14.0, 12),
            make_order_line(1, 2, 9.8, 10),
            make_order_line(1, 3, 34.8, 5),
            make_order_line(2, 4, 0.1, 1, 0.05),
            make_order_line(2, 5, 0.1, 1, 0.05),
        ],
    )


def test_marts_count_lines_and_rankings_count_orders(spark, small_shop):
    mart_df = sales.sales_by_customer(spark, small_shop).select(
        "country", "total_sales", "order_count", "avg_order_value"
    )
    assert collect_rows(mart_df) == [
        ("FR", Decimal("440.00"), 3, Decimal("146.666667"))
    ]
    assert collect_rows(sales.country_ranking(spark, small_shop)) == [
        ("FR", Decimal("440.00"), 1, 1)
    ]


def test_marts_round_every_line_and_rankings_round_once(spark, small_shop):
    def get_sweets_sales(query):
        return (
            query(spark, small_shop)
            .filter("category_name = 'Sweets'")
            .first()["total_sales"]
        )

    assert (
        get_sweets_sales(sales.sales_by_category),
        get_sweets_sales(sales.category_ranking),
    ) == (Decimal("0.20"), Decimal("0.19"))


def test_null_stock_counts_as_out_of_stock_without_reorder_alert(spark, small_shop):
    assert collect_rows(shop.out_of_stock(spark, small_shop).select("product_id")) == [
        (1,)
    ]
    assert shop.reorder_alerts(spark, small_shop).isEmpty()


def test_catalog_filters_by_category_and_search_term(spark, small_shop):
    tables = [
        SourceTables(spark, small_shop).current(name)
        for name in ("products", "categories", "suppliers")
    ]
    assert collect_sorted_rows(
        products.catalog(*tables, category="Sweets").select("product_id")
    ) == [(4,), (5,)]
    assert collect_sorted_rows(
        products.catalog(*tables, category="Sweets", search="o_TS%5").select(
            "product_id"
        )
    ) == [(5,)]


def test_reconciliation_totals_match_each_mart(spark, odd_dir):
    groups = sales.revenue_reconciliation(spark, odd_dir).filter("has_order").collect()
    for dimension in ("product", "customer", "category"):
        reconciled_sales = sum(
            group["mart_sales"] or 0 for group in groups if group[f"has_{dimension}"]
        )
        assert reconciled_sales == sum(
            run_sql(odd_dir, f"sales_by_{dimension}")["total_sales"]
            .drop_null()
            .to_pylist()
        )


def test_every_line_is_either_accepted_or_quarantined(
    spark, odd_dir, small_shop, warehouse
):
    assert not sales.order_lines_quarantine(
        spark, odd_dir, warehouse=warehouse
    ).isEmpty()
    stored_df = warehouse.read("silver.screened_order_lines")
    assert_same_result(
        stored_df.drop("reasons", "verdict"), run_sql(odd_dir, "silver_order_details")
    )
    assert sales.order_lines_quarantine(
        spark, small_shop, warehouse=warehouse
    ).isEmpty()
