"""Test query results against manually calculated values for the small shop dataset."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from larder.registry import QUERIES
from tests.odd_tables import make_extract_row, write_tables
from tests.support import collect_sorted_rows

# Maps each query name to (selected columns, all expected rows). Nulls are represented by "-".
EXPECTED = {
    "silver_customers": (
        "customer_id company_name country region postal_code",
        ["ALPHA|Inn|NO|N/A|", "BRAVO|Inn|NO||", "CHARL|\tBar|SE|West|"],
    ),
    "silver_orders": (
        "order_id customer_id freight ship_country",
        ["1|ALPHA|1.5|NO", "2|BRAVO|0.0|-", "3|CHARL|0.0|-", "4|ALPHA|0.0|-"],
    ),
    "silver_products": (
        "product_name unit_price units_in_stock units_on_order",
        ["Oats|0.13|10|0", "Oats|-|0|0", "Tea|2.00|0|0", "Jam|1.00|0|0"],
    ),
    "sales_by_product": (
        "product_id order_year order_month total_sales total_quantity order_count",
        [
            "1|2024|6|20.00|2|1",
            "1|2025|6|10.00|1|1",
            "2|2024|6|0.13|1|1",
            "3|-|-|30.13|1|1",
        ],
    ),
    "order_summary": (
        "order_date line_count total_sales avg_line_value",
        [
            "2024-06-05|2|20.13|10.065000",
            "2025-06-09|1|10.00|10.000000",
            "-|1|30.13|30.130000",
        ],
    ),
    "top_customers": (
        "company_name country total_sales sales_rank",
        ["\tBar|SE|30.13|1", "Inn|NO|30.13|2"],
    ),
    "monthly_trend": (
        "order_date monthly_sales monthly_quantity monthly_orders",
        ["2024-06-01|20.13|3|2", "2025-06-01|10.00|1|1", "-|30.13|1|1"],
    ),
    "category_trend": (
        "category_name order_date total_sales",
        [
            "Drinks|2024-06-01|0.13",
            "Grains|2024-06-01|20.00",
            "Grains|2025-06-01|10.00",
        ],
    ),
    "product_totals": (
        "product_id total_sales total_quantity avg_monthly_sales",
        ["3|30.13|1|30.13", "1|30.00|3|15.0", "2|0.13|1|0.13"],
    ),
    "seasonality": ("order_month total_sales data_points", ["6|30.13|3", "-|30.13|1"]),
    "customer_totals": (
        "company_name total_sales total_orders round(avg_order_value,4)",
        ["Inn|30.13|3|10.0325", "\tBar|30.13|1|30.13"],
    ),
    "country_totals": (
        "country total_sales customer_count",
        ["NO|30.13|1", "SE|30.13|1"],
    ),
    "sales_mart_overview": (
        "min_date max_date product_count month_count total_rows null_sales zero_sales",
        ["2024-06-01|2025-06-01|2|2|4|0|0"],
    ),
    "product_coverage": (
        "product_name month_count lifetime_sales",
        ["Oats|3|30.13", "Tea|1|30.13"],
    ),
    "mart_describe": (
        "column_name value_count round(mean,3) max_value min_text",
        [
            *(
                "product_name|4|-|-|Oats",
                "order_year|3|2024.333|2025.0|-",
                "order_month|3|6.0|6.0|-",
            ),
            *(
                "total_sales|4|15.065|30.13|-",
                "total_quantity|4|1.25|2.0|-",
                "order_count|4|1.0|1.0|-",
            ),
            *(
                "line_count|3|1.333|2.0|-",
                "total_sales|3|20.087|30.13|-",
                "avg_line_value|3|16.732|30.13|-",
            ),
        ],
    ),
    "stock_status": (
        "product_id status alert_level",
        ["1|normal|-", "2|reorder|danger", "3|reorder|warning", "4|discontinued|-"],
    ),
    "dashboard_kpis": ("product_count order_count alert_count", ["3|4|1"]),
    "pick_lists": (
        "list_name list_position entry_name",
        [
            *(
                "categories|1|Drinks",
                "categories|2|Grains",
                "suppliers|1|Zoo",
                "suppliers|2|mill",
            ),
            *("shippers|1|Post", "employees|1|Young Kim", "employees|2|Abel Lee"),
        ],
    ),
    "order_lines": (
        "order_id product_name subtotal",
        [
            "1| Oats|20.0000",
            "1|Oats|0.1250",
            "2| Oats|10.0000",
            "3|Tea|30.1300",
            "9|-|7.0000",
        ],
    ),
    "order_history": (
        "order_id shipper_name status total",
        [
            "1|Post|shipped|20.1250",
            "2|-|processing|10.0000",
            "3|-|processing|30.1300",
            "4|-|processing|0.0000",
        ],
    ),
    "customer_order_lookup": (
        "customer_id order_position order_id order_total product_id subtotal",
        [
            "ALPHA|1|4|0.0000|-|-",
            "ALPHA|2|1|20.1250|1|20.0000",
            "ALPHA|2|1|20.1250|2|0.1250",
        ],
    ),
    "recent_orders": (
        "order_id company_name total",
        ["4| Inn |0.0000", "3|\tBar|30.1300", "2|Inn|10.0000", "1| Inn |20.1250"],
    ),
    "customer_lookup": ("customer_id company_name region", ["ALPHA| Inn |-"]),
    "employee_masked": (
        "seq viewer_role birth_date home_phone",
        [
            "1|admin|1980-01-31|555",
            "2|Admin|****-**-**|****",
            "3|staff|****-**-**|****",
        ],
    ),
    "update_products": (
        "product_id product_name units_in_stock applied_seq",
        ["1| Oats|10|-", "2|Last valid|0|8", "3|Tea|-|-", "4|Jam|0|-"],
    ),
    "closing_products": (
        "product_id product_name units_in_stock",
        ["1| Oats|4", "2|Last valid|0", "3|Tea|-", "4|Jam|0", "5|Rye|0"],
    ),
    "shop_orders_to_marts": (
        "product_id sales_before sales_after quantity_before quantity_after stock_before stock_after new_alert",
        ["1|10.00|16.78|1|7|10|4|true", "3|-|2.00|0|1|0|0|false"],
    ),
    "foreign_key_audit": (
        "child_column checked_rows orphan_rows",
        [
            *(
                "customer_id|4|0",
                "employee_id|0|0",
                "ship_via|2|1",
                "order_id|5|1",
                "product_id|5|1",
            ),
            *("category_id|3|1", "supplier_id|0|0", "reports_to|1|1"),
        ],
    ),
    "missing_tables": (
        "IF(status='OK',schema_name||'.'||table_name,status)",
        ["silver.orders", *["MISSING"] * 24],
    ),
    "tag_listing": (
        "tag_level table_name column_name tag_value",
        ["table|orders|-|TRUE", "column|orders|id|-"],
    ),
    "lineage_edges": (
        "run_id source_table_full_name target_table_full_name",
        ["r|trade.a.b|-"],
    ),
    "trace_summary": (
        "trace_id step_count has_error nodes",
        ["a|2|true|[cors, db, fetch, pg, t_orders]", "_|2|false|[auth]"],
    ),
    "trace_steps": (
        "trace_id step_no label",
        [
            "a|1|SQL orders, other",
            "a|2|HTTP GET /api/x (shop/a.html)",
            "_|1|認証 auth",
            "_|2|画像配信 img_static",
        ],
    ),
    "trace_capture": (
        "file_date kind span_count trace_count dur_sum",
        ["2025-06-30|http|3|2|14.00", "2025-06-30|sql|3|2|3.50"],
    ),
    # Request 14 completes the click's trace even though request 15 has an earlier timestamp.
    "trace_capture_replay": (
        "edge to_utc_timestamp(minute_start,current_timezone()) trace_count dur_sum",
        [
            "fetch>db|2025-06-30 18:01:00|2|10.00",
            "db>t_orders|2025-06-30 18:01:00|2|2.50",
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, shop_dir):
    """Run queries concurrently, since a single query on these small tables leaves most cores idle."""

    def collect_formatted_rows(name: str) -> list[str]:
        string_columns = [
            F.expr(f"coalesce(string({column}), '-')")
            for column in EXPECTED[name][0].split()
        ]
        return [
            line
            for (line,) in QUERIES[name](spark, shop_dir)
            .select(F.concat_ws("|", *string_columns))
            .collect()
        ]

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(collect_formatted_rows, name)
            for name in reversed(EXPECTED)
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert sorted(results[name].result()) == sorted(EXPECTED[name][1])


def test_top_products_trend_includes_products_with_same_name(spark, tmp_path):
    product_names = {
        product_id: f"product {product_id}" for product_id in range(2, 13)
    } | {1: "product 12"}
    data_dir = write_tables(
        tmp_path,
        products=[
            make_extract_row(product_id=product_id, product_name=name)
            for product_id, name in product_names.items()
        ],
        order_headers=[make_extract_row(order_id=1)],
        order_details=[
            make_extract_row(
                order_id=1, product_id=n, unit_price=1.0, quantity=n, discount=0.0
            )
            for n in product_names
        ],
    )
    trend_df = QUERIES["top_products_trend"](spark, data_dir)
    assert sorted(row.product_id for row in trend_df.collect()) == [1, *range(3, 13)]


@pytest.mark.parametrize(
    "name, options, first_column",
    [
        ("order_history", {"customer_ids": ["ALPHA", "NOONE"]}, [1, 4]),
        ("order_history", {"customer_ids": []}, []),
        ("customer_order_lookup", {"customer_ids": ["CHARL"]}, ["CHARL"]),
        ("order_lines", {"order_ids": [1, 9]}, [1, 1, 9]),
        ("product_catalog", {"category": "Drinks", "search": "o_t"}, [2]),
    ],
)
def test_lookups_return_only_rows_matching_filters(
    spark, shop_dir, name, options, first_column
):
    assert [
        row[0] for row in collect_sorted_rows(QUERIES[name](spark, shop_dir, **options))
    ] == first_column
