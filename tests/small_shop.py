"""Synthetic shop dataset, small enough to calculate every expected result by hand."""

import json
from datetime import date, timedelta

from larder.clock import NOW, TODAY
from tests.odd_tables import make_extract_row

YESTERDAY = TODAY - timedelta(days=1)
SHIPMENT = {
    "ship_name": "Ann",
    "ship_address": "1 Quay",
    "ship_city": "Port",
    "ship_country": "Tamoré",
}


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def extract(columns: str, *rows: tuple) -> list[dict]:
    """Build two daily loads: yesterday's has only the first row; today's has all rows, with the first duplicated."""
    first_row, *other_rows = table(columns, *rows)
    return [
        make_extract_row(YESTERDAY, **first_row),
        *(make_extract_row(**row) for row in (first_row, first_row, *other_rows)),
    ]


def event(seq: int, event_type: str, seconds: int = 0, **fields) -> dict:
    return {
        "seq": seq,
        "event_type": event_type,
        "ts": NOW + timedelta(seconds=seconds),
        **fields,
    }


def make_request_event(seq: int, seconds: int, customer_id: str, dur_ms: float) -> dict:
    statements = [
        {"sql_text": "SELECT * FROM orders", "dur_ms": dur_ms / 4, "failed": False}
    ]
    fields = {
        "method": "GET",
        "path": "/api/purchases",
        "status_code": 200,
        "statements": statements,
    }
    return event(
        seq,
        "request",
        seconds,
        client_id="kiosk",
        customer_id=customer_id,
        dur_ms=dur_ms,
        **fields,
    )


PRODUCT_FORM = {
    "category_id": 1,
    "supplier_id": 1,
    "unit_price": 3.0,
    "quantity_per_unit": "jar",
}
ITEMS = table("product_id unit_price quantity", (1, 1.125, 6), (3, 2.0, 1))
SPANS = [
    {
        "trace_id": "a",
        "kind": "sql",
        "node": "db",
        "tables": ["orders", "other"],
        "status": "error",
        "dur_ms": 1.5,
    },
    {"trace_id": "", "kind": "auth", "node": "auth", "status": "ok"},
    {
        "trace_id": "a",
        "kind": "http",
        "node": "/api/x",
        "method": "GET",
        "page": "shop/a.html",
        "status": "ok",
    },
    {"kind": "img", "node": "img_static", "page": "", "status": "ERROR"},
]
TABLES = {
    "categories": table("category_id category_name", (1, "Grains"), (2, "Drinks")),
    "suppliers": table(
        "supplier_id company_name is_shipper",
        (1, "mill", False),
        (2, "Zoo", False),
        (3, "Post", True),
    ),
    "employees": table(
        "employee_id last_name first_name birth_date home_phone reports_to",
        (1, "Young", "Kim", date(1980, 1, 31), "555", None),
        (2, "Abel", "Lee", None, None, 9),
    ),
    "customers": extract(
        "customer_id company_name country region",
        ("ALPHA", " Inn ", "no ", None),
        ("BRAVO", "Inn", "NO", " "),
        ("CHARL", "\tBar", "se", " West"),
    ),
    "products": extract(
        "product_id product_name category_id unit_price units_in_stock reorder_level discontinued",
        (1, " Oats", 1, 0.125, 10, 5, 0),
        (2, "Oats", 2, None, 0, 0, 0),
        (3, "Tea", 9, 2.0, None, 5, 0),
        (4, "Jam", None, 1.0, 0, 5, 1),
    ),
    "order_headers": [
        make_extract_row(hour=0, order_id=3, customer_id="ALPHA"),
        *extract(
            "order_id customer_id order_date shipped_date ship_via freight ship_country",
            (1, "ALPHA", date(2024, 6, 5), date(2024, 6, 7), 3, 1.5, " no"),
            (2, "BRAVO", date(2025, 6, 9), None, 1, None, None),
            (3, "CHARL", None, None, None, None, None),
            (4, "ALPHA", date(2025, 6, 9), None, None, None, None),
        ),
    ],
    "order_details": extract(
        "order_id product_id unit_price quantity discount",
        (1, 1, 10.0, 2, 0.0),
        (1, 2, 0.25, 1, 0.5),
        (2, 1, 10.0, 1, 0.0),
        (3, 3, 30.13, 1, 0.0),
        (9, 8, 7.0, 1, 0.0),
    ),
    "app_events": [
        event(1, "view_employee", employee_id=1, user_role="admin"),
        event(2, "view_employee", employee_id=1, user_role="Admin"),
        event(3, "view_employee", employee_id=2),
        event(4, "view_employee", employee_id=7, user_role="admin"),
        event(5, "store_login", customer_id=" alpha "),
        event(6, "store_login", customer_id="ALPH"),
        event(7, "update_product", product_id=2, product_name="First", **PRODUCT_FORM),
        event(
            8, "update_product", product_id=2, product_name="Last valid", **PRODUCT_FORM
        ),
        event(9, "update_product", product_id=2, product_name=None, **PRODUCT_FORM),
        event(
            10,
            "place_order",
            customer_id="ALPHA",
            ship_via=3,
            shipment=SHIPMENT,
            order_items=ITEMS,
        ),
        event(11, "adjust_stock", product_id=1, quantity=-5),
        event(12, "insert_product", product_name="Rye", **PRODUCT_FORM),
        event(13, "click", 59, client_id="kiosk", trace_id="t"),
        make_request_event(14, 60, "ALPHA", 8.0),
        make_request_event(14, 60, "ALPHA", 8.0),
        make_request_event(15, 59, "bravo", 4.0),
        make_request_event(16, 61, "ALPHA", 2.0),
    ],
    "span_log": [
        {"seq": seq, "file_date": TODAY, "line": json.dumps(span)}
        for seq, span in enumerate(SPANS)
    ],
    "trace_map": table(
        "entry_id entry_type label node spine leaves",
        (1, "node", "orders", "t_orders", None, None),
        (2, "path", None, None, ["fetch", "db"], ["t_orders"]),
    ),
    "job_runs": table(
        "run_id lineage",
        *[("r", [("trade.a.b", None, None), ("trade_dev.a.b", "other.c.d", None)])] * 2,
    ),
    "catalog_tables": table(
        "catalog_name schema_name table_name tags table_columns",
        (
            "trade",
            "silver",
            "orders",
            [("pii", "TRUE")],
            [("id", None, [("pii", None)])],
        ),
        ("trade", "gold", "Order_Summary", None, None),
        ("trade_dev", "silver", "products", [("pii", "true")], None),
    ),
}
