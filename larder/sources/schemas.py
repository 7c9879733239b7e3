"""Schemas and keys of the input tables. Parquet does not enforce key constraints, so they are declared here."""

from larder.operators.integrity import ForeignKey


class SchemaMismatchError(ValueError):
    """Raised when the data's columns do not match the table's expected schema."""


# Tables delivered as full daily snapshots, and the metadata columns that identify a row's snapshot and extraction.
DAILY_EXTRACTS = ("customers", "products", "order_headers", "order_details")
EXTRACT_COLUMNS = ("load_date", "extracted_at")

PRIMARY_KEYS = {
    "categories": ("category_id",),
    "customers": ("customer_id",),
    "employees": ("employee_id",),
    "order_details": ("order_id", "product_id"),
    "order_headers": ("order_id",),
    "products": ("product_id",),
    "suppliers": ("supplier_id",),
}
SHOP_TABLES = tuple(PRIMARY_KEYS)

FOREIGN_KEYS = (
    ForeignKey("order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("order_headers", "employee_id", "employees", "employee_id"),
    ForeignKey("order_headers", "ship_via", "suppliers", "supplier_id", "is_shipper"),
    ForeignKey("order_details", "order_id", "order_headers", "order_id"),
    ForeignKey("order_details", "product_id", "products", "product_id"),
    ForeignKey("products", "category_id", "categories", "category_id"),
    ForeignKey("products", "supplier_id", "suppliers", "supplier_id"),
    ForeignKey("employees", "reports_to", "employees", "employee_id"),
)

_EXTRACT_SCHEMA = "load_date date, extracted_at timestamp"
_TAGS_TYPE = "array<struct<tag_name: string, tag_value: string>>"

SCHEMAS = {
    "categories": "category_id bigint, category_name string, description string, picture binary",
    "customers": f"""
        customer_id string, company_name string, contact_name string, contact_title string, address string,
        city string, region string, postal_code string, country string, phone string, fax string, {_EXTRACT_SCHEMA}""",
    "employees": """
        employee_id bigint, last_name string, first_name string, title string, title_of_courtesy string,
        birth_date date, hire_date date, address string, city string, region string, postal_code string,
        country string, home_phone string, extension string, photo binary, notes string, reports_to bigint,
        photo_path string""",
    "order_details": f"""
        order_id bigint, product_id bigint, unit_price float, quantity int, discount float, {_EXTRACT_SCHEMA}""",
    "order_headers": f"""
        order_id bigint, customer_id string, employee_id bigint, order_date date, required_date date,
        shipped_date date, ship_via bigint, freight float, ship_name string, ship_address string,
        ship_city string, ship_region string, ship_postal_code string, ship_country string, {_EXTRACT_SCHEMA}""",
    "products": f"""
        product_id bigint, product_name string, supplier_id bigint, category_id bigint, quantity_per_unit string,
        unit_price float, units_in_stock int, units_on_order int, reorder_level int, discontinued int,
        {_EXTRACT_SCHEMA}""",
    "suppliers": """
        supplier_id bigint, company_name string, contact_name string, contact_title string, address string,
        city string, region string, postal_code string, country string, phone string, fax string,
        homepage string, is_shipper boolean""",
    "app_events": """
        seq bigint, ts timestamp, event_type string, client_id string, customer_id string, user_role string,
        trace_id string, method string, path string, referer string, status_code int, dur_ms double,
        statements array<struct<sql_text: string, dur_ms: double, failed: boolean>>,
        search_category string, search_text string, product_id bigint, quantity int, unit_price double,
        product_name string, category_id bigint, supplier_id bigint, quantity_per_unit string, discontinued int,
        employee_id bigint,
        employee struct<first_name: string, last_name: string, title: string, title_of_courtesy: string,
                        address: string, city: string, country: string, postal_code: string>,
        ship_via bigint,
        shipment struct<ship_name: string, ship_address: string, ship_city: string, ship_region: string,
                        ship_postal_code: string, ship_country: string>,
        order_items array<struct<product_id: bigint, unit_price: double, quantity: int>>""",
    "span_log": "seq bigint, file_date date, line string",
    "trace_map": """
        entry_id bigint, entry_type string, label string, method string, node string, spine array<string>,
        leaves array<string>""",
    "job_runs": """
        run_id string, job_name string, start_time timestamp, end_time timestamp, status string,
        executed_by string, notebook_path string, load_date date,
        loads array<struct<table_name: string, row_count: bigint, duration_sec: double, status: string>>,
        lineage array<struct<source_table_full_name: string, target_table_full_name: string,
                             event_time: timestamp>>""",
    "catalog_tables": f"""
        catalog_name string, schema_name string, table_name string, table_comment string, tags {_TAGS_TYPE},
        table_columns array<struct<column_name: string, column_comment: string, tags: {_TAGS_TYPE}>>""",
}

# The app_events columns used by each event type.
_PRODUCT_FORM_COLUMNS = (
    "product_name",
    "supplier_id",
    "category_id",
    "quantity_per_unit",
    "unit_price",
    "discontinued",
)
EVENT_COLUMNS = {
    "click": ("ts", "client_id", "trace_id"),
    "submit": ("ts", "client_id", "trace_id"),
    "request": (
        "ts",
        "client_id",
        "method",
        "path",
        "referer",
        "status_code",
        "dur_ms",
        "statements",
    ),
    "store_login": ("customer_id",),
    "search": ("search_category", "search_text"),
    "cart_add": ("client_id", "product_id", "quantity", "unit_price"),
    "cart_set": ("client_id", "product_id", "quantity"),
    "cart_remove": ("client_id", "product_id"),
    "cart_clear": ("client_id",),
    "adjust_stock": ("product_id", "quantity"),
    "insert_product": _PRODUCT_FORM_COLUMNS,
    "update_product": ("product_id", *_PRODUCT_FORM_COLUMNS),
    "view_employee": ("user_role", "employee_id"),
    "update_employee": ("employee_id", "employee"),
    "place_order": ("customer_id", "ship_via", "shipment", "order_items"),
}
