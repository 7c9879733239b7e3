"""Business glossary: descriptions and governance classifications for warehouse tables and columns."""

from typing import NamedTuple


class TableEntry(NamedTuple):
    """A table's business domain, data category and description."""

    domain: str
    data_type: str
    comment: str


LAYER_DESCRIPTIONS = {
    "bronze": "As delivered, one partition per _load_date.",
    "silver": "Cleaned, one row per key.",
    "gold": "Rebuilt every day from the silver layer.",
    "ops": "Grows with every run.",
}

TABLES = {
    "categories": TableEntry(
        "product", "master", "The groups into which products are sorted."
    ),
    "customers": TableEntry(
        "customer",
        "master",
        "Companies that buy from us, with each one's contact person.",
    ),
    "employees": TableEntry(
        "employee", "master", "Our staff, with private addresses and reporting lines."
    ),
    "order_details": TableEntry(
        "sales",
        "transaction",
        "An order's lines, the basis of all sales (売上) figures.",
    ),
    "order_headers": TableEntry(
        "sales", "transaction", "Orders with their dates and destination."
    ),
    "orders": TableEntry(
        "sales", "transaction", "Orders with their dates and destination."
    ),
    "products": TableEntry(
        "product", "master", "The goods we sell, with list price and stock."
    ),
    "suppliers": TableEntry(
        "logistics", "master", "Firms that supply goods or carry them."
    ),
    "sales_by_product": TableEntry(
        "sales", "aggregate", "Sales (売上) per product and month."
    ),
    "sales_by_customer": TableEntry(
        "sales", "aggregate", "Sales (売上) per customer and month."
    ),
    "sales_by_category": TableEntry(
        "sales", "aggregate", "Sales (売上) per category and month."
    ),
    "order_summary": TableEntry("sales", "aggregate", "Sales (売上) per order date."),
    "ingestion_log": TableEntry(
        "operations", "log", "One row per attempt to load a source table."
    ),
    "dq_results": TableEntry("operations", "log", "One row per quality rule and run."),
    "job_runs": TableEntry("operations", "log", "One row per run of a job."),
}

# PII columns and their PII types, by table. A table with any PII column is tagged pii=true.
PERSONAL_COLUMNS = {
    "customers": {
        "contact_name": "name",
        "address": "address",
        "phone": "phone",
        "fax": "phone",
    },
    "employees": {
        "birth_date": "birth_date",
        "address": "address",
        "home_phone": "phone",
        "photo": "photo",
    },
}

# Descriptions are keyed by column name and shared across all tables.
COLUMN_DESCRIPTIONS = {
    "address": "Street and house number.",
    "avg_line_value": "Mean value of an order line.",
    "avg_order_value": "Mean value of an order line, not of a whole order.",
    "birth_date": "Date of birth; shown to administrators only.",
    "category_id": "Identifies a product category.",
    "category_name": "The category's display name; not unique.",
    "city": "Town of the address.",
    "company_name": "The firm's name; branches may share one.",
    "contact_name": "The person we deal with at the firm.",
    "contact_title": "The contact person's position.",
    "country": "Country of the address.",
    "customer_id": "Five-letter code of a customer, also typed at the store's login.",
    "description": "What the category covers.",
    "discontinued": "0 while the product is on sale.",
    "discount": "Share taken off the price, from 0 to 1.",
    "duration_sec": "Seconds that the load took.",
    "employee_id": "Identifies an employee.",
    "end_time": "When the run ended.",
    "executed_by": "The account that ran the job.",
    "extension": "Internal telephone extension.",
    "extracted_at": "When the source was read; the latest read of a key wins.",
    "fail_count": "Rows that broke the rule.",
    "fax": "Fax number.",
    "first_name": "Given name.",
    "freight": "Shipping charge; not part of sales.",
    "hire_date": "First day of employment.",
    "home_phone": "Private telephone number; shown to administrators only.",
    "homepage": "The firm's web address.",
    "is_shipper": "True for carriers, false for suppliers of goods.",
    "job_name": "The job that ran.",
    "last_name": "Family name.",
    "line_count": "Number of order lines.",
    "line_total": "Price × quantity × (1 − discount), rounded to cents.",
    "lineage": "The table-to-table flows that the run wrote.",
    "load_date": "The day whose full copy of the source this is about.",
    "loads": "The source tables that the run tried to load.",
    "notebook_path": "The code that ran the job.",
    "notes": "Free-form remarks.",
    "order_count": "Number of order lines, not of orders.",
    "order_date": "The day on which the order was placed.",
    "order_id": "Identifies an order; newer orders have higher ids.",
    "order_month": "Month of the order date, from 1 to 12.",
    "order_year": "Year of the order date.",
    "phone": "Telephone number.",
    "photo": "Portrait image.",
    "photo_path": "Where the portrait is published.",
    "picture": "Image shown for the category.",
    "postal_code": "Postal code as text, with leading zeros.",
    "product_id": "Identifies a product.",
    "product_name": "The product's display name; not unique.",
    "quantity": "Packs ordered.",
    "quantity_per_unit": 'Pack size, such as "12 jars".',
    "region": "State or province of the address.",
    "reorder_level": "The stock at or below which to buy more.",
    "reports_to": "The employee id of the person's manager.",
    "required_date": "The day by which the customer needs the goods.",
    "result": "PASS or FAIL.",
    "row_count": "Rows stored by the load.",
    "rule_name": "The quality rule that was checked.",
    "run_id": "Identifies a run in all logs.",
    "ship_address": "Street and house number of the destination.",
    "ship_city": "Town of the destination.",
    "ship_country": "Country of the destination.",
    "ship_name": "Who receives the goods.",
    "ship_postal_code": "Postal code of the destination.",
    "ship_region": "State or province of the destination.",
    "ship_via": "The supplier id of the carrier.",
    "shipped_date": "The day on which the goods left; null until then.",
    "start_time": "When the run began.",
    "status": "SUCCESS or FAILURE.",
    "supplier_id": "Identifies a supplier or carrier.",
    "table_name": "The table concerned.",
    "threshold": "The most offending rows with which the rule still passes.",
    "title": "Job title.",
    "title_of_courtesy": "Form of address.",
    "total_quantity": "Packs sold.",
    "total_sales": "Sum of line totals that were each rounded to cents.",
    "unit_price": "Price of one pack: the list price of a product, or the price charged on a line.",
    "units_in_stock": "Packs on hand; orders can take it below zero.",
    "units_on_order": "Packs that we have ordered and not yet received.",
    "_ingest_ts": "When the row was written to the bronze layer.",
    "_load_date": "The day under which the bronze layer keeps the row.",
    "_run_id": "The run that loaded the row.",
    "_source_system": "The system that the row came from.",
}


def table_comment(table: str) -> str:
    """Return the description of a table named ``layer.table``."""
    layer, name = table.split(".")
    return f"{TABLES[name].comment} {LAYER_DESCRIPTIONS[layer]}"


def get_table_tags(table: str) -> dict[str, str]:
    """Return the governance tags of a table named ``layer.table``."""
    layer, name = table.split(".")
    return {
        "domain": TABLES[name].domain,
        "layer": layer,
        "pii": str(name in PERSONAL_COLUMNS).lower(),
        "update_frequency": "append" if layer == "ops" else "daily",
        "data_type": TABLES[name].data_type,
    }


def column_tags(table: str) -> dict[str, dict[str, str]]:
    """Return the tags for each PII column of a table named ``layer.table``."""
    pii_columns = PERSONAL_COLUMNS.get(table.split(".")[1], {})
    return {
        column: {"pii": "true", "pii_type": pii_type}
        for column, pii_type in pii_columns.items()
    }
