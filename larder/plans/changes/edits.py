"""Product inserts, and product and employee updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import flag_existing_keys
from larder.operators.latest import latest_per_key
from larder.plans.changes.ids import assign_ids

REQUIRED_PRODUCT_FIELDS = ("product_name", "category_id", "supplier_id", "unit_price")


def validate_product_forms(
    requests: DataFrame, categories: DataFrame, suppliers: DataFrame
) -> DataFrame:
    """Apply the product table's types and defaults to forms, and add a ``defect`` column that is null if valid."""
    flagged = flag_existing_keys(requests, categories, "category_id", "known_category")
    flagged = flag_existing_keys(flagged, suppliers, "supplier_id", "known_supplier")
    has_missing_field = " OR ".join(
        f"{field} IS NULL" for field in REQUIRED_PRODUCT_FIELDS
    )
    reason = f"""CASE WHEN {has_missing_field} THEN 'invalid'
                      WHEN NOT (known_category AND known_supplier) THEN 'unknown_key' END"""
    return flagged.withColumns(
        {
            "unit_price": F.expr("float(unit_price)"),
            "discontinued": F.expr("coalesce(discontinued, 0)"),
            "defect": F.expr(reason),
        }
    ).drop("event_type", "known_category", "known_supplier")


def build_new_products(forms: DataFrame, products: DataFrame) -> DataFrame:
    """Build a product row, with ``seq``, for each valid form. Stock quantities and reorder level start at zero."""
    with_ids = assign_ids(forms.filter("defect IS NULL"), products, "product_id")
    stock_defaults = {
        name: F.lit(0) for name in ("units_in_stock", "units_on_order", "reorder_level")
    }
    return with_ids.withColumns(stock_defaults).select("seq", *products.columns)


def build_insert_results(forms: DataFrame, inserted: DataFrame) -> DataFrame:
    """Return one row per form with its outcome and, if it was inserted, the new product."""
    rejected = forms.filter("defect IS NOT NULL").selectExpr("seq", "defect AS outcome")
    accepted = inserted.selectExpr(
        "seq", "'inserted' AS outcome", *inserted.drop("seq").columns
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)


def update_products(products: DataFrame, forms: DataFrame) -> DataFrame:
    """Update each product from its latest valid form."""
    return apply_latest_edit(
        products, forms.filter("defect IS NULL").drop("defect"), "product_id"
    )


def update_employees(employees: DataFrame, requests: DataFrame) -> DataFrame:
    """Update each employee from the latest request with a non-null first and last name."""
    edits = requests.select("seq", "employee_id", "employee.*")
    return apply_latest_edit(
        employees,
        edits.filter("first_name IS NOT NULL AND last_name IS NOT NULL"),
        "employee_id",
    )


def apply_latest_edit(target: DataFrame, edits: DataFrame, key: str) -> DataFrame:
    """Update each row's edited columns from its edit with the highest ``seq``, recorded as ``applied_seq``.

    Nulls in an edit also overwrite existing values. Edits with unmatched keys and duplicate edits have no effect.
    """
    edit_columns = [name for name in edits.columns if name not in (key, "seq")]
    latest = latest_per_key(edits, [key], "seq").withColumnsRenamed(
        {name: f"edit_{name}" for name in edit_columns}
    )
    columns = [
        (
            f"IF(seq IS NULL, {name}, edit_{name}) AS {name}"
            if name in edit_columns
            else name
        )
        for name in target.columns
    ]
    return target.join(latest, key, "left").selectExpr(*columns, "seq AS applied_seq")
