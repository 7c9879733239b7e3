"""Back-office dashboard metrics, pick lists, and customer and employee lookups."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.text import strip_whitespace
from larder.operators.joins import lookup_join
from larder.operators.numbering import number_rows
from larder.plans.shop.products import IS_ACTIVE, NEEDS_REORDER

CUSTOMER_DETAIL_COLUMNS = (
    "customer_id",
    "company_name",
    "contact_name",
    "address",
    "city",
    "region",
    "postal_code",
    "country",
)
EMPLOYEE_DETAIL_COLUMNS = (
    "employee_id",
    "last_name",
    "first_name",
    "title",
    "title_of_courtesy",
    "birth_date",
    "hire_date",
    "address",
    "city",
    "region",
    "postal_code",
    "country",
    "home_phone",
    "extension",
    "notes",
)
# Masks shown to non-admin viewers in place of these columns, even when the value is null.
EMPLOYEE_MASKS = {"birth_date": "****-**-**", "home_phone": "****"}


def compute_dashboard_metrics(products: DataFrame, orders: DataFrame) -> DataFrame:
    """Return a single row with the counts of active products, orders and stock alerts."""
    product_counts = products.selectExpr(
        f"count_if({IS_ACTIVE}) AS product_count",
        f"count_if({NEEDS_REORDER}) AS alert_count",
    )
    all_counts = product_counts.unionByName(
        orders.selectExpr("count(*) AS order_count"), allowMissingColumns=True
    )
    return all_counts.selectExpr(
        *[
            f"max({name}) AS {name}"
            for name in ("product_count", "order_count", "alert_count")
        ]
    )


def pick_lists(
    categories: DataFrame, suppliers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Build numbered dropdown entries: categories and suppliers ordered by name, shippers and employees by id.

    Only the employee list grows with the business, so it is the only one numbered in parallel.
    """
    small_lists = categories.selectExpr(
        "'categories' AS list_name",
        "category_id AS entry_id",
        "category_name AS entry_name",
    ).union(
        suppliers.selectExpr(
            "IF(is_shipper, 'shippers', 'suppliers')", "supplier_id", "company_name"
        )
    )
    list_window = Window.partitionBy("list_name").orderBy(
        F.expr("IF(list_name = 'shippers', '', entry_name)"), "entry_id"
    )
    employee_list = employees.selectExpr(
        "'employees' AS list_name",
        "employee_id AS entry_id",
        "concat(last_name, ' ', first_name) AS entry_name",
    )
    numbered_lists = small_lists.withColumn(
        "list_position", F.row_number().over(list_window)
    )
    return numbered_lists.unionByName(
        number_rows(employee_list, "entry_id", "list_position")
    )


def look_up_customers(logins: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the name and address of customers matching a login id, after trimming and uppercasing that id."""
    login_ids = logins.select(
        F.upper(strip_whitespace("customer_id")).alias("customer_id")
    ).distinct()
    return customers.select(*CUSTOMER_DETAIL_COLUMNS).join(
        login_ids, "customer_id", "left_semi"
    )


def mask_employee_views(view_events: DataFrame, employees: DataFrame) -> DataFrame:
    """Join view events to known employees, masking sensitive columns for non-admins. A null role defaults to staff."""
    viewers = view_events.selectExpr(
        "seq", "coalesce(user_role, 'staff') AS viewer_role", "employee_id"
    )
    return lookup_join(
        viewers, employees.select(*EMPLOYEE_DETAIL_COLUMNS), "employee_id"
    ).withColumns(
        {
            name: F.expr(f"IF(viewer_role = 'admin', string({name}), '{mask}')")
            for name, mask in EMPLOYEE_MASKS.items()
        }
    )
