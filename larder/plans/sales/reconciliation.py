"""Revenue reconciliation between marts and reports, and order line validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.money import net_amount, total
from larder.operators.joins import flag_existing_keys

# The failure condition for each validation rule, in reporting order.
LINE_RULES = {
    "negative_price": "unit_price < 0",
    "unknown_order": "NOT has_order",
    "unknown_product": "NOT has_product",
}


def reconcile_revenue(
    lines: DataFrame,
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Aggregate all order lines by whether they have a matching order, customer, product and category.

    Each mart drops the lines that its joins do not match, so its total is the sum of a subset of these rows.
    ``rounding_gap`` is the sum of the rounded line totals minus the total rounded once.
    """
    order_flags = flag_existing_keys(
        orders, customers, "customer_id", "has_customer"
    ).select("order_id", "has_customer")
    product_flags = flag_existing_keys(
        products, categories, "category_id", "has_category"
    ).select("product_id", "has_category")
    amount_aggs = (
        F.sum("line_total").alias("line_total"),
        F.sum(net_amount()).alias("net_amount"),
    )
    return (
        lines.join(order_flags, "order_id", "left")
        .groupBy("product_id", "has_customer")
        .agg(F.count("*").alias("line_count"), *amount_aggs)
        .join(product_flags, "product_id", "left")
        .groupBy(
            F.expr("has_customer IS NOT NULL AS has_order"),
            F.expr("has_customer IS TRUE AS has_customer"),
            F.expr("has_category IS NOT NULL AS has_product"),
            F.expr("has_category IS TRUE AS has_category"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            total("line_total").alias("mart_sales"),
            total("net_amount").alias("report_sales"),
        )
        .withColumn(
            "rounding_gap", F.expr("CAST(mart_sales - report_sales AS decimal(30,2))")
        )
    )


def validate_order_lines(
    lines: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Add a ``verdict`` (accepted or quarantined) and comma-separated failure ``reasons`` to each order line."""
    flagged_lines = flag_existing_keys(
        flag_existing_keys(lines, orders, "order_id", "has_order"),
        products,
        "product_id",
        "has_product",
    )
    reasons = F.concat_ws(
        ",",
        *[
            F.when(F.expr(condition), rule_name)
            for rule_name, condition in LINE_RULES.items()
        ]
    )
    validated_lines = flagged_lines.select(*lines.columns, reasons.alias("reasons"))
    return validated_lines.withColumn(
        "verdict", F.expr("IF(reasons = '', 'accepted', 'quarantined')")
    )
