"""Stock movements. Corrections that would leave stock negative are rejected, but orders may take it below zero."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import lookup_join
from larder.operators.ledger import replay_movements
from larder.sources.scratch import materialize


def corrections_to_movements(corrections: DataFrame) -> DataFrame:
    """Convert corrections to stock movements that are subject to the negative stock check."""
    return corrections.selectExpr(
        "seq", "product_id", "bigint(quantity) AS amount", "true AS guarded"
    )


def order_items_to_movements(items: DataFrame) -> DataFrame:
    """Convert order items to outbound stock movements that skip the negative stock check."""
    return items.selectExpr(
        "seq", "product_id", "-bigint(quantity) AS amount", "false AS guarded"
    )


def apply_stock_movements(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Apply movements to the products' ``units_in_stock`` in ``seq`` order, adding ``outcome`` and ``stock_after``.

    Outcomes are invalid, unknown_product, null_stock, negative_stock or applied. Only applied sets ``stock_after``.
    """
    opening_stock = products.selectExpr(
        "product_id", "bigint(units_in_stock) AS opening", "true AS is_known"
    )
    reason = """CASE WHEN product_id IS NULL OR amount IS NULL THEN 'invalid'
                     WHEN is_known IS NULL THEN 'unknown_product'
                     WHEN opening IS NULL THEN 'null_stock' END"""
    joined = lookup_join(movements, opening_stock, "product_id", "left")
    validated = materialize(
        joined.selectExpr(*movements.columns, "opening", f"{reason} AS outcome"),
        "stock-moves",
    )
    replayed = replay_movements(
        validated.filter("outcome IS NULL"), "product_id"
    ).selectExpr(
        *movements.columns,
        "IF(applied, 'applied', 'negative_stock') AS outcome",
        "IF(applied, balance_after, NULL) AS stock_after",
    )
    return replayed.unionByName(
        validated.filter("outcome IS NOT NULL").drop("opening"),
        allowMissingColumns=True,
    )


def summarize_stock_changes(outcomes: DataFrame) -> DataFrame:
    """Aggregate the output of ``apply_stock_movements`` by product. Both counts include only corrections."""
    return outcomes.groupBy("product_id").agg(
        F.expr("sum(IF(outcome = 'applied', amount, 0)) AS net_change"),
        F.expr("sum(IF(guarded, 0, -amount)) AS units_ordered"),
        F.expr("count_if(guarded AND outcome = 'applied') AS applied_count"),
        F.expr("count_if(guarded AND outcome != 'applied') AS rejected_count"),
        F.expr("max(seq) AS last_seq"),
    )


def cast_stock_to_bigint(products: DataFrame) -> DataFrame:
    """Cast ``units_in_stock`` to bigint, the type the change jobs write, because movements can overflow an int."""
    return products.withColumn("units_in_stock", F.expr("bigint(units_in_stock)"))


def with_updated_stock(products: DataFrame, movements: DataFrame) -> DataFrame:
    """Add the net amount of all given movements to each product's stock. Null stock stays null."""
    changes = movements.groupBy("product_id").agg(F.sum("amount").alias("net_change"))
    new_stock = F.expr("units_in_stock + coalesce(net_change, 0)")
    return (
        products.join(changes, "product_id", "left")
        .withColumn("units_in_stock", new_stock)
        .drop("net_change")
    )


def build_stock_reconciliation(products: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Reconcile opening stock to closing stock for every product."""
    return products.join(
        summarize_stock_changes(outcomes), "product_id", "left"
    ).selectExpr(
        "product_id",
        "bigint(units_in_stock) AS opening_stock",
        *[
            f"coalesce({name}, 0) AS {name}"
            for name in ("units_ordered", "applied_count", "rejected_count")
        ],
        "units_in_stock + coalesce(net_change, 0) AS closing_stock",
    )
