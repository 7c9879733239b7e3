"""Final cart state for each client, derived from cart events.

Events need not be replayed sequentially. Only three matter per product: the last remove or clear, the first add
after that, which determines the price, and the last quantity update. Each is a min or max aggregate, so even the
events of a hot key, such as a busy kiosk, are reduced in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.money import REPORT_TOTAL_TYPE, is_finite, round_to_decimal
from larder.operators.joins import lookup_join

# Required-field predicate for each cart event type. Events that fail it are ignored.
CART_ACTIONS = {
    "cart_add": f"product_id IS NOT NULL AND quantity IS NOT NULL AND {is_finite('unit_price')}",
    "cart_set": "product_id IS NOT NULL AND quantity IS NOT NULL",
    "cart_remove": "product_id IS NOT NULL",
    "cart_clear": "true",
}
_CART_ITEM_KEYS = ["client_id", "product_id"]


def compute_cart_totals(events: DataFrame) -> DataFrame:
    """Compute the final ``item_count`` and ``total`` per client with cart activity. Duplicate events count once."""
    valid_events = _filter_valid_events(events)
    item_value = F.try_multiply("unit_price", "quantity").alias("value")
    items = get_cart_items(events).select("client_id", "quantity", item_value)
    return (
        items.unionByName(valid_events.select("client_id"), allowMissingColumns=True)
        .groupBy("client_id")
        .agg(
            F.expr("coalesce(sum(quantity), 0) AS item_count"),
            F.expr(
                f"try_cast(coalesce(try_sum(value), 0) AS {REPORT_TOTAL_TYPE}) AS total"
            ),
        )
    )


def get_cart_items(events: DataFrame) -> DataFrame:
    """Return the products left in each cart, with their ``quantity`` and the ``unit_price`` they were added at."""
    valid_events = _filter_valid_events(events)
    latest_clears = (
        valid_events.filter("event_type = 'cart_clear'")
        .groupBy("client_id")
        .agg(F.expr("max(seq) AS cleared_at"))
    )
    latest_edits = (
        valid_events.filter("event_type IN ('cart_set', 'cart_remove')")
        .groupBy(*_CART_ITEM_KEYS)
        .agg(
            F.expr("max(seq) FILTER (WHERE event_type = 'cart_remove') AS removed_at"),
            F.expr("max(seq) FILTER (WHERE event_type = 'cart_set') AS set_at"),
            F.expr(
                "max_by(quantity, seq) FILTER (WHERE event_type = 'cart_set') AS set_to"
            ),
        )
    )
    adds = lookup_join(
        valid_events.filter("event_type = 'cart_add'").distinct(),
        latest_clears,
        "client_id",
        "left",
    )
    active_adds = lookup_join(adds, latest_edits, _CART_ITEM_KEYS, "left").filter(
        "(seq < greatest(cleared_at, removed_at)) IS NOT TRUE"
    )
    # A cart_set applies only if the product was already in the cart, in which case it overrides all earlier adds.
    quantity_expr = "IF(set_at > min(seq), set_to + sum(IF(seq > set_at, quantity, 0)), sum(quantity))"
    first_price = round_to_decimal(F.min_by("unit_price", "seq"), REPORT_TOTAL_TYPE)
    return (
        active_adds.groupBy(*_CART_ITEM_KEYS, "set_at", "set_to")
        .agg(F.expr(f"{quantity_expr} AS quantity"), first_price.alias("unit_price"))
        .drop("set_at", "set_to")
    )


def _filter_valid_events(events: DataFrame) -> DataFrame:
    has_required_fields = " OR ".join(
        f"(event_type = '{event_type}' AND {predicate})"
        for event_type, predicate in CART_ACTIONS.items()
    )
    return events.filter(f"client_id IS NOT NULL AND ({has_required_fields})")
