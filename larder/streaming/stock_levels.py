"""Incremental stock level updates from a stream of corrections."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.operators.joins import lookup_join
from larder.operators.latest import latest_per_key
from larder.plans.changes import stock
from larder.sources.warehouse import Warehouse
from larder.streaming import batches
from larder.streaming.compacted_log import CompactedLog, bucket_for_key

# Part of the storage layout: must not change once a stream has run.
SEQS_PER_PERIOD = 1 << 24

_CORRECTION_COLUMNS = ["seq", "product_id", "quantity"]
_JOURNAL_SCHEMA = (
    "seq bigint, product_id bigint, quantity int, applied boolean, version bigint"
)
_LEVELS_SCHEMA = """
    product_id bigint, units_in_stock bigint, applied_count bigint, rejected_count bigint, last_seq bigint,
    version bigint"""


class StockLevels:
    """Applies each correction exactly once in ``seq`` order, even with duplicate or out-of-order delivery.

    The first batch writes every product's level, and later batches upsert those that change. A journal records each
    correction with its outcome. It is read only for a correction at or before its product's ``last_seq``, and only
    from that ``seq`` onward: duplicates are dropped, and a late correction rolls back and replays the later ones.
    """

    def __init__(self, warehouse: Warehouse, events: DataFrame, products: DataFrame):
        self.warehouse = warehouse
        self._corrections = events.filter(
            "event_type = 'adjust_stock' AND product_id IS NOT NULL"
        ).select(_CORRECTION_COLUMNS)
        initial_state = (
            "0L AS applied_count",
            "0L AS rejected_count",
            "bigint(NULL) AS last_seq",
        )
        self._opening = products.selectExpr(
            "product_id", "bigint(units_in_stock) AS units_in_stock", *initial_state
        )

        def create_log(
            name: str, schema: str, key: str, period_expr: str
        ) -> CompactedLog:
            keep_latest = partial(latest_per_key, keys=[key], version="version")
            return CompactedLog(
                warehouse,
                name,
                schema,
                keep_latest,
                bucket_for_key("product_id"),
                F.expr(period_expr),
            )

        self._journal = create_log(
            "streams.stock_journal",
            _JOURNAL_SCHEMA,
            "seq",
            f"seq DIV {SEQS_PER_PERIOD}",
        )
        self._levels = create_log(
            "streams.stock_levels", _LEVELS_SCHEMA, "product_id", "0"
        )
        # Every batch reuses the same partition of this table to stage the journal entries it looks up.
        self._staging = batches.BatchTable(
            warehouse, "streams.stock_journal_staging", _JOURNAL_SCHEMA
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query; see ``batches.start``."""
        writer = self._corrections.writeStream.foreachBatch(self._absorb)
        return batches.start(writer, self.warehouse, "stock_levels", interval)

    def levels(self) -> DataFrame:
        """Return the stock level of every known product with at least one correction."""
        return self._levels.read().filter("last_seq IS NOT NULL").drop("version")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        start_levels, corrections = (
            self._resume(batch_df, batch_id)
            if batch_id
            else (self._opening, batch_df.distinct())
        )
        version_expr = f"{batch_id}L AS version"
        outcomes = stock.apply_stock_movements(
            stock.corrections_to_movements(corrections), start_levels
        ).selectExpr(
            "seq",
            "product_id",
            "int(amount) AS quantity",
            "outcome = 'applied' AS applied",
            version_expr,
        )
        entries = self._journal.append(outcomes, batch_id)
        self._levels.append(
            _apply_journal_entries(start_levels, entries, "+").selectExpr(
                "*", version_expr
            ),
            batch_id,
        )

    def _resume(
        self, batch_df: DataFrame, batch_id: int
    ) -> tuple[DataFrame, DataFrame]:
        """Return the starting level of each product in the batch and the corrections to process, including replays."""
        first_seqs = _min_seq_by_product(batch_df).withColumn(
            "bucket", bucket_for_key("product_id")
        )
        buckets = first_seqs.selectExpr(
            "bucket", "0 AS first_period", "0 AS last_period"
        )
        levels = self._levels.look_up(
            buckets, batch_id, lambda df: df.join(first_seqs, "product_id", "left_semi")
        )

        out_of_order = levels.join(first_seqs, "product_id").filter(
            "first_seq <= last_seq"
        )
        periods = [
            f"{bound}_seq DIV {SEQS_PER_PERIOD} AS {bound}_period"
            for bound in ("first", "last")
        ]
        processed = self._journal.look_up(
            out_of_order.selectExpr("bucket", *periods),
            batch_id,
            partial(_filter_from_first_seq, first_seqs),
        )
        processed = self._staging.write(processed, 0)

        new_corrections = batch_df.distinct().join(processed, "seq", "left_anti")
        to_replay = _filter_from_first_seq(
            _min_seq_by_product(new_corrections), processed
        )
        return _apply_journal_entries(
            levels, to_replay, "-"
        ), new_corrections.unionByName(to_replay.select(_CORRECTION_COLUMNS))


def _min_seq_by_product(corrections: DataFrame) -> DataFrame:
    return corrections.groupBy("product_id").agg(F.min("seq").alias("first_seq"))


def _filter_from_first_seq(firsts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the journal entries at or after their product's ``first_seq``."""
    return (
        lookup_join(entries, firsts, "product_id")
        .filter("seq >= first_seq")
        .select(entries.columns)
    )


def _apply_journal_entries(
    levels: DataFrame, entries: DataFrame, sign: str
) -> DataFrame:
    """Apply journal entries to the stock levels if ``sign`` is ``+``, or roll them back if it is ``-``."""
    deltas = entries.groupBy("product_id").agg(
        F.expr("sum(IF(applied, quantity, 0)) AS net"),
        F.expr("count_if(applied) AS applied"),
        F.expr("count_if(NOT applied) AS rejected"),
        F.expr("max(seq) AS seq"),
    )
    return levels.join(deltas, "product_id", "left").selectExpr(
        "product_id",
        f"units_in_stock {sign} coalesce(net, 0) AS units_in_stock",
        f"applied_count {sign} coalesce(applied, 0) AS applied_count",
        f"rejected_count {sign} coalesce(rejected, 0) AS rejected_count",
        "greatest(last_seq, seq) AS last_seq",
    )
