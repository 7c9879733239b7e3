"""Merge a full snapshot into a stored table, rewriting only the monthly partitions that changed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from larder.operators.diff import diff_rows
from larder.plans.refresh.run import MissingSource
from larder.sources.scratch import materialize
from larder.sources.warehouse import HIDDEN_PARTITION, Warehouse


@dataclass(frozen=True)
class MonthlyTable:
    """A keyed table that is partitioned by the month of ``day``, a SQL expression over its columns."""

    name: str
    keys: Sequence[str]
    day: str

    def store(self, warehouse: Warehouse, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, without diffing against the existing data."""
        self._write(warehouse, self._with_period(df), warehouse.partitions(self.name))

    def advance(
        self,
        warehouse: Warehouse,
        load_snapshot: Callable[[date], DataFrame],
        load_date: date,
        allow_empty: bool = False,
    ) -> DataFrame:
        """Merge the snapshot for ``load_date`` into the table and return the changes.

        A missing table is first initialized from the previous day's snapshot. Raises ``MissingSource`` if an
        empty snapshot would overwrite rows written by an earlier job, unless ``allow_empty`` is set.
        """
        snapshot_df = materialize(load_snapshot(load_date), "merge-source")
        if not allow_empty and warehouse.has_rows(self.name) and snapshot_df.isEmpty():
            raise MissingSource(
                f"There are no rows for {load_date}, which would empty {self.name}."
            )
        if not warehouse.exists(self.name):
            self.store(warehouse, load_snapshot(load_date - timedelta(days=1)))
        return self._merge(warehouse, snapshot_df)

    def _merge(self, warehouse: Warehouse, snapshot_df: DataFrame) -> DataFrame:
        """Sync the table to ``snapshot_df`` and return the applied inserts, updates and deletes.

        The changes are first written to ``<name>_changes`` with the old and new row values. Every partition that
        holds the old or new version of a changed row is then overwritten. The diff always runs against the stored
        data, so after a partial failure the next merge applies the remaining changes.
        """
        target_df = self._with_period(warehouse.read(self.name))
        source_df = self._with_period(snapshot_df)
        changes = diff_rows(target_df, source_df, self.keys).filter(
            "change_type != 'unchanged'"
        )
        observation = Observation()
        old_periods, new_periods = (
            F.collect_set(f"{version}.{HIDDEN_PARTITION}") for version in ("old", "new")
        )
        affected_periods = F.array_union(old_periods, new_periods).alias("periods")
        stored_changes = warehouse.replace(
            f"{self.name}_changes", changes.observe(observation, affected_periods)
        )
        if periods := list(observation.get["periods"]):
            self._write(
                warehouse,
                source_df.filter(F.col(HIDDEN_PARTITION).isin(periods)),
                periods,
            )
        return stored_changes

    def _with_period(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            HIDDEN_PARTITION,
            F.expr(f"coalesce(left(string({self.day}), 7), 'undated')"),
        )

    def _write(
        self, warehouse: Warehouse, df: DataFrame, periods: Sequence[str] = ()
    ) -> None:
        warehouse.replace_partitions(
            self.name, df.hint("rebalance", HIDDEN_PARTITION), HIDDEN_PARTITION, periods
        )


ORDERS = MonthlyTable("silver.orders", keys=["order_id"], day="order_date")
PRODUCT_MART = MonthlyTable(
    "gold.sales_by_product",
    keys=["product_id", "order_year", "order_month"],
    day="make_date(order_year, order_month, 1)",
)
