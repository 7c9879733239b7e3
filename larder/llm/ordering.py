"""Seeded random ordering and distributed running totals that avoid processing an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.partitioning import get_shuffle_partitions
from larder.sources.scratch import materialize

RANGES_PER_SHUFFLE_PARTITION = 8


def draw(seed: int, *keys: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) determined only by the seed and keys."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed).cast("long"), *keys), 11
    ) / float(1 << 53)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


class RangedOrder:
    """Orders each group's rows by ``position``, which must be roughly uniform between 0 and 1, then ``tiebreakers``.

    The interval is split into ranges, and a ``cell`` is a (group, range) pair. Only rows in the same cell need to
    share a task. ``offsets`` has a fixed number of rows per group: each ``cell`` with its ``weight``, the cumulative
    weight of the group's preceding cells (``before``) and the group's ``total``. The number of ranges affects load
    balancing but not the results. Null is a valid group key.
    """

    def __init__(
        self,
        rows: DataFrame,
        weight: Column,
        group: Column,
        position: Column,
        tiebreakers: Sequence[Column | str],
    ):
        self._rows = rows
        self._weight = weight
        self._order = (position, *tiebreakers)
        n_ranges = RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(rows)
        self.cell = F.struct(
            group.alias("group"), F.floor(position * n_ranges).alias("range")
        )
        cell_sums = materialize(
            rows.groupBy(self.cell.alias("cell")).agg(F.sum(weight).alias("weight")),
            "range-sums",
        )
        group_window = Window.partitionBy("cell.group")
        preceding_weight = F.sum("weight").over(
            group_window.orderBy("cell.range")
        ) - F.col("weight")
        self.offsets = cell_sums.withColumns(
            {"before": preceding_weight, "total": F.sum("weight").over(group_window)}
        )
        self.totals = cell_sums.groupBy("cell.group").agg(
            F.sum("weight").alias("total")
        )

    def before_in_cell(self, cell_col: str) -> Column:
        """Return the cumulative weight of the preceding rows in the same cell, identified by ``cell_col``."""
        running_window = (
            Window.partitionBy(cell_col)
            .orderBy(*self._order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(self._weight).over(running_window) - self._weight

    def with_running_total(self, name: str) -> DataFrame:
        """Add the struct column ``name``: the weight of the group's preceding rows (``before``) and its ``total``."""
        cell_col = unique_column_name(self._rows, f"{name}_cell")
        cell_offsets = self.offsets.select(
            F.col("cell").alias(cell_col), F.struct("before", "total").alias(name)
        )
        running_total = F.col(name).withField(
            "before", F.col(name)["before"] + self.before_in_cell(cell_col)
        )
        return (
            self._rows.withColumn(cell_col, self.cell)
            .join(cell_offsets, cell_col)
            .withColumn(name, running_total)
            .drop(cell_col)
        )
