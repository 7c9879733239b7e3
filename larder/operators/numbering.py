"""Consecutive row numbers without sorting a whole table or group in one task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.partitioning import get_shuffle_partitions

RANGES_PER_SHUFFLE_PARTITION = 2


def number_rows(
    df: DataFrame, order_by: str, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number, ordered by a numeric column and optionally grouped by ``within``.

    Rows are bucketed by quantile into ranges of roughly equal size, numbered within each group and range, then
    offset by the group's row count in preceding ranges. The quantiles only affect load balancing; the row numbers
    are exact. ``df`` is scanned three times and must have no nulls in ``order_by`` or ``within``.
    """
    bucketed = _with_range_bucket(df, order_by)
    partition_keys = [*within, "_range"]
    preceding_ranges = (
        Window.partitionBy(*within)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, F.sum("count").over(preceding_ranges).alias("_offset"))
        .filter("_offset > 0")
    )
    return (
        bucketed.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*partition_keys).orderBy(order_by)),
        )
        .join(offsets, partition_keys, "left")
        .selectExpr(
            *[f"`{name}`" for name in df.columns],
            f"`{output_col}` + coalesce(_offset, 0) AS `{output_col}`",
        )
    )


def _with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    num_buckets = RANGES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(df)
    quantiles = df.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.5 / num_buckets
    )
    splits = [-math.inf, *sorted(set(quantiles) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="_range").transform(df)
