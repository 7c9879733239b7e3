"""Helpers for matching partition counts to the session's parallelism."""

import math

from pyspark.sql import DataFrame

# Deduplicating, joining and aggregating this many narrow rows in one task uses about 0.5 GB of memory.
ROWS_PER_TASK = 500_000


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_size(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by a high-cardinality key so that tasks average at most ``ROWS_PER_TASK`` rows.

    Adaptive query execution (AQE) never adds partitions for an aggregation, and coalesces them by compressed size,
    which is far smaller than their hash tables. Depending on the session config, it may leave a single partition.
    The rows are therefore counted eagerly, and Spark chooses the partition count only if they fit in one task.
    Otherwise the count is at least ``spark.sql.shuffle.partitions``, so that a later join on the key shuffles the
    other side instead of reshuffling these rows.
    """
    num_partitions = math.ceil(rows.count() / ROWS_PER_TASK)
    if num_partitions <= 1:
        return rows.repartition(key)
    return rows.repartition(max(num_partitions, get_shuffle_partitions(rows)), key)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan whose file splits would use less than half the cores. Call before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() < num_cores else df
    )
