"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant ``df.join(lookup, on, how)`` for an inner, left, semi or anti join.

    Spark broadcasts ``lookup`` if it is small enough. Otherwise adaptive query execution (AQE) splits skewed
    partitions, but only if no other operator reuses the join's shuffles, and a plain equi-join shares them with any
    upstream or downstream aggregation on the same key. A null-safe comparison partitions on derived keys, which
    prevents that reuse. Null keys still never match, because they are filtered out of ``lookup``.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_lookup_{key}" for key in keys}
    non_null_lookup = lookup.filter(
        " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    ).withColumnsRenamed(aliases)
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(non_null_lookup, join_condition, how).drop(*aliases.values())


def flag_existing_keys(
    df: DataFrame, lookup: DataFrame, on: str, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's key exists in ``lookup``, whose keys must be unique."""
    flagged_keys = lookup.selectExpr(f"`{on}`", f"true AS `{flag_col}`")
    return lookup_join(df, flagged_keys, on, "left").withColumn(
        flag_col, F.isnotnull(flag_col)
    )


def filter_by_keys(
    df: DataFrame, on: str, key_values: Collection | DataFrame | None
) -> DataFrame:
    """Filter to the keys in a collection (pushed down to the scan) or a DataFrame. None keeps all rows."""
    if isinstance(key_values, DataFrame):
        return lookup_join(df, key_values.select(on).distinct(), on, "left_semi")
    return df if key_values is None else df.filter(F.col(on).isin(list(key_values)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def flag_found_values(expected: DataFrame, df: DataFrame) -> DataFrame:
    """Add a ``found`` flag to the small ``expected`` table, true where a row of ``df`` matches all of its columns.

    ``df`` is filtered to the expected values before any shuffle.
    """
    columns = expected.columns
    matched = (
        df.join(expected, columns, "left_semi")
        .select(columns)
        .distinct()
        .withColumn("found", F.lit(True))
    )
    return expected.join(matched, columns, "left").fillna({"found": False})
