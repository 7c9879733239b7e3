"""Key uniqueness and referential integrity checks, since file-based tables do not enforce these constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import union_all
from larder.sources.literals import create_literal_df


class ForeignKey(NamedTuple):
    """A foreign key constraint. ``parent_filter`` restricts which parent rows may be referenced."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str
    parent_filter: str = "true"


def count_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row of ``total_rows``, ``unique_keys`` and their difference, ``duplicate_rows``.

    Null is treated as a regular key value.
    """
    return (
        df.groupBy(*keys)
        .count()
        .selectExpr("coalesce(sum(count), 0) AS total_rows", "count(*) AS unique_keys")
        .selectExpr("*", "total_rows - unique_keys AS duplicate_rows")
    )


def count_orphans(
    tables: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count non-null references (``checked_rows``) and those with no parent (``orphan_rows``) per foreign key.

    Each table is scanned once for all of its constraints. Children are matched to parents in a single aggregation
    rather than one join per foreign key, so partial aggregation collapses a hot parent key before the shuffle.
    """
    key_value_dfs = [
        _foreign_key_values(name, df, foreign_keys) for name, df in tables.items()
    ]
    spark = next(iter(tables.values())).sparkSession
    counts = (
        union_all(df for df in key_value_dfs if df is not None)
        .filter("value IS NOT NULL")
        .groupBy("number", "value")
        .agg(
            F.expr("count_if(is_child) AS children"),
            F.expr("bool_and(is_child) AS is_orphan"),
        )
        .groupBy("number")
        .agg(
            F.expr("sum(children) AS checked_rows"),
            F.expr("sum(IF(is_orphan, children, 0)) AS orphan_rows"),
        )
    )
    constraints = create_literal_df(
        spark,
        [
            (index, key.child_table, key.child_column, key.parent_table)
            for index, key in enumerate(foreign_keys)
        ],
        "number int, child_table string, child_column string, parent_table string",
    )
    return constraints.join(counts, "number", "left").drop("number").fillna(0)


def _foreign_key_values(
    table_name: str, df: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame | None:
    """Return a table's child and parent values for each foreign key, or None if no foreign key involves it."""
    structs = []
    for index, key in enumerate(foreign_keys):
        if key.child_table == table_name:
            structs.append(
                f"struct({index} AS number, string(`{key.child_column}`) AS value, true AS is_child)"
            )
        if key.parent_table == table_name:
            value = f"IF({key.parent_filter}, string(`{key.parent_column}`), NULL)"
            structs.append(
                f"struct({index} AS number, {value} AS value, false AS is_child)"
            )
    return df.selectExpr(f"inline(array({', '.join(structs)}))") if structs else None
