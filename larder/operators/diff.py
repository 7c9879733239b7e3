"""Row-level diff between two versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_rows(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key in either version, with its ``change_type`` and the full ``old`` and ``new`` rows.

    The change types are inserted, deleted, updated and unchanged. Key and value comparisons are null-safe.
    """
    key = F.struct(*keys).alias("key")
    row = F.expr(f"struct({', '.join(f'`{name}`' for name in new.columns)})")
    joined = old.select(key, row.alias("old")).join(
        new.select(key, row.alias("new")), "key", "full"
    )
    change_type = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                          WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    return joined.selectExpr("key.*", f"{change_type} AS change_type", "old", "new")
