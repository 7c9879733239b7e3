"""Deduplication to the latest version of each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def latest_per_key(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the row with the highest ``version`` per key. Rows with the same key and version must be identical.

    Fixed-width types allow a hash aggregate, which needs no sort. Strings would force a sort aggregate, in which
    case a ranking window is about twice as fast. Either way Spark drops superseded rows in every task before the
    shuffle, so a key with many versions or duplicates shuffles only one row per task.
    """
    value_fields = [field for field in rows.schema if field.name not in keys]
    if all(isinstance(field.dataType, _FIXED_WIDTH_TYPES) for field in value_fields):
        latest_values = [
            F.expr(f"max_by(`{field.name}`, `{version}`) AS `{field.name}`")
            for field in value_fields
        ]
        return rows.groupBy(*keys).agg(*latest_values)
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(version)))
    return rows.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
