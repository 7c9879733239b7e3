"""Sequential id assignment for accepted requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.numbering import number_rows


def assign_ids(
    accepted: DataFrame, existing: DataFrame, id_column: str, start_after: int = 0
) -> DataFrame:
    """Assign consecutive ids in ``seq`` order, after the maximum existing id or, if there is none, ``start_after``."""
    max_id = existing.selectExpr(f"coalesce(max({id_column}), {start_after})").scalar()
    return number_rows(accepted, "seq", id_column).withColumn(
        id_column, F.col(id_column) + max_id
    )
