"""An as-of join with a bounded lookback."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.times import to_microseconds, period_number

LOOKBACKS_PER_PERIOD = 8


def asof_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    time: str,
    within: timedelta,
    tie_breaker: str,
) -> DataFrame:
    """Join each ``left`` row to the latest ``right`` row with the same key at or before its timestamp.

    The added columns are null unless the match is strictly less than ``within`` older. Timestamp ties go to the
    highest ``tie_breaker``. Rows with a null join key never match and are not shuffled.

    Both sides are unioned and sorted per key and short time period, which spreads a hot key across its periods and
    avoids generating candidate pairs. A ``right`` row near the end of its period is replicated into the next one.
    """
    period = within * LOOKBACKS_PER_PERIOD
    value_cols = [name for name in right.columns if name not in (on, time)]
    candidates = (
        right.filter(F.isnotnull(on))
        .withColumn(
            "_expiry", F.timestamp_micros(F.unix_micros(time) + to_microseconds(within))
        )
        .select(
            on,
            time,
            F.struct("_expiry", *value_cols).alias("_match"),
            F.explode(
                F.sequence(
                    period_number(time, period), period_number("_expiry", period)
                )
            ).alias("_period"),
        )
    )
    window = (
        Window.partitionBy(on, "_period")
        .orderBy(time, F.asc_nulls_last(f"_match.{tie_breaker}"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        left.filter(F.isnotnull(on))
        .withColumn("_period", period_number(time, period))
        .unionByName(candidates, allowMissingColumns=True)
        .withColumn("_latest", F.last("_match", ignorenulls=True).over(window))
        .filter("_match IS NULL")
        .withColumns(
            {
                name: F.expr(f"IF(`{time}` < _latest._expiry, _latest.`{name}`, NULL)")
                for name in value_cols
            }
        )
        .drop("_period", "_match", "_latest")
        .unionByName(left.filter(F.isnull(on)), allowMissingColumns=True)
    )
