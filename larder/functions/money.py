"""Exact decimal arithmetic for prices, discounts and totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
DISCOUNT_TYPE = "decimal(4,2)"
MART_TOTAL_TYPE = "decimal(20,2)"
REPORT_TOTAL_TYPE = "decimal(30,2)"
EXACT_TOTAL_TYPE = "decimal(30,4)"
MEAN_PRICE_TYPE = "decimal(14,6)"


def round_to_decimal(value: Column | str, decimal_type: str) -> Column:
    """Round half up to a decimal type. Non-finite or overflowing values become null."""
    return (F.col(value) if isinstance(value, str) else value).try_cast(decimal_type)


def round_float_to_decimal(column: str, decimal_type: str) -> Column:
    """Round a single-precision column to a decimal type of scale 2, much faster than ``round_to_decimal``.

    Spark's cast formats each number as a string and parses it. A float times 100 is exact as a double, so rounding
    to whole hundredths gives the same result.
    """
    hundredths = (
        f"try_cast(double(`{column}`) * 100 + signum(`{column}`) * 0.5D AS bigint)"
    )
    return F.expr(
        f"try_cast(try_cast({hundredths} AS decimal(15,0)) * 0.01 AS {decimal_type})"
    )


def net_amount() -> Column:
    """Compute an order line's unrounded net amount from ``quantity`` and decimal ``unit_price`` and ``discount``."""
    return F.expr("unit_price * quantity * (1 - discount)")


def total(amount_col: str, decimal_type: str = REPORT_TOTAL_TYPE) -> Column:
    """Sum a decimal column exactly, then round the result half up."""
    return F.expr(f"CAST(sum(`{amount_col}`) AS {decimal_type})")


def mean_price(amount: Column, count: Column) -> Column:
    """Divide a total amount by a count, rounding half up to six decimal places. Return null if the count is zero.

    Casting both operands gives the division a scale of 20, which avoids double rounding.
    """
    return F.try_divide(amount.cast(MART_TOTAL_TYPE), count.cast("decimal(20,0)")).cast(
        MEAN_PRICE_TYPE
    )


def is_finite(expr: str) -> str:
    """Return a SQL predicate that is true for finite numbers and false for null, NaN and infinities."""
    return f"coalesce(abs({expr}) < double('Infinity'), false)"
