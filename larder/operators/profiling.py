"""Typed column statistics, each computed in a single pass."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField


def describe_columns(df: DataFrame) -> DataFrame:
    """Return the non-null count and summary statistics for each column.

    Numeric columns get the mean, sample standard deviation, min and max; other columns get the min and max as
    strings. ``DataFrame.describe`` would return all of these statistics as strings.
    """
    return _aggregate_to_rows(df, [_column_stats(field) for field in df.schema])


def count_nulls(df: DataFrame) -> DataFrame:
    """Return each column's ``data_type`` and ``null_count``, along with the table's ``row_count``."""

    def build_counts(name: str, data_type: str) -> Column:
        labels = F.lit(name).alias("column_name"), F.lit(data_type).alias("data_type")
        return F.struct(
            *labels,
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(f"`{name}`")).alias("null_count"),
        )

    return _aggregate_to_rows(df, [build_counts(*column) for column in df.dtypes])


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every ordered pair of columns, over the rows where both are non-null.

    The result is null if either column has zero variance, a case where Spark's ``corr`` fails in ANSI mode.
    """
    return _aggregate_to_rows(
        df, [_correlation(col_a, col_b) for col_a, col_b in product(columns, repeat=2)]
    )


def _column_stats(field: StructField) -> Column:
    column = f"`{field.name}`"
    numeric_expr, text_expr = (
        (column, "NULL")
        if isinstance(field.dataType, NumericType)
        else ("NULL", column)
    )
    return F.expr(f"""
        struct('{field.name}' AS column_name,
               count({column}) AS value_count,
               avg(double({numeric_expr})) AS mean,
               stddev_samp(double({numeric_expr})) AS stddev,
               min(double({numeric_expr})) AS min_value,
               max(double({numeric_expr})) AS max_value,
               min(string({text_expr})) AS min_text,
               max(string({text_expr})) AS max_text)""")


def _correlation(col_a: str, col_b: str) -> Column:
    """Build a pair's correlation struct. Both orderings use the same aggregates, so the matrix is exactly symmetric."""
    pair = ", ".join(f"double(`{name}`)" for name in sorted((col_a, col_b)))
    denominator = f"sqrt(regr_sxx({pair})) * sqrt(regr_syy({pair}))"
    coefficient = (
        "1D"
        if col_a == col_b
        else f"greatest(-1D, least(1D, regr_sxy({pair}) / ({denominator})))"
    )
    return F.expr(f"""
        struct('{col_a}' AS column_a,
               '{col_b}' AS column_b,
               IF({denominator} > 0, {coefficient}, NULL) AS correlation)""")


def _aggregate_to_rows(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.agg(F.array(structs).alias("figures")).select(F.inline("figures"))
