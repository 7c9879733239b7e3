"""Training dataset, time-based train/validation split and feature engineering for sales forecasting."""

from collections import defaultdict
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder.functions.times import month_start
from larder.operators.joins import lookup_join
from larder.plans.sales.marts import MONTH_COLUMNS, aggregate_sales
from larder.plans.shop.products import with_category_name

TARGET = "total_sales"
VALIDATION_MONTHS = 6
RECENT_MONTHS = 12

# Map each feature to its columns. The first group is available before the month starts. Outcome features are
# only available together with the target, so they can explain sales but would cause target leakage in a forecast.
KNOWN_IN_ADVANCE_FEATURES = {
    "product_history": ("history_mean", "recent_mean", "is_new"),
    "category": ("category_mean",),
    "unit_price": ("list_price",),
    "order_month": ("season",),
    "order_year": ("order_year",),
}
OUTCOME_FEATURES = {
    "total_quantity": ("total_quantity",),
    "order_count": ("order_count",),
}
# Pairwise interaction terms, which a linear model cannot learn on its own.
INTERACTIONS = (
    ("recent_mean", "season"),
    ("is_new", "list_price"),
    ("total_quantity", "list_price"),
)


def build_training_table(
    sales: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Aggregate sales by product and month, and add the month start date, category and list price."""
    monthly_sales = aggregate_sales(sales, "product_id", *MONTH_COLUMNS).join(
        with_category_name(products, categories), "product_id"
    )
    return monthly_sales.select(
        month_start().alias("order_date"),
        "order_year",
        "order_month",
        "product_id",
        "product_name",
        "category_name",
        "unit_price",
        "total_quantity",
        "order_count",
        TARGET,
    )


@dataclass(frozen=True)
class TimeSplit:
    """A train/validation split: valid rows flagged by ``is_training``, with row counts and training set means."""

    rows: DataFrame
    train_rows: int
    validation_rows: int
    train_mean: float | None
    calendar_month_means: dict[int, float]


def split_by_time(
    df: DataFrame, validation_months: int = VALIDATION_MONTHS
) -> TimeSplit:
    """Hold out the latest months with sales for validation. Rows with a null date or target are dropped."""
    valid_df = df.filter(f"order_date IS NOT NULL AND {TARGET} IS NOT NULL")
    monthly_totals = valid_df.groupBy("order_date").agg(
        F.count("*").alias("rows"), F.sum(TARGET).alias("sales")
    )
    months = sorted(monthly_totals.collect())
    training = months[:-validation_months]
    validation = months[-validation_months:]
    by_calendar_month = defaultdict(list)
    for month in training:
        by_calendar_month[month["order_date"].month].append(month)

    is_training = (
        F.col("order_date") <= training[-1]["order_date"] if training else F.lit(False)
    )
    return TimeSplit(
        rows=valid_df.withColumn("is_training", is_training),
        train_rows=sum(month["rows"] for month in training),
        validation_rows=sum(month["rows"] for month in validation),
        train_mean=_mean_sales(training) if training else None,
        calendar_month_means={
            month_number: _mean_sales(totals)
            for month_number, totals in by_calendar_month.items()
        },
    )


def product_mean_forecast(split: TimeSplit) -> DataFrame:
    """Return validation rows with the product's training mean as ``prediction``. New products use the global mean."""
    product_mean_sql = _training_mean("PARTITION BY product_id")
    predictions = split.rows.withColumn(
        "prediction", F.coalesce(F.expr(product_mean_sql), F.lit(split.train_mean))
    )
    return predictions.filter("NOT is_training")


def with_features(split: TimeSplit) -> DataFrame:
    """Return the split's rows with all feature columns, filling nulls. Requires a non-empty training set.

    Product history features use only earlier training months, so they leak neither the row's own target nor any
    validation target. Window partitions stay small because each product has one row per month.
    """
    history_window = "PARTITION BY product_id ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    recent_window = f"PARTITION BY product_id ORDER BY order_date ROWS BETWEEN {RECENT_MONTHS - 1} PRECEDING AND CURRENT ROW"
    category_means = (
        split.rows.filter("is_training")
        .groupBy("category_name")
        .agg(F.expr(f"double(sum({TARGET})) / count(*) AS category_mean"))
    )
    seasonal_indices = ", ".join(
        f"{_seasonal_index(split, month)!r}D" for month in range(1, 13)
    )
    joined_df = lookup_join(split.rows, category_means, "category_name", "left")
    mean_exprs = (
        f"{_training_mean(history_window)} AS mean_before",
        f"{_training_mean(recent_window)} AS mean_to_date",
    )
    return joined_df.selectExpr("*", *mean_exprs).selectExpr(
        "product_id",
        "order_date",
        "is_training",
        TARGET,
        "coalesce(mean_before, 0) AS history_mean",
        f"coalesce(last(IF(is_training, mean_to_date, NULL), true) OVER ({history_window}), 0) AS recent_mean",
        "int(mean_before IS NULL) AS is_new",
        f"coalesce(category_mean, {split.train_mean!r}D) AS category_mean",
        "coalesce(double(unit_price), 0) AS list_price",
        f"element_at(array({seasonal_indices}), order_month) AS season",
        "order_year",
        "coalesce(total_quantity, 0) AS total_quantity",
        "order_count",
    )


def _training_mean(window: str) -> str:
    return f"avg(IF(is_training, double({TARGET}), NULL)) OVER ({window})"


def _mean_sales(months: list[Row]) -> float:
    return float(
        sum((month["sales"] for month in months), Decimal())
        / sum(month["rows"] for month in months)
    )


def _seasonal_index(split: TimeSplit, month: int) -> float:
    """Return the ratio of a calendar month's mean sales to the overall training mean, or 1 if it cannot be estimated."""
    return (
        split.calendar_month_means.get(month, split.train_mean) / split.train_mean
        if split.train_mean > 0
        else 1.0
    )
