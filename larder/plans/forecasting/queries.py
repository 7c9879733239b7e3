"""Sales model jobs. The latest six months with sales are held out, and no model is fitted without earlier data.

Models are trained on the warehouse's training table, which is built first if it does not exist.
"""

import uuid
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.clock import TODAY
from larder.plans.forecasting import models, training
from larder.plans.forecasting.training import (
    KNOWN_IN_ADVANCE_FEATURES,
    OUTCOME_FEATURES,
)
from larder.plans.refresh import audits, daily
from larder.plans.refresh.bronze import BronzeLoad
from larder.plans.refresh.run import Run
from larder.plans.sales import marts
from larder.plans.sales import queries as sales
from larder.plans.sales.silver import Silver
from larder.sources.literals import create_literal_df
from larder.sources.scratch import materialize
from larder.sources.tables import SourceTables
from larder.sources.warehouse import Warehouse

TRAINING_TABLE = "gold.ml_training_sales"
EXPLORATORY_REPORTS = (
    sales.sales_mart_overview,
    sales.mart_describe,
    sales.product_coverage,
    sales.monthly_trend,
    sales.category_trend,
    sales.product_totals,
    sales.top_products_trend,
    sales.correlation_matrix,
    sales.seasonality,
    sales.customer_totals,
    sales.country_totals,
)
ALL_FEATURES = KNOWN_IN_ADVANCE_FEATURES | OUTCOME_FEATURES
CANDIDATES_SCHEMA = """
    model_name string, candidate_count int, train_rows bigint, validation_rows bigint, baseline_rmse double,
    rmse double, mae double, r2 double, model_path string"""
FORECASTS_SCHEMA = "product_id bigint, order_date date, actual_sales decimal(20,2), predicted_sales double, model_path string"
IMPORTANCES_SCHEMA = """
    model_name string, feature string, known_in_advance boolean, shuffled_rmse double, rmse_increase double,
    importance double"""


def ml_training_sales(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Write and return the training table: each product's monthly sales with its category and list price.

    The table is built from the warehouse's marts if they exist, and otherwise from the day's load.
    """
    warehouse = warehouse or Warehouse(spark)
    if all(map(warehouse.exists, daily.MART_SOURCES)):
        daily.validate_sources(Run(warehouse, load_date), sources=["categories"])
        product_sales = warehouse.read("gold.sales_by_product")
        products = warehouse.read("silver.products")
        categories = BronzeLoad(warehouse, load_date).current("categories")
    else:
        silver = Silver(SourceTables(spark, data_dir, load_date))
        product_sales = marts.sold_lines(silver.lines_by_order, silver.orders)
        products = silver.products
        categories = silver.categories
    return warehouse.replace(
        TRAINING_TABLE,
        training.build_training_table(product_sales, products, categories),
    )


def regression_metrics(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Return error metrics for a per-product historical mean forecast, as a baseline for trained models."""
    split = _load_time_split(spark, data_dir, load_date, warehouse)
    return models.regression_metrics(training.product_mean_forecast(split))


def sales_model_selection(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    regressors: models.Regressors | None = None,
) -> DataFrame:
    """Train several regressors, save the one with the lowest validation RMSE, and return its metrics.

    All candidates' metrics and the best model's path are written to ``gold.sales_model_candidates``.
    """
    warehouse = warehouse or Warehouse(spark)
    split = _load_time_split(spark, data_dir, load_date, warehouse)
    results = []
    if split.train_rows:
        candidates = models.rank_candidates(
            _materialize_features(split), ALL_FEATURES, regressors
        )
        baseline_predictions = split.rows.filter("NOT is_training").withColumn(
            "prediction", F.lit(split.train_mean)
        )
        baseline_rmse = models.regression_metrics(baseline_predictions).first()["rmse"]
        for candidate in candidates:
            path = (
                _save_model(candidate.model, warehouse, "sales_model")
                if candidate is candidates[0]
                else None
            )
            counts = (len(candidates), split.train_rows, split.validation_rows)
            metrics = [candidate.metrics[name] for name in ("rmse", "mae", "r2")]
            results.append((candidate.name, *counts, baseline_rmse, *metrics, path))
    stored = warehouse.replace(
        "gold.sales_model_candidates",
        create_literal_df(spark, results, CANDIDATES_SCHEMA).coalesce(1),
    )
    return stored.filter("model_path IS NOT NULL").drop("model_path")


def sales_forecast_scoring(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Forecast the holdout months using only features known in advance, and write predicted and actual sales.

    Scoring reloads the saved model, so the stored forecasts match what downstream users of that model would get.
    """
    warehouse = warehouse or Warehouse(spark)
    split = _load_time_split(spark, data_dir, load_date, warehouse)
    forecasts = create_literal_df(spark, [], FORECASTS_SCHEMA)
    if split.train_rows:
        features_df = _materialize_features(split)
        path = _save_model(
            models.fit(
                features_df, KNOWN_IN_ADVANCE_FEATURES, models.linear_regressor()
            ),
            warehouse,
            "sales_forecast",
        )
        scored = models.score(PipelineModel.load(path), features_df).withColumn(
            "model_path", F.lit(path)
        )
        renamed = scored.withColumnsRenamed(
            {training.TARGET: "actual_sales", "prediction": "predicted_sales"}
        )
        forecasts = renamed.select(forecasts.columns)
    return warehouse.replace("gold.sales_forecasts", forecasts).drop("model_path")


def sales_feature_importance(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    regressors: models.Regressors | None = None,
) -> DataFrame:
    """Return the best model's permutation importance: each feature's RMSE increase and its share of the total.

    High importance on features that are not ``known_in_advance`` indicates target leakage.
    """
    split = _load_time_split(spark, data_dir, load_date, warehouse)
    if not split.train_rows:
        return create_literal_df(spark, [], IMPORTANCES_SCHEMA)
    features_df = _materialize_features(split)
    best_candidate = models.rank_candidates(features_df, ALL_FEATURES, regressors)[0]
    clipped_increase = "greatest(rmse_increase, 0)"
    return (
        models.permutation_importance(best_candidate, features_df, ALL_FEATURES)
        .select(
            F.lit(best_candidate.name).alias("model_name"),
            "feature",
            F.col("feature").isin(*KNOWN_IN_ADVANCE_FEATURES).alias("known_in_advance"),
            "shuffled_rmse",
            "rmse_increase",
            F.expr(
                f"coalesce(try_divide({clipped_increase}, sum({clipped_increase}) OVER ()), 0) AS importance"
            ),
        )
        .orderBy(F.desc("importance"), "feature")
    )


def sales_analysis_run(
    spark: SparkSession,
    data_dir: str,
    load_date: date = TODAY,
    warehouse: Warehouse | None = None,
    regressors: models.Regressors | None = None,
) -> DataFrame:
    """Build and save the exploratory reports, training table and best model from the marts, and return table metrics.

    A warehouse that already has tables is not refreshed. The results overwrite those in its ``reports`` layer.
    """
    warehouse = daily.filled(warehouse, SourceTables(spark, data_dir, load_date))
    job_args = (spark, data_dir, load_date, warehouse)
    ml_training_sales(*job_args)
    results = {
        f"reports.{report.__name__}": report(*job_args)
        for report in EXPLORATORY_REPORTS
    }
    results["reports.sales_model_selection"] = sales_model_selection(
        *job_args, regressors
    )
    warehouse.replace_all(results)
    table_metrics = audits.compute_table_metrics(warehouse, [TRAINING_TABLE, *results])
    return table_metrics.selectExpr(
        "table_name AS result_name", "row_count", "total_sales"
    )


def _load_time_split(
    spark: SparkSession, data_dir: str, load_date: date, warehouse: Warehouse | None
) -> training.TimeSplit:
    if warehouse and warehouse.exists(TRAINING_TABLE):
        return training.split_by_time(warehouse.read(TRAINING_TABLE))
    return training.split_by_time(
        ml_training_sales(spark, data_dir, load_date, warehouse)
    )


def _materialize_features(split: training.TimeSplit) -> DataFrame:
    return materialize(training.with_features(split), "sales-features")


def _save_model(model: PipelineModel, warehouse: Warehouse, name: str) -> str:
    """Save a model to a new versioned path, so consumers of earlier versions are unaffected."""
    path = f"{warehouse.path(f'models.{name}')}/{uuid.uuid4().hex}"
    model.save(path)
    return path
