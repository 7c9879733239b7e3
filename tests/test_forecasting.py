"""Tests for the sales forecasting models, evaluated on held-out months."""

import math
import shutil
import statistics
from datetime import date

import duckdb
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator

from larder.plans.forecasting import models, training
from larder.plans.forecasting import queries as forecasting
from tests.odd_tables import make_extract_row, write_tables
from tests.support import assert_same_result, collect_rows, run_sql


def held_out(data_dir: str) -> tuple[list[dict], list[dict]]:
    rows = run_sql(data_dir, "split_training_rows").to_pylist()
    return [row for row in rows if row["is_training"]], [
        row for row in rows if not row["is_training"]
    ]


def rmse(pairs) -> float:
    return math.sqrt(
        statistics.fmean(
            (float(actual) - predicted) ** 2 for actual, predicted in pairs
        )
    )


def baseline_rmse(data_dir: str) -> float:
    train, validation = held_out(data_dir)
    mean = statistics.fmean(row["total_sales"] for row in train)
    return rmse((row["total_sales"], mean) for row in validation)


def test_best_model_is_saved_and_reproduces_reported_metrics(
    spark, sample_dir, warehouse
):
    (best,) = forecasting.sales_model_selection(
        spark, sample_dir, warehouse=warehouse
    ).collect()
    assert (best["train_rows"], best["validation_rows"]) == tuple(
        map(len, held_out(sample_dir))
    )
    assert best["baseline_rmse"] == pytest.approx(baseline_rmse(sample_dir))
    assert best["rmse"] < best["baseline_rmse"] / 2

    candidates = warehouse.read("gold.sales_model_candidates").orderBy("rmse").collect()
    assert (
        len(candidates) == best["candidate_count"] == len(models.default_regressors())
    )
    assert candidates[0]["model_name"] == best["model_name"]
    features_df = training.with_features(
        training.split_by_time(warehouse.read("gold.ml_training_sales"))
    )
    predictions_df = models.score(
        PipelineModel.load(candidates[0]["model_path"]), features_df
    )
    for metric in ("rmse", "mae", "r2"):
        evaluator = RegressionEvaluator(labelCol="total_sales", metricName=metric)
        assert best[metric] == pytest.approx(evaluator.evaluate(predictions_df))


def test_tree_models_outperform_linear_regression_on_nonlinear_sales(spark):
    df = spark.range(0, 600, numPartitions=1).selectExpr(
        "id < 500 AS is_training",
        "id % 12 AS season",
        "IF(id % 12 BETWEEN 4 AND 7, 900D, 100D) AS total_sales",
    )
    *ensembles, linear = models.rank_candidates(df, {"order_month": ["season"]})
    assert linear.name == "linear_regression" and all(
        ensemble.metrics["rmse"] < 1 for ensemble in ensembles
    )
    assert [len(ensemble.model.stages[-1].trees) for ensemble in ensembles] == [20, 20]


def test_forecasts_outperform_mean_baseline_without_target_leakage(
    spark, sample_dir, tmp_path
):
    forecasts_df = forecasting.sales_forecast_scoring(spark, sample_dir)
    assert rmse(
        collect_rows(forecasts_df.select("actual_sales", "predicted_sales"))
    ) < 0.75 * baseline_rmse(sample_dir)

    for table in ("order_headers", "products", "categories"):
        shutil.copyfile(f"{sample_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    with duckdb.connect() as conn:
        conn.register("orders", run_sql(sample_dir, "silver_orders"))
        validation_start = min(row["order_date"] for row in held_out(sample_dir)[1])
        is_held_out = f"order_id IN (SELECT order_id FROM orders WHERE order_date >= '{validation_start}')"
        conn.sql(
            f"SELECT * REPLACE (if({is_held_out}, 3 * quantity + 1, quantity) AS quantity) "
            f"FROM '{sample_dir}/order_details.parquet'"
        ).write_parquet(f"{tmp_path}/order_details.parquet")
    perturbed_df = forecasting.sales_forecast_scoring(spark, str(tmp_path))
    assert (
        perturbed_df.groupBy().sum("actual_sales").first()
        != forecasts_df.groupBy().sum("actual_sales").first()
    )
    assert_same_result(
        perturbed_df.drop("actual_sales"), forecasts_df.drop("actual_sales")
    )


def test_every_edge_case_validation_row_has_finite_forecast(spark, odd_dir):
    forecasts = collect_rows(forecasting.sales_forecast_scoring(spark, odd_dir))
    expected = [
        (row["product_id"], row["order_date"], row["total_sales"])
        for row in held_out(odd_dir)[1]
    ]
    assert sorted(row[:3] for row in forecasts) == sorted(expected)
    assert all(math.isfinite(row[3]) for row in forecasts)


def test_feature_importance_reveals_target_leakage_from_total_quantity(
    spark, sample_dir
):
    importances = forecasting.sales_feature_importance(spark, sample_dir).collect()
    assert {row["feature"] for row in importances} == set(forecasting.ALL_FEATURES)
    assert sum(row["importance"] for row in importances) == pytest.approx(1)
    assert (importances[0]["feature"], importances[0]["known_in_advance"]) == (
        "total_quantity",
        False,
    )


@pytest.mark.parametrize(
    "query",
    [
        forecasting.sales_model_selection,
        forecasting.sales_forecast_scoring,
        forecasting.sales_feature_importance,
    ],
)
def test_returns_empty_result_without_training_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_handles_single_training_row_and_constant_target(spark, tmp_path):
    order_line = {"product_id": 1, "unit_price": 0.0, "quantity": 1, "discount": 0.0}
    data_dir = write_tables(
        tmp_path,
        products=[make_extract_row(product_id=1, product_name="Oats", discontinued=0)],
        order_headers=[
            make_extract_row(order_id=month, order_date=date(2024, month, 1))
            for month in range(1, 8)
        ],
        order_details=[
            make_extract_row(order_id=month, **order_line) for month in range(1, 8)
        ],
    )
    assert forecasting.sales_model_selection(spark, data_dir).first()[2:] == (
        1,
        6,
        0,
        0,
        0,
        None,
    )
    assert (
        collect_rows(
            forecasting.sales_forecast_scoring(spark, data_dir).select(
                "predicted_sales"
            )
        )
        == [(0,)] * 6
    )
