"""Training, model selection and feature importance for sales regressors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
    Regressor,
)
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from larder.plans.forecasting.training import INTERACTIONS, TARGET
from larder.session import run_concurrently

Features = Mapping[str, Sequence[str]]
Regressors = Mapping[str, Regressor]

SEED = 7
# Sales are highly skewed, so coarser bins would not separate best sellers from typical products.
TREE_BINS = 256
ROWS_PER_SHUFFLE_GROUP = 1_000
PERMUTATION_REPEATS = 5


@dataclass(frozen=True)
class CandidateModel:
    """A fitted model and its ``regression_metrics`` on the validation set."""

    name: str
    model: PipelineModel
    metrics: Row


def default_regressors(
    num_trees: int = 20, forest_depth: int = 6, boosting_depth: int = 5
) -> Regressors:
    """Return linear, random forest and GBT regressors. The default tree count and depths are at least MLlib's."""
    tree_params = {"maxBins": TREE_BINS, "seed": SEED}
    return {
        "linear_regression": linear_regressor(),
        "random_forest": RandomForestRegressor(
            numTrees=num_trees, maxDepth=forest_depth, **tree_params
        ),
        "gradient_boosted_trees": GBTRegressor(
            maxIter=num_trees, maxDepth=boosting_depth, **tree_params
        ),
    }


def linear_regressor() -> Regressor:
    """Return a lightly regularized linear regressor that uses the single-pass normal equation solver."""
    return LinearRegression(regParam=0.01, solver="normal")


def regression_metrics(predictions: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``row_count``, ``rmse``, ``mae`` and ``r2`` for ``prediction``. ``r2`` is null for a constant target."""
    error = f"(double({TARGET}) - prediction)"
    return predictions.groupBy(*group_columns).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"sqrt(avg({error} * {error})) AS rmse"),
        F.expr(f"avg(abs({error})) AS mae"),
        F.expr(f"1 - try_divide(avg({error} * {error}), var_pop({TARGET})) AS r2"),
    )


def with_interactions(df: DataFrame) -> DataFrame:
    """Add an interaction term for each ``INTERACTIONS`` pair present in ``df``. Required before scoring."""
    pairs = [pair for pair in INTERACTIONS if set(pair) <= set(df.columns)]
    return df.selectExpr(
        "*", *[f"{first} * {second} AS {first}_by_{second}" for first, second in pairs]
    )


def fit(df: DataFrame, features: Features, regressor: Regressor) -> PipelineModel:
    """Fit a regressor on the training rows of ``df``, using only the given features."""
    columns = [column for feature in features.values() for column in feature]
    interactions = [
        f"{first}_by_{second}"
        for first, second in INTERACTIONS
        if first in columns and second in columns
    ]
    assembler = VectorAssembler(inputCols=columns + interactions, outputCol="features")
    train_df = assembler.transform(with_interactions(df.filter("is_training")))
    return PipelineModel(
        [assembler, regressor.fit(train_df, {regressor.labelCol: TARGET})]
    )


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Return the validation rows of ``df`` with the model's ``prediction``."""
    return model.transform(with_interactions(df.filter("NOT is_training")))


def rank_candidates(
    df: DataFrame, features: Features, regressors: Regressors | None = None
) -> list[CandidateModel]:
    """Fit the given or default regressors concurrently, and return them sorted by ascending validation RMSE."""
    regressors = regressors or default_regressors()

    def fit_and_evaluate(name: str) -> CandidateModel:
        model = fit(df, features, regressors[name])
        return CandidateModel(name, model, regression_metrics(score(model, df)).first())

    candidates = run_concurrently(df.sparkSession, fit_and_evaluate, regressors)
    return sorted(candidates, key=lambda candidate: candidate.metrics["rmse"])


def permutation_importance(
    candidate: CandidateModel, df: DataFrame, features: Features
) -> DataFrame:
    """Return the validation RMSE after permuting each feature, and its increase over the unpermuted RMSE.

    The method is model-agnostic. Rows are hashed into small buckets, where each row takes the next row's values in a
    cyclic shift, so one permutation serves all features and no global sort is needed. A few best sellers dominate
    the error, so it is averaged over several permutations.
    """
    num_buckets = max(1, candidate.metrics["row_count"] // ROWS_PER_SHUFFLE_GROUP)
    row_hash = F.xxhash64("deal", "product_id", "order_date")
    window = Window.partitionBy("deal", F.pmod(row_hash, F.lit(num_buckets))).orderBy(
        row_hash
    )
    values = F.struct([column for feature in features.values() for column in feature])
    replicated = df.filter("NOT is_training").selectExpr(
        "*", f"explode(sequence(1, {PERMUTATION_REPEATS})) AS deal"
    )
    paired = replicated.withColumn(
        "other", F.coalesce(F.lead(values).over(window), F.first(values).over(window))
    )
    permuted = paired.withColumn(
        "feature", F.explode(F.lit(list(features)))
    ).withColumns(
        {
            column: F.expr(f"IF(feature = '{feature}', other.{column}, {column})")
            for feature, columns in features.items()
            for column in columns
        }
    )
    metrics = regression_metrics(score(candidate.model, permuted), "feature")
    rmse_increase = F.col("rmse") - candidate.metrics["rmse"]
    return metrics.select(
        "feature",
        F.col("rmse").alias("shuffled_rmse"),
        rmse_increase.alias("rmse_increase"),
    )
