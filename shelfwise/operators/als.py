"""Train and evaluate matrix factorization models with alternating least squares (ALS)."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from shelfwise.concurrency import run_concurrently
from shelfwise.operators.evaluation import error_metrics, fill_missing_labels
from shelfwise.operators.factor_model import AlsSettings, FactorModel
from shelfwise.operators.least_squares import (
    train_als,
    refit,
    initialize_vectors,
    trace_training_metrics,
)
from shelfwise.operators.matrix import (
    CELL_KEYS,
    ITEMS,
    TEST,
    TRAIN,
    USERS,
    aggregate_to_cells,
)
from shelfwise.operators.skew import restrict
from shelfwise.storage.scratch import materialize


def fit(ratings: DataFrame, settings: AlsSettings = AlsSettings()) -> FactorModel:
    """Train an ALS model on ratings aggregated into user-item cells.

    Initial vectors are derived from the ids and the seed, so the same ratings and settings produce
    the same model, up to floating-point rounding, regardless of cluster or partitioning.
    """
    if settings.implicit:
        ratings = ratings.select(*CELL_KEYS).distinct().withColumn("rating", lit(1.0))
    cells = materialize(aggregate_to_cells(ratings))
    if cells.isEmpty():
        users, items = (
            initialize_vectors(cells, axis, settings) for axis in (USERS, ITEMS)
        )
        return FactorModel(users, items, settings)
    return train_als(cells, settings)


def fold_in_users(model: FactorModel, cells: DataFrame) -> FactorModel:
    """Return a model for only the users in ``cells`` not in ``model``, with item factors fixed."""
    new_user_cells = cells.join(model.users, "user_id", "left_anti")
    users = materialize(refit(new_user_cells, model.items, USERS, model.settings))
    return FactorModel(users, model.vectors(ITEMS), model.settings)


def compute_split_errors(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute error metrics per ``split``. Cold-start ratings are counted but not scored."""
    counts = ratings.groupBy("split").agg(count("*").alias("n_ratings"))
    errors = model.predict(ratings).groupBy("split").agg(*error_metrics())
    return fill_missing_labels(
        counts.join(errors, "split", "left"), split=[TRAIN, TEST]
    )


def compute_learning_curve(
    cells: DataFrame, settings: AlsSettings = AlsSettings()
) -> DataFrame:
    """Return the loss and train/test RMSE per ``iteration``, given cells labelled by ``split``."""
    penalty = settings.penalty
    is_train = col("split") == TRAIN

    def compute_sums(
        batch: dict[str, np.ndarray], u: np.ndarray, v: np.ndarray
    ) -> np.ndarray:
        n = batch["count"]
        prediction = (u * v).sum(axis=1)
        sq_error = np.maximum(
            batch["squares"] - prediction * (2 * batch["total"] - n * prediction), 0.0
        )
        l2_term = penalty * n * (u * u + v * v).sum(axis=1)
        train_mask = batch["is_train"]
        test_mask = ~batch["is_train"]
        terms = (
            n[train_mask],
            n[test_mask],
            sq_error[train_mask],
            sq_error[test_mask],
            l2_term[train_mask],
        )
        return np.array([values.sum() for values in terms], float)

    train = cells.where(is_train)
    test = cells.where(~is_train)
    for axis in (USERS, ITEMS):
        test = restrict(test, train, axis.id)
    iteration_sums = trace_training_metrics(
        train.unionByName(materialize(test)), is_train, settings, compute_sums
    )
    history = reduce(
        DataFrame.unionByName,
        [
            sums.withColumn("iteration", lit(i))
            for i, sums in enumerate(iteration_sums, 1)
        ],
    )
    curve = history.groupBy("iteration").agg(
        expr("bigint(sum(sums[0])) AS n_train"),
        expr("bigint(sum(sums[1])) AS n_test"),
        expr("sum(sums[2] + sums[4]) AS loss"),
        expr("sqrt(try_divide(sum(sums[2]), sum(sums[0]))) AS train_rmse"),
        expr("sqrt(try_divide(sum(sums[3]), sum(sums[1]))) AS test_rmse"),
    )
    return fill_missing_labels(
        curve, iteration=range(1, settings.iterations + 1)
    ).fillna(0.0, ["loss"])


def tune_hyperparameters(
    train_ratings: DataFrame, validation_ratings: DataFrame, grid: Sequence[AlsSettings]
) -> tuple[FactorModel, DataFrame]:
    """Run a grid search; return the model with the lowest validation RMSE and a trial report."""
    spark = train_ratings.sparkSession
    all_ratings = train_ratings.withColumn("is_fit", lit(True)).unionByName(
        validation_ratings.withColumn("is_fit", lit(False))
    )

    def run_trial(settings: AlsSettings) -> tuple[FactorModel, dict]:
        model = fit(train_ratings, settings)
        metrics = model.predict(all_ratings).selectExpr(
            "count_if(is_fit) AS n_fit",
            "count_if(NOT is_fit) AS n_validation",
            "sqrt(avg(pow(prediction - rating, 2)) FILTER (WHERE is_fit)) AS fit_rmse",
            "sqrt(avg(pow(prediction - rating, 2)) FILTER (WHERE NOT is_fit)) AS validation_rmse",
        )
        params = {"n_factors": settings.n_factors, "penalty": float(settings.penalty)}
        name = f"{settings.n_factors}/{settings.penalty:g}"
        return model, {
            "setting": name,
            **params,
            **materialize(metrics).first().asDict(),
        }

    trials = run_concurrently(
        spark, *[partial(run_trial, settings) for settings in grid], at_once=3
    )
    best_model, _ = min(trials, key=lambda result: result[1]["validation_rmse"] or 0.0)
    report = spark.createDataFrame(
        pa.Table.from_pylist(
            [{**row, "is_best": model is best_model} for model, row in trials]
        ),
        "setting string, n_factors int, penalty double, n_fit long, n_validation long,"
        " fit_rmse double, validation_rmse double, is_best boolean",
    )
    return best_model, report
