"""Prediction accuracy and ranking quality of the neighborhood models and the baselines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from shelfwise.concurrency import run_concurrently
from shelfwise.jobs.comparison import run_comparison
from shelfwise.jobs.ingest import ingest_ratings
from shelfwise.jobs.neighborhood import recommend, run_holdout_errors
from shelfwise.operators import baselines, evaluation, profiling, scoring, validation
from shelfwise.operators.matrix import (
    CELL_KEYS,
    ITEMS,
    TEST,
    TRAIN,
    USERS,
    Axis,
    get_test_rows,
    split,
    filter_train_split,
)
from shelfwise.operators.prediction import predict_cells, with_predictions
from shelfwise.plans.inputs import (
    catalog,
    clean_log,
    output_folder,
    output_path,
    rating_files,
    split_cells,
    repartitioned_log,
)
from shelfwise.sources.tables import read_table

LIKED_FROM = 7


def item_cf_mae(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the holdout MAE of item-based CF for the ``all`` and ``first`` pair modes."""
    path = output_path(spark, output_dir)
    output = run_holdout_errors(spark, rating_files(data_dir), path, ITEMS)
    return output.read("errors")


def user_cf_mae(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the holdout MAE of user-based CF for the ``all`` and ``first`` pair modes."""
    path = output_path(spark, output_dir)
    output = run_holdout_errors(spark, rating_files(data_dir), path, USERS)
    return output.read("errors")


def compare_recommenders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all three recommenders on the same split of the rating files and compare the results."""
    path = output_path(spark, output_dir)
    return run_comparison(spark, rating_files(data_dir), path).read("comparison")


def catalog_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute catalog coverage and the Gini coefficient of exposure for both neighborhood jobs."""
    train = filter_train_split(
        ingest_ratings(output_folder(spark, output_dir), rating_files(data_dir))
    )

    def build_recs(axis: Axis) -> DataFrame:
        return recommend(train, axis, "all").withColumn(
            "method", lit(f"{axis.name}_cf")
        )

    item_recs, user_recs, books = run_concurrently(
        spark,
        lambda: build_recs(ITEMS),
        lambda: build_recs(USERS),
        lambda: catalog(spark, data_dir),
    )
    return evaluation.build_exposure_report(
        item_recs.union(user_recs), books, ["item_cf", "user_cf"]
    )


def match_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log's held-out ratings that appear in the item-based top 50, with their scores."""
    matches = evaluation.match_holdout(
        _train_recommendations(spark, data_dir), _load_test_ratings(spark, data_dir)
    )
    return matches.select(*CELL_KEYS, "score", "rank", "rating", "times")


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error over the rows of ``match_holdout``."""
    return evaluation.compute_holdout_error(
        _train_recommendations(spark, data_dir), _load_test_ratings(spark, data_dir)
    )


def item_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every held-out rating with item-based CF, including those outside the top N."""
    return _predict_test_ratings(
        _load_test_ratings(spark, data_dir), split_cells(spark, data_dir), ITEMS
    )


def user_cf_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every held-out rating with user-based CF, including those outside the top N."""
    return _predict_test_ratings(
        _load_test_ratings(spark, data_dir), split_cells(spark, data_dir), USERS
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item-based CF error, bucketed by the user's and the book's training rating counts."""
    cells = split_cells(spark, data_dir)
    predictions = _predict_test_ratings(
        _load_test_ratings(spark, data_dir), cells, ITEMS
    )
    band_cols = ["user_band", "item_band"]
    banded = profiling.with_history_bands(predictions, filter_train_split(cells))
    return evaluation.compute_errors_by(banded, band_cols, "n_test").drop("mse", "rmse")


def error_by_reader_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report item-based CF error by country and age group to identify underserved segments."""
    readers = read_table(spark, data_dir, "readers")
    segmented = profiling.with_reader_segments(
        item_cf_predictions(spark, data_dir), readers
    )
    report = segmented.groupBy("country", "age_band").agg(
        count("*").alias("n_test"),
        count_distinct("user_id").alias("n_users"),
        *evaluation.error_metrics(),
    )
    return report.drop("mse", "rmse")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, hit rate and NDCG of item-based CF on liked held-out books."""
    recs = scoring.unseen_top_books(
        filter_train_split(split_cells(spark, data_dir)), n=50
    )
    liked = (
        _load_test_ratings(spark, data_dir)
        .where(col("rating") >= LIKED_FROM)
        .select(*CELL_KEYS)
        .distinct()
    )
    return evaluation.compute_ranking_metrics(recs, liked, cutoffs=[5, 10, 50])


def cross_validate_item_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation of item-based CF to measure how its error varies by split."""
    return validation.cross_validate(
        repartitioned_log(spark, data_dir), n_folds=5
    ).drop("mse")


def neighborhood_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy and coverage over a grid of neighbor counts and minimum co-rater counts."""
    train = filter_train_split(split_cells(spark, data_dir))
    test = _load_test_ratings(spark, data_dir)
    report = validation.tune_neighborhood(
        train, test, sizes=[1, 5, 20], min_raters=[1, 2, 3]
    )
    return report.drop("n_ratings", "mse")


def leave_last_out_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out each user's latest book and return its rank in their recommendations."""
    return validation.leave_last_out(clean_log(spark, data_dir), n=50)


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly retraining, evaluating each month with a model fit on earlier months."""
    report = validation.backtest_by_month(clean_log(spark, data_dir))
    return report.select("month", "n_train", "n_test", "n_predicted", "mae")


def baseline_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the train and test errors of the mean baselines, which any recommender should beat."""
    ratings = split(repartitioned_log(spark, data_dir))
    predictions = baselines.predict_by_means(
        ratings, filter_train_split(split_cells(spark, data_dir))
    )
    labels = {"predictor": baselines.MEAN_PREDICTORS, "split": [TRAIN, TEST]}
    report = evaluation.fill_missing_labels(
        evaluation.compute_errors_by(predictions, list(labels)), **labels
    )
    output = output_folder(spark, output_dir)
    report = output.write("error_report", report)
    output.write(
        "errors",
        evaluation.unpivot_metrics(report, list(labels), ["mae", "mse", "rmse"]),
    )
    return report


def bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit user and item rating biases, each adjusted for the other."""
    return baselines.fit_biases(filter_train_split(split_cells(spark, data_dir)))


def bias_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with the bias model's prediction, which is null for a new user or book."""
    cells = split_cells(spark, data_dir)
    predictions = baselines.predict_by_biases(
        cells, baselines.fit_biases(filter_train_split(cells))
    )
    scored = with_predictions(split(repartitioned_log(spark, data_dir)), predictions)
    return scored.select("seq", *CELL_KEYS, "split", "rating", "prediction")


def bias_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MSE and RMSE of ``bias_predictions`` on the train and test splits."""
    return evaluation.compute_errors_by(
        bias_predictions(spark, data_dir), ["split"]
    ).drop("mae")


def publish_bias_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``bias_errors`` in long format (one row per split and metric) and read it back."""
    metrics = evaluation.unpivot_metrics(
        bias_errors(spark, data_dir), ["split"], ["mse", "rmse"]
    )
    return output_folder(spark, output_dir).write("errors", metrics)


def _load_test_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_test_rows(split(clean_log(spark, data_dir))).select(
        "seq", *CELL_KEYS, "rating"
    )


def _train_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    train = filter_train_split(split_cells(spark, data_dir))
    return scoring.full_model_top_scores(train, ITEMS, n=50)


def _predict_test_ratings(test: DataFrame, cells: DataFrame, axis: Axis) -> DataFrame:
    scored = with_predictions(
        test, predict_cells(get_test_rows(cells), filter_train_split(cells), axis)
    )
    return scored.select(
        *test.columns, "prediction", coalesce("n_used", lit(0)).alias("n_used")
    )
