"""Training, inference and evaluation of matrix factorization models.

Unless noted otherwise, each query trains the default model on the train split of the rating log.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfwise.concurrency import run_concurrently
from shelfwise.jobs.factorization import run_als, run_als_errors
from shelfwise.jobs.serving import run_recommend
from shelfwise.operators import als, changes
from shelfwise.operators.clustering import cluster_users
from shelfwise.operators.factor_model import AlsSettings, FactorModel
from shelfwise.operators.matrix import (
    CELL_KEYS,
    ITEMS,
    USERS,
    count_ratings_per_id,
    get_test_rows,
    filter_train_split,
)
from shelfwise.operators.prediction import with_predictions
from shelfwise.operators.ranking import flatten_lists
from shelfwise.operators.stacking import stacked_predictions
from shelfwise.plans.inputs import (
    catalog,
    output_folder,
    output_path,
    rating_files,
    split_cells,
    split_log,
)
from shelfwise.sources.tables import read_table
from shelfwise.storage.outputs import OutputFolder
from shelfwise.storage.scratch import materialize

TUNING_GRID = [
    AlsSettings(n_factors=n_factors, penalty=penalty)
    for n_factors in (5, 10)
    for penalty in (0.01, 0.1, 1.0)
]
FIRST_VALIDATION_BUCKET = 60


def als_cf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ALS job on the rating files and return the top 10 books per training user."""
    return _load_job_output(
        run_als(spark, None, rating_files(data_dir), output_path(spark, output_dir))
    )


def als_cf_hashed_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ALS job on hashed IDs. Colliding IDs are merged, and the output IDs stay hashed."""
    path = output_path(spark, output_dir)
    output = run_als(spark, None, rating_files(data_dir), path, hashed_ids=True)
    return _load_job_output(output).withColumnsRenamed(
        {"user_id": "user_key", "item_id": "item_key"}
    )


def als_cf_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ALS job's MSE and RMSE on the train and test splits."""
    output = run_als_errors(
        spark, rating_files(data_dir), output_path(spark, output_dir)
    )
    return output.read("error_report").drop("mae")


def recommend_from_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the ALS job, then serve all recommendation requests using only the saved model."""
    path = output_path(spark, output_dir)
    training_output = run_als(spark, None, rating_files(data_dir), f"{path}/training")
    requests = read_table(spark, data_dir, "rec_requests")
    return run_recommend(
        spark, training_output.root.path, requests, f"{path}/serving"
    ).read("answers")


def als_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the model, then return the reloaded user and item factors."""
    train = filter_train_split(split_log(spark, data_dir))
    return _saved_factors(
        output_folder(spark, output_dir), train, AlsSettings(), "n_train"
    )


def als_implicit_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save an implicit-feedback model, counting shelved but unrated books as interest."""
    cells = filter_train_split(split_cells(spark, data_dir))
    settings = AlsSettings(implicit=True)
    return _saved_factors(output_folder(spark, output_dir), cells, settings, "n_cells")


def als_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and reload the model, then predict every rating with a known user and book."""
    ratings = split_log(spark, data_dir).select("seq", *CELL_KEYS, "split", "rating")
    output = output_folder(spark, output_dir)
    als.fit(filter_train_split(ratings)).save(output)
    predictions = FactorModel.load(output).predict(ratings)
    return predictions.select(
        *ratings.columns, "prediction", "user_vector", "item_vector"
    )


def als_top_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books per user, including books they have already rated."""
    model = _fit_model(spark, data_dir)
    return model.with_vectors(model.top_books(10), offered=ITEMS)


def approx_als_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``als_top_books`` by searching a reduced set of candidate books."""
    model = _fit_model(spark, data_dir)
    return model.with_vectors(model.near_top_books(10), offered=ITEMS)


def als_book_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 users with the highest predicted rating for each book."""
    model = _fit_model(spark, data_dir)
    return model.with_vectors(model.top_users(10), offered=USERS)


def als_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 books for each known user in ``rec_requests``."""
    model = _fit_model(spark, data_dir)
    restricted_model = model.restrict(
        USERS, read_table(spark, data_dir, "rec_requests")
    )
    return model.with_vectors(restricted_model.top_books(20), offered=ITEMS)


def als_unseen_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write recommendations for serving: each user's top 10 catalog books they haven't rated."""
    ratings = split_log(spark, data_dir)
    model, books, rated_pairs = run_concurrently(
        spark,
        lambda: als.fit(filter_train_split(ratings)),
        lambda: catalog(spark, data_dir),
        lambda: materialize(ratings.select(*CELL_KEYS).distinct()),
    )
    recs = model.restrict(ITEMS, books).top_books(10, exclude=rated_pairs)
    recs = model.with_vectors(recs, offered=ITEMS)
    return output_folder(spark, output_dir).write("recommendations", recs)


def als_similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's 10 nearest neighbors in factor space, even those with no co-raters."""
    model = _fit_model(spark, data_dir)
    vectors = model.vectors(ITEMS).withColumnRenamed("vector", "item_vector")
    return model.similar_books(10).join(vectors, "item_id")


def als_fold_in_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold in the change feed's new users from their initial ratings, without retraining."""
    events = changes.feed_events(read_table(spark, data_dir, "rating_changes"))
    cells = materialize(changes.live_cells(changes.winners(events)))
    folded_in = als.fold_in_users(_fit_model(spark, data_dir), cells).with_vectors(
        cells
    )
    return folded_in.select(*CELL_KEYS, "rating", "item_vector", "user_vector")


def als_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loss and errors per iteration, to check whether 10 iterations are enough."""
    return als.compute_learning_curve(split_cells(spark, data_dir))


def als_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Grid-search factor count and regularization on a validation set, and save the best model."""
    train = filter_train_split(split_log(spark, data_dir))
    is_train = col("bucket") < FIRST_VALIDATION_BUCKET
    best_model, report = als.tune_hyperparameters(
        train.where(is_train), train.where(~is_train), TUNING_GRID
    )
    best_model.save(output_folder(spark, output_dir))
    return report


def reader_taste_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into 20 segments by their latent factors."""
    train = filter_train_split(split_log(spark, data_dir))
    counts = train.groupBy("user_id").agg(count("*").alias("n_train"))
    clusters = cluster_users(als.fit(train), n_clusters=20).join(counts, "user_id")
    return clusters.select("user_id", "n_train", "cluster", "taste", "center")


def stacked_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every held-out rating, including cold-start cases, by stacking all models."""
    ratings = split_log(spark, data_dir)
    test = get_test_rows(ratings)
    predictions = stacked_predictions(
        filter_train_split(ratings), test.select(*CELL_KEYS).distinct()
    )
    return with_predictions(test, predictions).select(
        "seq", *CELL_KEYS, "rating", "prediction"
    )


def _fit_model(spark: SparkSession, data_dir: str) -> FactorModel:
    return als.fit(filter_train_split(split_log(spark, data_dir)))


def _load_job_output(output: OutputFolder) -> DataFrame:
    recs = flatten_lists(output.read("recommendations"))
    recs = recs.select("user_id", "rank", "item_id", "score")
    return FactorModel.load(output).with_vectors(recs, offered=ITEMS)


def _saved_factors(
    output: OutputFolder, train: DataFrame, settings: AlsSettings, count_name: str
) -> DataFrame:
    als.fit(train, settings).with_keys().save(output)
    loaded_model = FactorModel.load(output)
    factors = loaded_model.factors().join(count_ratings_per_id(train), ["axis", "id"])
    return factors.selectExpr("axis", "id", f"n_ratings AS {count_name}", "vector")
