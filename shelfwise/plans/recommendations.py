"""Queries that build book recommendations and target audiences from the neighborhood models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from shelfwise.concurrency import run_concurrently
from shelfwise.jobs import ingest, neighborhood, publishing
from shelfwise.operators import prediction, scoring, serving, similarity
from shelfwise.operators.hubs import find_hubs, add_top_hub_edges
from shelfwise.operators.matrix import (
    CELL_KEYS,
    ITEMS,
    USERS,
    Axis,
    aggregate_to_cells,
    filter_train_split,
)
from shelfwise.operators.ordered_keys import with_keys
from shelfwise.operators.ranking import flatten_lists, nest_lists
from shelfwise.plans.inputs import (
    catalog,
    clean_log,
    log_cells,
    output_folder,
    output_path,
    rating_files,
)
from shelfwise.sources.tables import read_table
from shelfwise.storage.outputs import OutputFolder
from shelfwise.storage.scratch import materialize


def item_cf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the item-based job on the rating files and return each training user's top 50 books."""
    output = neighborhood.run_item_cf(
        spark, rating_files(data_dir), output_path(spark, output_dir)
    )
    return _load_job_output(output)


def item_cf_first_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the item-based job with similarities from each user's first two ratings only."""
    output_root = output_path(spark, output_dir)
    output = neighborhood.run_item_cf(
        spark, rating_files(data_dir), output_root, "first"
    )
    return _load_job_output(output)


def user_cf(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the user-based job on the rating files and return each book's top 50 users."""
    output = neighborhood.run_user_cf(
        spark, rating_files(data_dir), output_path(spark, output_dir)
    )
    return _load_job_output(output)


def user_cf_first_pair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the user-based job with similarities from each book's first two ratings only."""
    output_root = output_path(spark, output_dir)
    output = neighborhood.run_user_cf(
        spark, rating_files(data_dir), output_root, "first"
    )
    return _load_job_output(output)


def publish_recommendation_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both first-pair recommenders' lists as Parquet and JSON Lines, and read them back."""
    output = output_folder(spark, output_dir)
    train = filter_train_split(ingest.ingest_ratings(output, rating_files(data_dir)))
    item_based_recs, user_based_recs = run_concurrently(
        spark,
        lambda: nest_lists(
            neighborhood.recommend(train, ITEMS, "first"), everyone=train
        ),
        lambda: nest_lists(neighborhood.recommend(train, USERS, "first")),
    )
    publishing.publish_lists(output, {"item": item_based_recs, "user": user_based_recs})
    return publishing.read_published(output)


def item_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a candidate for each neighbor of each rated book, using all ratings and pairs."""
    return _all_candidates(log_cells(spark, data_dir), ITEMS)


def user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a candidate for each neighbor of each book's raters, using all ratings and pairs."""
    return _all_candidates(log_cells(spark, data_dir), USERS)


def item_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated scores of all ``item_candidates``, before any top-N cutoff."""
    return _all_scores(log_cells(spark, data_dir), ITEMS)


def user_based_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated scores of all ``user_candidates``, before any top-N cutoff."""
    return _all_scores(log_cells(spark, data_dir), USERS)


def top_items_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 50 books, including rated ones, using all ratings and pairs."""
    return scoring.full_model_top_scores(log_cells(spark, data_dir), ITEMS, n=50)


def top_users_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top 50 users, including its raters, using all ratings and pairs."""
    return scoring.full_model_top_scores(log_cells(spark, data_dir), USERS, n=50)


def regroup_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regroup ``top_users_per_item`` into one list of books per user, with no length limit."""
    return nest_lists(top_users_per_item(spark, data_dir))


def item_cf_unseen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the production recommendations: each user's top 50 unrated books."""
    recs = scoring.unseen_top_books(log_cells(spark, data_dir), n=50)
    return output_folder(spark, output_dir).write("recommendations", recs)


def item_cf_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 production recommendations, scoring only requesting users to cut cost."""
    requests = read_table(spark, data_dir, "rec_requests").dropna(subset=["user_id"])
    requesting_users = materialize(
        requests.groupBy("user_id").agg(
            count_distinct("request_id").alias("n_requests")
        )
    )
    recs = scoring.unseen_top_scores_for(
        requesting_users, log_cells(spark, data_dir), ITEMS, n=20
    )
    return recs.join(requesting_users, "user_id")


def featured_book_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each featured book, return the 50 highest-scoring users who have not rated it."""
    featured = read_table(spark, data_dir, "featured_books")
    audiences = scoring.unseen_top_scores_for(
        featured, log_cells(spark, data_dir), USERS, n=50
    )
    return audiences.join(featured, "item_id").select(
        "item_id", "user_id", "campaign", "score", "rank"
    )


def new_book_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each catalog book with no ratings, return the 50 users who rate its author highest."""
    cells, books = run_concurrently(
        spark, lambda: log_cells(spark, data_dir), lambda: catalog(spark, data_dir)
    )
    return serving.audiences_by_author(cells, books, n=50)


def item_knn_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated books per user from a k-NN model with 10 neighbors per book."""
    cells = log_cells(spark, data_dir)
    return scoring.knn_recommendations(
        cells, serving.most_similar_books(cells), ITEMS, n=10
    )


def user_knn_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated books per user based on their 20 most similar users."""
    cells, user_keys = with_keys(log_cells(spark, data_dir), "user_id")
    hubs = find_hubs(cells, USERS)
    edges = add_top_hub_edges(hubs, scoring.neighbor_edges(cells, USERS, hubs), k=20)
    neighbors = similarity.top_k_neighbors(edges, k=20)
    return user_keys.decode(
        scoring.knn_recommendations(cells, neighbors, USERS, n=10), "user_id"
    )


def blend_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 unrated books per user by the mean of the item-based and user-based scores."""
    cells, item_keys = with_keys(log_cells(spark, data_dir), "item_id")
    cells, user_keys = with_keys(cells, "user_id")
    item_edges, user_edges = run_concurrently(
        spark,
        lambda: scoring.neighbor_edges(cells, ITEMS),
        lambda: scoring.neighbor_edges(cells, USERS),
    )
    recs = scoring.blended_recommendations(cells, item_edges, user_edges, n=10)
    return user_keys.decode(item_keys.decode(recs, "item_id"), "user_id")


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each user's top 10 unrated books by the three rated books with the most weight."""
    cells, item_keys = with_keys(log_cells(spark, data_dir), "item_id")
    neighbors = prediction.fit_neighbors(cells, ITEMS)
    recs = scoring.top_scores(
        cells, similarity.symmetrize_pairs(neighbors), ITEMS, n=10, unseen=True
    )
    return item_keys.decode(
        prediction.explain_top_contributors(recs, cells, neighbors, n=3),
        "item_id",
        "source_id",
    )


def popular_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 books with the most raters, the fallback list for cold-start users."""
    return serving.most_rated_books(aggregate_to_cells(clean_log(spark, data_dir)))


def recommendations_with_fallback(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write 10 recommendations per registered reader, padding short lists with popular books."""
    cells = log_cells(spark, data_dir)
    readers = read_table(spark, data_dir, "readers")
    recs = serving.personalized_with_fallback(
        readers, scoring.unseen_top_books(cells, 10), cells, n=10
    )
    result = recs.select("user_id", "position", "item_id", "source", "score")
    return output_folder(spark, output_dir).write("recommendations", result)


def recommendations_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's top 10 unrated catalog books, with title and author for display."""
    cells, item_keys = with_keys(log_cells(spark, data_dir), "item_id")
    books, edges = run_concurrently(
        spark,
        lambda: catalog(spark, data_dir),
        lambda: scoring.neighbor_edges(cells, ITEMS),
    )
    catalog_targets = materialize(
        item_keys.encode(books.selectExpr("item_id AS target"), "target")
    )
    catalog_edges = edges.join(catalog_targets, "target", "left_semi")
    recs = item_keys.decode(
        scoring.top_scores(cells, catalog_edges, ITEMS, n=10, unseen=True), "item_id"
    )
    return recs.join(books, "item_id").select(
        *CELL_KEYS, "score", "rank", "title", "author"
    )


def _load_job_output(output: OutputFolder) -> DataFrame:
    return flatten_lists(output.read("recommendations")).select(
        *CELL_KEYS, "score", "rank"
    )


def _all_candidates(cells: DataFrame, axis: Axis) -> DataFrame:
    hubs = find_hubs(cells, axis)
    return scoring.generate_candidates(
        cells, scoring.neighbor_edges(cells, axis, hubs), axis, hubs
    )


def _all_scores(cells: DataFrame, axis: Axis) -> DataFrame:
    cells, keys = with_keys(cells, axis.id)
    hubs = find_hubs(cells, axis)
    return scoring.scores(
        cells, scoring.neighbor_edges(cells, axis, hubs), axis, hubs, keys
    )
