"""Item-item and user-user similarity queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwise.concurrency import run_concurrently
from shelfwise.functions.numeric import round_score
from shelfwise.operators import approximate, serving, similarity
from shelfwise.operators.hubs import (
    complete_neighbor_lists,
    compute_non_hub_edges,
    find_hubs,
)
from shelfwise.operators.matrix import ITEMS, USERS, Axis, latest_ratings
from shelfwise.operators.similarity import PAIR, with_axis_names
from shelfwise.plans.inputs import clean_log, log_cells
from shelfwise.storage.scratch import materialize

PERCENTILES = (1, 10, 25, 50, 75, 90)


def item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of books rated by the same user, with that user's mean rating of each."""
    return _co_rating_pairs(log_cells(spark, data_dir), ITEMS)


def user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair of users who rated the same book, with each user's mean rating of it."""
    return _co_rating_pairs(log_cells(spark, data_dir), USERS)


def item_first_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first two ratings in arrival order."""
    return with_axis_names(
        similarity.first_pairs(clean_log(spark, data_dir), ITEMS, "seq"), ITEMS
    )


def user_first_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's first two ratings in arrival order."""
    return with_axis_names(
        similarity.first_pairs(clean_log(spark, data_dir), USERS, "seq"), USERS
    )


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity and support for each pair of books with a common rater."""
    similarities = similarity.cosine_similarity(log_cells(spark, data_dir), ITEMS)
    return _format_for_output(similarities, ITEMS, "similarity", "support", "overlap")


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cosine similarity and support for each pair of users with a co-rated book."""
    similarities = similarity.cosine_similarity(log_cells(spark, data_dir), USERS)
    return _format_for_output(similarities, USERS, "similarity", "support", "overlap")


def filter_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book pairs that qualify as neighbors: those with a non-negative cosine."""
    return _format_for_output(
        _neighbors(log_cells(spark, data_dir), ITEMS), ITEMS, "similarity", "support"
    )


def symmetrize_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the book neighbor pairs as an edge table with each pair in both directions."""
    return similarity.symmetrize_pairs(_neighbors(log_cells(spark, data_dir), ITEMS))


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per book with all its neighbors, sorted by descending similarity."""
    return _neighbor_lists(log_cells(spark, data_dir), ITEMS)


def user_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with all their neighbors, sorted by descending similarity."""
    return _neighbor_lists(log_cells(spark, data_dir), USERS)


def similar_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most similar books for each book's page, requiring at least two co-raters."""
    return serving.most_similar_books(log_cells(spark, data_dir)).select(
        col("source").alias("item_id"),
        col("target").alias("neighbor_id"),
        round_score(col("similarity")).alias("similarity"),
        col("overlap").alias("n_raters"),
        "rank",
    )


def item_similarity_recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute book similarities from each user's 20 latest books, so that no user dominates."""
    similarities = similarity.recent_cosine(
        latest_ratings(clean_log(spark, data_dir)), ITEMS, n_recent=20
    )
    return _format_for_output(similarities, ITEMS, "similarity", "overlap")


def item_adjusted_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute adjusted cosine similarity between books, mean-centering each user's ratings."""
    similarities = similarity.adjusted_cosine(
        _load_latest_ratings(spark, data_dir), ITEMS, min_overlap=2
    )
    return _format_for_output(similarities, ITEMS, "similarity", "overlap")


def user_pearson_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlation, which removes rating bias, for users with 3+ co-rated books."""
    correlations = similarity.pearson_correlation(
        _load_latest_ratings(spark, data_dir), USERS, min_overlap=3
    )
    return _format_for_output(
        correlations, USERS, "similarity AS correlation", "overlap"
    )


def approx_item_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find book pairs with a cosine of about 0.5 or more over all users, favoring shared raters."""
    similarities = approximate.estimate_cosine_similarities(
        _load_latest_ratings(spark, data_dir), min_similarity=0.5, max_error=0.095
    )
    return with_axis_names(similarities, ITEMS)


def approx_similar_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of users with at least three books each and Jaccard similarity of 0.4 or more."""
    pairs = approximate.find_similar_users(
        log_cells(spark, data_dir), min_jaccard=0.4, min_books=3
    )
    return with_axis_names(pairs, USERS)


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate similarity percentiles for pairs with overlap >= 2, to pick a pruning threshold."""
    cells = log_cells(spark, data_dir)

    def estimate_quantiles(axis: Axis) -> DataFrame:
        supported_pairs = similarity.supported_similarity(cells, axis, min_overlap=2)
        similarities = supported_pairs.select(
            round_score(col("similarity")).alias("similarity")
        )
        return approximate.estimate_percentiles(
            similarities, "similarity", PERCENTILES
        ).selectExpr(
            f"'{axis.name}' AS axis", "percentile", "n_values AS n_pairs", "similarity"
        )

    items, users = run_concurrently(
        spark, partial(estimate_quantiles, ITEMS), partial(estimate_quantiles, USERS)
    )
    return items.unionByName(users)


def _co_rating_pairs(cells: DataFrame, axis: Axis) -> DataFrame:
    pairs = similarity.co_ratings(cells, axis).selectExpr(
        axis.across,
        *PAIR,
        "total_a / n_a AS rating_a",
        "total_b / n_b AS rating_b",
        "n_a * n_b AS support",
    )
    return with_axis_names(pairs, axis)


def _neighbor_lists(cells: DataFrame, axis: Axis) -> DataFrame:
    if hubs := find_hubs(cells, axis):
        non_hub_lists = similarity.neighbor_lists(
            compute_non_hub_edges(hubs, cells, axis, "support"), axis
        )
        return complete_neighbor_lists(hubs, non_hub_lists, axis)
    return similarity.neighbor_lists(
        similarity.symmetrize_pairs(_neighbors(cells, axis)), axis
    )


def _neighbors(cells: DataFrame, axis: Axis) -> DataFrame:
    neighbors = similarity.filter_neighbors(similarity.cosine_similarity(cells, axis))
    return neighbors.select(*PAIR, "similarity", "support")


def _load_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(latest_ratings(clean_log(spark, data_dir)))


def _format_for_output(pairs: DataFrame, axis: Axis, *value_exprs: str) -> DataFrame:
    return with_axis_names(pairs.selectExpr(*PAIR, *value_exprs), axis)
