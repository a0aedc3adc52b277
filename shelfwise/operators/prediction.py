"""Neighborhood-based predictions for target cells, and the ratings that contribute to them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least

from shelfwise.functions.numeric import ratio_or_zero, round_score
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, Axis
from shelfwise.operators.ordered_keys import with_keys
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.scoring import weighted_mean
from shelfwise.operators.similarity import (
    PAIR,
    cosine_similarity,
    count_co_ratings,
    filter_neighbors,
)
from shelfwise.operators.skew import materialize_in_passes, lookup_join, tiled_join
from shelfwise.storage.scratch import materialize


def fit_neighbors(cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute and materialize the neighbor pairs with their ``similarity`` and ``overlap``."""
    neighbors = filter_neighbors(cosine_similarity(cells, axis))
    neighbors = neighbors.select(*PAIR, "similarity", "overlap")
    return materialize_in_passes(neighbors, "id_a", count_co_ratings(cells, axis))


def gather_evidence(
    targets: DataFrame, cells: DataFrame, neighbors: DataFrame, axis: Axis
) -> DataFrame:
    """Return the observed cells that contribute to each distinct target cell's prediction.

    On the item axis these are the user's cells for the book's neighbors, identified by ``source``.
    Joining the user's books to the neighbor pairs is far cheaper than scoring every book.
    """
    observed = cells.select(axis.across, col(axis.id).alias("source"), "n", "total")
    candidates = tiled_join(targets.select(*CELL_KEYS), observed, [axis.across])
    pair_keys = {"id_a": least(axis.id, "source"), "id_b": greatest(axis.id, "source")}
    return candidates.withColumns(pair_keys).join(neighbors, PAIR).drop(*PAIR)


def predict_cells(
    targets: DataFrame, cells: DataFrame, axis: Axis, neighbors: DataFrame | None = None
) -> DataFrame:
    """Return ``prediction`` and ``n_used`` for distinct target cells with contributing ratings.

    If ``neighbors`` is not provided, it is computed from ``cells``.
    """
    if neighbors is None:
        cells, keys = with_keys(cells, axis.id)
        targets = materialize(keys.encode(targets.select(*CELL_KEYS), axis.id))
        return keys.decode(
            predict_cells(targets, cells, axis, fit_neighbors(cells, axis)), axis.id
        )
    return (
        gather_evidence(targets, cells, neighbors, axis)
        .groupBy(*CELL_KEYS)
        .agg(
            round_score(weighted_mean()).alias("prediction"), F.sum("n").alias("n_used")
        )
    )


def with_predictions(ratings: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left-join each rating to its cell's ``prediction``. Duplicate ratings are preserved."""
    return lookup_join(ratings, predictions, CELL_KEYS, "left")


def explain_top_contributors(
    recommendations: DataFrame, cells: DataFrame, neighbors: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` rated books with the largest ``share`` of each recommendation's weight."""
    sources = materialize(
        gather_evidence(
            materialize(recommendations.select(*CELL_KEYS)), cells, neighbors, ITEMS
        ).selectExpr(
            *CELL_KEYS,
            "source AS source_id",
            "similarity * n AS weight",
            "total / n AS source_rating"
        )
    )
    totals = sources.groupBy(*CELL_KEYS).agg(F.sum("weight").alias("all_weight"))
    share = round_score(ratio_or_zero(col("weight"), col("all_weight")))
    shares = lookup_join(sources, totals, CELL_KEYS).withColumn("share", share)
    return top_n_per_group(
        shares, CELL_KEYS, "share", "source_id", n, name="source_rank"
    ).select(*CELL_KEYS, "source_id", "source_rank", "share", "source_rating")
