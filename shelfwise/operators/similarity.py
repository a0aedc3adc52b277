"""Item-item and user-user similarities over a rating matrix.

A *similarity table* has one row per ``id_a`` and ``id_b``, with their ``similarity``, their
``overlap`` (common raters of two books, or common books of two users) and their ``support``
(number of rating pairs, including repeat ratings). *Edges* are its rows in both directions, from
``source`` to ``target``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    expr,
    inline,
    isnan,
    least,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from shelfwise.functions.numeric import ratio_or_zero, round_score, sum_or_zero
from shelfwise.operators.matrix import CELL_SUM_COLUMNS, Axis, ratings_as_cells
from shelfwise.operators.ranking import top_n_per_group, limit_per_group
from shelfwise.operators.skew import (
    materialize_in_passes,
    lookup_join,
    pairs_within_key,
    restrict,
    tiled_join,
)
from shelfwise.storage.scratch import materialize

PAIR = ["id_a", "id_b"]
SUMS = ["dot", "squares_a", "squares_b", "support", "overlap"]
SIDES = ("_a", "_b")

_MIN_VARIATION = 1e-9


def co_ratings(
    cells: DataFrame, axis: Axis, value_columns: Sequence[str] = CELL_SUM_COLUMNS
) -> DataFrame:
    """Return all cell pairs sharing a user (item axis) or book (user axis), with ``id_a < id_b``.

    The ``value_columns`` of both cells are included with the suffixes ``_a`` and ``_b``. These are
    the non-zero terms of the sparse matrix product behind an exact similarity. Long rating
    histories are split into tiles to bound the number of pairs per task.
    """
    pairs = pairs_within_key(
        _select_pair_side(cells, axis, value_columns), axis.across, SIDES
    )
    return pairs.where(col("id_a") < col("id_b"))


def count_co_ratings(cells: DataFrame, axis: Axis) -> float:
    """Return the number of rows that ``co_ratings`` would produce."""
    group_sizes = cells.groupBy(axis.across).count()
    return group_sizes.agg(
        sum_or_zero(expr("double(count) * (count - 1) / 2"))
    ).first()[0]


def co_ratings_between(left: DataFrame, right: DataFrame, axis: Axis) -> DataFrame:
    """Like ``co_ratings``, with ``id_a`` from ``left`` and any other ``id_b`` from ``right``."""
    sides = [
        _select_pair_side(cells, axis, CELL_SUM_COLUMNS) for cells in (left, right)
    ]
    return tiled_join(*sides, [axis.across], suffixes=SIDES).where(
        col("id_a") != col("id_b")
    )


def co_ratings_for_pairs(pairs: DataFrame, cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute ``co_ratings`` for the given pairs only, without generating any other pairs.

    Each pair is joined to the cells of its lower-degree id first and then looks up the other id,
    so the cost of a pair with a bestseller is bounded by the less popular book's rater count.
    """
    side_cells = _select_pair_side(cells, axis, CELL_SUM_COLUMNS)
    degrees = materialize(side_cells.groupBy("id").count())
    a_has_lower_degree = col("count_a") <= col("count_b")
    oriented_pairs = materialize(
        pairs.select(*PAIR)
        .join(degrees.toDF("id_a", "count_a"), "id_a")
        .join(degrees.toDF("id_b", "count_b"), "id_b")
        .select(
            when(a_has_lower_degree, col("id_a")).otherwise(col("id_b")).alias("id_a"),
            when(a_has_lower_degree, col("id_b")).otherwise(col("id_a")).alias("id_b"),
        )
    )
    cells_a, cells_b = (
        side_cells.withColumnsRenamed(
            {name: name + suffix for name in ("id", *CELL_SUM_COLUMNS)}
        )
        for suffix in SIDES
    )
    return canonicalize_pairs(
        tiled_join(oriented_pairs, cells_a, ["id_a"]).join(
            cells_b, ["id_b", axis.across]
        )
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Swap the sides of co-ratings where needed so that ``id_a`` is the lower id."""
    is_ordered = col("id_a") < col("id_b")
    return pairs.withColumns(
        {
            name
            + suffix: when(is_ordered, col(name + suffix)).otherwise(
                col(name + other_suffix)
            )
            for name in ("id", *CELL_SUM_COLUMNS)
            for suffix, other_suffix in (SIDES, SIDES[::-1])
        }
    )


def first_pairs(ratings: DataFrame, axis: Axis, order: str) -> DataFrame:
    """Pair the first two ratings of each user (item axis) or book (user axis) by unique ``order``.

    ``id_a`` and ``rating_a`` come from the earlier rating. ``id_a`` may equal ``id_b``.
    """
    first_two = limit_per_group(
        _select_pair_side(ratings, axis, ["rating", order]), [axis.across], [order], 2
    )
    pivot_columns = [
        F.max(when(col("rank") == rank, col(name))).alias(name + suffix)
        for name in ("id", "rating")
        for rank, suffix in enumerate(SIDES, start=1)
    ]
    return (
        first_two.groupBy(axis.across)
        .agg(*pivot_columns)
        .where(col("id_b").isNotNull())
    )


def cosine_terms(pairs: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Compute each co-rating's contribution to the ``SUMS`` of its pair.

    Every rating in one cell pairs with every rating in the other. The sums over this cross
    product are derived from the per-cell aggregates.
    """
    return pairs.selectExpr(
        *group_keys,
        *PAIR,
        "total_a * total_b AS dot",
        "squares_a * n_b AS squares_a",
        "squares_b * n_a AS squares_b",
        "bigint(n_a) * n_b AS support",
        "1L AS overlap",
    )


def sum_terms(terms: DataFrame, group_keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate terms, or partial sums of terms, into a similarity table per ``group_keys``."""
    cosine = ratio_or_zero(col("dot"), sqrt(col("squares_a") * col("squares_b")))
    sums = [F.sum(name).alias(name) for name in SUMS if name in terms.columns]
    return terms.groupBy(*group_keys, *PAIR).agg(*sums).withColumn("similarity", cosine)


def cosine_similarity(cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute the cosine similarity table of a rating matrix.

    Norms use only the ratings that two ids have in common, and ratings are not mean-centered.
    """
    return sum_terms(cosine_terms(co_ratings(cells, axis)))


def supported_similarity(cells: DataFrame, axis: Axis, min_overlap: int) -> DataFrame:
    """Compute ``cosine_similarity`` for pairs sharing at least ``min_overlap`` raters or books."""
    similarities = cosine_similarity(
        _filter_by_min_cells(cells, axis, min_overlap), axis
    )
    return similarities.where(col("overlap") >= min_overlap)


def first_pair_similarity(ratings: DataFrame, axis: Axis, order: str) -> DataFrame:
    """Compute a cheap similarity table from ``first_pairs``; (a, b) and (b, a) stay separate."""
    pairs = first_pairs(ratings, axis, order).where(col("id_a") != col("id_b"))
    return sum_terms(_single_rating_terms(pairs))


def adjusted_cosine(ratings: DataFrame, axis: Axis, min_overlap: int) -> DataFrame:
    """Compute cosine similarity after subtracting each rater's mean; null if a side has no variation.

    ``ratings`` must have one rating per user and book.
    """
    means = ratings.groupBy(axis.across).agg(avg("rating").alias("mean"))
    centered = lookup_join(ratings, means, [axis.across]).withColumn(
        "rating", expr("rating - mean")
    )
    pairs = co_ratings(
        _filter_by_min_cells(centered, axis, min_overlap), axis, ["rating"]
    )
    similarities = sum_terms(_single_rating_terms(pairs))
    has_variation = least("squares_a", "squares_b") >= _MIN_VARIATION
    return similarities.where(col("overlap") >= min_overlap).withColumn(
        "similarity", when(has_variation, round_score(col("similarity")))
    )


def recent_cosine(ratings: DataFrame, axis: Axis, n_recent: int) -> DataFrame:
    """Compute cosine similarity from each rater's latest ratings, given one per user and book."""
    recent_ratings = materialize(
        limit_per_group(ratings, [axis.across], [desc("seq")], n_recent)
    )
    return cosine_similarity(ratings_as_cells(recent_ratings), axis)


def pearson_correlation(ratings: DataFrame, axis: Axis, min_overlap: int) -> DataFrame:
    """Compute the Pearson correlation over each pair's co-ratings; null if a side is constant.

    ``ratings`` must have one rating per user and book.
    """
    a, b = col("rating_a"), col("rating_b")
    has_variation = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = try_divide(covar_pop(a, b), sqrt(var_pop(a) * var_pop(b)))
    return (
        co_ratings(_filter_by_min_cells(ratings, axis, min_overlap), axis, ["rating"])
        .groupBy(*PAIR)
        .agg(
            when(has_variation, correlation).alias("similarity"),
            count("*").alias("overlap"),
        )
        .where(col("overlap") >= min_overlap)
        .withColumn("similarity", round_score(col("similarity")))
    )


def filter_neighbors(
    similarities: DataFrame, min_similarity: float = 0.0, min_overlap: int = 1
) -> DataFrame:
    """Keep pairs that meet the thresholds, dropping NaN, which Spark sorts above every number."""
    neighbors = similarities.where(
        (col("similarity") >= min_similarity) & ~isnan("similarity")
    )
    return (
        neighbors.where(col("overlap") >= min_overlap) if min_overlap > 1 else neighbors
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Convert pairs to edges in a single pass; a union would compute the input twice."""
    directions = [
        struct(col(source).alias("source"), col(target).alias("target"))
        for source, target in (PAIR, PAIR[::-1])
    ]
    return pairs.select(inline(array(*directions)), *pairs.drop(*PAIR).columns)


def neighbor_pairs(similarities: DataFrame, n_co_ratings: float = 0) -> DataFrame:
    """Materialize the neighbor pairs and their similarity, since scoring reads them repeatedly.

    When ``n_co_ratings`` is very large, the table is computed in multiple passes.
    """
    return materialize_in_passes(
        filter_neighbors(similarities).select(*PAIR, "similarity"), "id_a", n_co_ratings
    )


def edges_from_sources(sources: DataFrame, cells: DataFrame, axis: Axis) -> DataFrame:
    """Build only the outgoing neighbor edges of the ids in ``sources``."""
    source_cells = materialize(restrict(cells, sources, axis.id))
    similarities = sum_terms(
        cosine_terms(co_ratings_between(source_cells, cells, axis))
    )
    return neighbor_pairs(similarities).toDF("source", "target", "similarity")


def top_k_neighbors(edges: DataFrame, k: int) -> DataFrame:
    """Return each source's ``k`` most similar targets, with their ``rank``."""
    return top_n_per_group(
        edges, ["source"], round_score(col("similarity")), "target", k
    )


def neighbor_lists(edges: DataFrame, axis: Axis) -> DataFrame:
    """Collect each id's ``neighbors`` into one array, sorted by descending similarity."""
    entries = edges.select(
        col("source").alias(axis.id),
        struct(
            round_score(col("similarity")).alias("similarity"),
            col("target").alias(axis.id),
            "support",
        ).alias("entry"),
    )
    return entries.groupBy(axis.id).agg(
        count("*").cast("int").alias("n_neighbors"),
        sort_array(collect_list("entry"), asc=False).alias("neighbors"),
    )


def with_axis_names(similarities: DataFrame, axis: Axis) -> DataFrame:
    """Rename columns for output, e.g. ``id_a`` to ``item_a`` and ``overlap`` to ``n_raters``."""
    column_mapping = {
        "id_a": f"{axis.name}_a",
        "id_b": f"{axis.name}_b",
        "overlap": axis.count_name,
    }
    return similarities.withColumnsRenamed(column_mapping)


def _filter_by_min_cells(cells: DataFrame, axis: Axis, min_overlap: int) -> DataFrame:
    """Prune ids with too few cells to reach ``min_overlap`` before generating pairs."""
    eligible_ids = cells.groupBy(axis.id).count().where(col("count") >= min_overlap)
    return lookup_join(cells, eligible_ids.select(axis.id), [axis.id], "left_semi")


def _select_pair_side(
    df: DataFrame, axis: Axis, value_columns: Sequence[str]
) -> DataFrame:
    return df.select(axis.across, col(axis.id).alias("id"), *value_columns)


def _single_rating_terms(pairs: DataFrame) -> DataFrame:
    """Compute ``cosine_terms`` for pairs of individual ratings."""
    return pairs.selectExpr(
        *PAIR,
        "rating_a * rating_b AS dot",
        "rating_a * rating_a AS squares_a",
        "rating_b * rating_b AS squares_b",
        "1L AS support",
        "1L AS overlap",
    )
