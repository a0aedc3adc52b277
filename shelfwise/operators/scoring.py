"""Neighborhood-based scoring and top-N recommendations.

On the item axis, a user's score for a book is the similarity-weighted mean of their ratings of
its neighbors, and lists are ranked per user. On the user axis it is the weighted mean of their
neighbors' ratings of the book, and lists are ranked per book.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    expr,
    inline,
    struct,
)

from shelfwise.functions.hashing import hash_bucket
from shelfwise.functions.numeric import ratio_or_zero, round_score
from shelfwise.operators.block_scoring import (
    ScoringPaths,
    all_weighted_means,
    top_weighted_means,
)
from shelfwise.operators.hubs import (
    UNLINKED,
    Hubs,
    compute_non_hub_edges,
    find_hubs,
    get_listed_members,
    with_hub_links,
)
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, Axis
from shelfwise.operators.ordered_keys import OrderedKeys, with_keys
from shelfwise.operators.packed_cosines import build_packed_neighbors
from shelfwise.operators.similarity import (
    symmetrize_pairs,
    cosine_similarity,
    count_co_ratings,
    edges_from_sources,
    first_pair_similarity,
    neighbor_pairs,
)
from shelfwise.operators.skew import lookup_join, restrict, task_count, tiled_join
from shelfwise.storage.scratch import materialize

# Approximate number of a hub member's cells that share one replica of its links.
_CELLS_PER_COPY = 64
_HUB_PATHS_PER_TASK = 50_000_000


def neighbor_edges(cells: DataFrame, axis: Axis, hubs: Hubs | None = None) -> DataFrame:
    """Build the full model for an axis: edges for every id pair with non-negative similarity.

    With ``hubs``, the edges they imply are omitted, so scoring must use the same hubs.
    """
    if hubs:
        return compute_non_hub_edges(hubs, cells, axis)
    return symmetrize_pairs(
        neighbor_pairs(cosine_similarity(cells, axis), count_co_ratings(cells, axis))
    )


def first_pair_edges(ratings: DataFrame, axis: Axis, order: str) -> DataFrame:
    """Build a much sparser model from first pairs. A pair seen in both orders is linked twice."""
    return symmetrize_pairs(neighbor_pairs(first_pair_similarity(ratings, axis, order)))


def weighted_mean() -> Column:
    """Return an aggregate expression for the mean rating of cells, weighted by ``similarity``."""
    return ratio_or_zero(expr("sum(similarity * total)"), expr("sum(similarity * n)"))


def generate_candidates(
    cells: DataFrame, edges: DataFrame, axis: Axis, hubs: Hubs | None = None
) -> DataFrame:
    """Join cells to their outgoing edges, returning one row per cell and edge.

    ``user_id`` and ``item_id`` identify the cell being scored; ``source`` is the neighbor whose
    ratings are aggregated in ``n`` and ``total``.
    """
    source_cells = cells.select(axis.across, col(axis.id).alias("source"), "n", "total")
    links = edges.select("source", col("target").alias(axis.id), "similarity")
    paths = tiled_join(source_cells, links, ["source"])
    if hubs:
        paths = paths.where(col("similarity") != UNLINKED)
        paths = paths.unionByName(
            _expand_hub_candidates(source_cells, edges, axis, hubs)
        )
    return paths.select(*CELL_KEYS, "source", "similarity", "n", "total")


def avg_paths_per_cell(cells: DataFrame, edges: DataFrame, axis: Axis) -> float:
    """Return the average number of rows that ``generate_candidates`` produces per cell."""
    cell_counts = cells.groupBy(axis.id).count().toDF("source", "size")
    degrees = cell_counts.join(edges.groupBy("source").count(), "source", "left")
    return degrees.agg(
        ratio_or_zero(expr("sum(double(size) * count)"), F.sum("size"))
    ).first()[0]


def scores(
    cells: DataFrame,
    edges: DataFrame,
    axis: Axis,
    hubs: Hubs | None = None,
    keys: OrderedKeys | None = None,
) -> DataFrame:
    """Compute every ``score`` the edges yield. For the top N of a dense model, use ``top_scores``.

    A dense model should be built on ``keys``. Its paths are then aggregated in blocks instead of
    being shuffled, and the keys are decoded to the original ids in the result.
    """
    if keys:
        means = all_weighted_means(_paths_via_cells(cells, edges, axis), keys, hubs)
        return means.toDF(axis.across, axis.id, "score").select(*CELL_KEYS, "score")
    score = round_score(weighted_mean()).alias("score")
    return generate_candidates(cells, edges, axis, hubs).groupBy(*CELL_KEYS).agg(score)


def top_scores(
    cells: DataFrame,
    edges: DataFrame,
    axis: Axis,
    n: int,
    unseen: bool = False,
    hubs: Hubs | None = None,
) -> DataFrame:
    """Return the top ``n`` ``scores`` per list with ``rank``; ``unseen`` excludes rated cells."""
    return _rank_top_scores(
        cells, _paths_via_cells(cells, edges, axis), axis, n, unseen, hubs
    )


def full_model_top_scores(
    cells: DataFrame, axis: Axis, n: int, unseen: bool = False
) -> DataFrame:
    """Compute ``top_scores`` over all ``neighbor_edges``, with ids encoded as keys internally."""
    cells, keys = with_keys(cells, axis.id)
    hubs = find_hubs(cells, axis)
    paths = ScoringPaths(
        _cells_by_owner(cells, axis),
        build_packed_neighbors(cells, axis, hubs),
        packed=True,
    )
    return keys.decode_in_place(
        _rank_top_scores(cells, paths, axis, n, unseen, hubs), axis.id
    )


def unseen_top_books(cells: DataFrame, n: int) -> DataFrame:
    """Return each user's top ``n`` unrated books under the full item-based model."""
    return full_model_top_scores(cells, ITEMS, n, unseen=True)


def unseen_top_scores_for(
    owners: DataFrame, cells: DataFrame, axis: Axis, n: int
) -> DataFrame:
    """Return the top ``n`` unrated cells for the given users (item axis) or books (user axis).

    Only the outgoing edges of their cells are built, but similarities use all ratings, so the
    result matches the full model.
    """
    cells, keys = with_keys(cells, axis.id)
    owner_cells = materialize(restrict(cells, owners, axis.across))
    return keys.decode(
        top_scores(
            owner_cells,
            edges_from_sources(owner_cells, cells, axis),
            axis,
            n,
            unseen=True,
        ),
        axis.id,
    )


def knn_recommendations(
    cells: DataFrame, knn_edges: DataFrame, axis: Axis, n: int
) -> DataFrame:
    """Return each user's top ``n`` unrated books, scoring each id from its nearest neighbors."""
    reversed_edges = materialize(
        knn_edges.selectExpr("target AS source", "source AS target", "similarity")
    )
    paths = (
        _paths_via_cells(cells, reversed_edges, ITEMS)
        if axis == ITEMS
        else _paths_via_users(cells, reversed_edges)
    )
    return top_weighted_means(
        {"mean": paths}, n, exclude=_rated_pairs(cells, ITEMS)
    ).selectExpr(
        "owner AS user_id",
        "candidate AS item_id",
        "score",
        "n_paths AS n_neighbors",
        "rank",
    )


def blended_recommendations(
    cells: DataFrame, item_edges: DataFrame, user_edges: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` unrated books by the mean of ``item_score`` and ``user_score``."""
    models = {
        "item_score": _paths_via_cells(cells, item_edges, ITEMS),
        "user_score": _paths_via_users(cells, user_edges),
    }
    top_n = top_weighted_means(models, n, exclude=_rated_pairs(cells, ITEMS))
    return top_n.withColumnsRenamed({"owner": "user_id", "candidate": "item_id"}).drop(
        "n_paths"
    )


def _rank_top_scores(
    cells: DataFrame,
    paths: ScoringPaths,
    axis: Axis,
    n: int,
    unseen: bool,
    hubs: Hubs | None,
) -> DataFrame:
    exclude = _rated_pairs(cells, axis) if unseen else None
    top_n = top_weighted_means({"mean": paths}, n, exclude, hubs)
    renamed = top_n.withColumnsRenamed({"owner": axis.across, "candidate": axis.id})
    return renamed.select(*CELL_KEYS, "score", "rank")


def _expand_hub_candidates(
    source_cells: DataFrame, edges: DataFrame, axis: Axis, hubs: Hubs
) -> DataFrame:
    """Generate the hub candidates that have no explicit edge, exploding after the last shuffle."""
    member_cells = materialize(
        source_cells.join(broadcast(hubs.members.toDF("source")), "source", "left_semi")
    )
    with_counts = lookup_join(
        member_cells, member_cells.groupBy("source").count(), ["source"]
    )
    salt = hash_bucket(ceil(col("count") / _CELLS_PER_COPY), axis.across).alias("copy")
    cells = collect_list(struct(axis.across, "n", "total")).alias("cells")
    groups = (
        with_counts.groupBy("source", salt)
        .agg(cells)
        .join(get_listed_members(hubs, edges), "source")
    )
    n_paths = member_cells.count() * max(hubs.sizes.values())
    n_tasks = task_count(member_cells.sparkSession, n_paths / _HUB_PATHS_PER_TASK)
    with_links = with_hub_links(hubs, groups.repartition(n_tasks, "source", "copy"))
    exploded_cells = with_links.select("source", "links", inline("cells"))
    return exploded_cells.select(*source_cells.columns, inline("links")).drop("support")


def _cells_by_owner(cells: DataFrame, axis: Axis) -> DataFrame:
    return cells.selectExpr(
        f"{axis.across} AS owner", f"{axis.id} AS via", "total", "n AS weight"
    )


def _paths_via_cells(cells: DataFrame, edges: DataFrame, axis: Axis) -> ScoringPaths:
    return ScoringPaths(
        _cells_by_owner(cells, axis),
        edges.selectExpr(
            "source AS via",
            "target AS candidate",
            "similarity AS total",
            "similarity AS weight",
        ),
    )


def _paths_via_users(cells: DataFrame, user_edges: DataFrame) -> ScoringPaths:
    """Build user-based scoring paths, keyed by user: user -> neighbor -> neighbor's books."""
    return ScoringPaths(
        user_edges.selectExpr(
            "target AS owner",
            "source AS via",
            "similarity AS total",
            "similarity AS weight",
        ),
        cells.selectExpr(
            "user_id AS via", "item_id AS candidate", "total", "n AS weight"
        ),
    )


def _rated_pairs(cells: DataFrame, axis: Axis) -> DataFrame:
    return cells.selectExpr(f"{axis.across} AS owner", f"{axis.id} AS candidate")
