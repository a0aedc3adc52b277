"""DuckDB SQL equivalents of the queries in ``similarities``."""

from shelfwise.operators.matrix import ITEMS, USERS, Axis
from shelfwise.plans.inputs_sql import (
    LATEST,
    LOG,
    cosine_similarities,
    neighbor_edges,
    first_pairs,
)


def _co_rating_pairs(axis: Axis) -> str:
    return f"""
        SELECT a.{axis.across}, a.{axis.id} AS {axis.name}_a, b.{axis.id} AS {axis.name}_b,
               avg(a.rating) AS rating_a, avg(b.rating) AS rating_b, count(*) AS support
        FROM {LOG} a JOIN {LOG} b ON a.{axis.across} = b.{axis.across} AND a.{axis.id} < b.{axis.id}
        GROUP BY ALL
    """


def _first_pair(axis: Axis) -> str:
    return f"""
        SELECT {axis.across}, id_a AS {axis.name}_a, id_b AS {axis.name}_b, rating_a, rating_b
        FROM {first_pairs(LOG, axis, "seq")}
    """


def _unique_pairs(edges: str, axis: Axis, value_columns: str) -> str:
    return f"""
        SELECT source AS {axis.name}_a, target AS {axis.name}_b, {value_columns}
        FROM {edges} WHERE source < target
    """


def _neighbor_lists(axis: Axis) -> str:
    return f"""
        SELECT source AS {axis.id}, count(*)::INT AS n_neighbors,
               list(struct_pack(similarity := round(similarity, 9), {axis.id} := target, support)
                    ORDER BY round(similarity, 9) DESC, target DESC) AS neighbors
        FROM {neighbor_edges(LOG, axis)} GROUP BY source
    """


ITEM_PAIRS = _co_rating_pairs(ITEMS)

USER_PAIRS = _co_rating_pairs(USERS)

ITEM_FIRST_PAIR = _first_pair(ITEMS)

USER_FIRST_PAIR = _first_pair(USERS)

ITEM_SIMILARITY = _unique_pairs(
    cosine_similarities(LOG, ITEMS), ITEMS, "similarity, support, overlap AS n_raters"
)

USER_SIMILARITY = _unique_pairs(
    cosine_similarities(LOG, USERS), USERS, "similarity, support, overlap AS n_books"
)

FILTER_SIMILARITY = _unique_pairs(
    neighbor_edges(LOG, ITEMS), ITEMS, "similarity, support"
)

SYMMETRIZE_SIMILARITY = (
    f"SELECT source, target, similarity, support FROM {neighbor_edges(LOG, ITEMS)}"
)

ITEM_NEIGHBORS = _neighbor_lists(ITEMS)

USER_NEIGHBORS = _neighbor_lists(USERS)

SIMILAR_BOOKS = f"""
    SELECT source AS item_id, target AS neighbor_id, round(e.similarity, 9) AS similarity,
           overlap AS n_raters,
           row_number() OVER (
               PARTITION BY source ORDER BY round(e.similarity, 9) DESC, target DESC)::INT AS rank
    FROM {neighbor_edges(LOG, ITEMS)} e WHERE overlap >= 2 QUALIFY rank <= 10
"""

_RECENT_RATINGS = f"""(
    SELECT * FROM {LATEST} QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) <= 20
)"""

ITEM_SIMILARITY_RECENT_HISTORY = _unique_pairs(
    cosine_similarities(_RECENT_RATINGS, ITEMS),
    ITEMS,
    "similarity, overlap AS n_raters",
)

ITEM_ADJUSTED_COSINE = f"""
    WITH centered AS (
        SELECT user_id, item_id, rating - avg(rating) OVER (PARTITION BY user_id) AS x FROM {LATEST}
    )
    SELECT a.item_id AS item_a, b.item_id AS item_b,
           CASE WHEN least(sum(a.x * a.x), sum(b.x * b.x)) >= 1e-9
                THEN round(sum(a.x * b.x) / sqrt(sum(a.x * a.x) * sum(b.x * b.x)), 9) + 0
           END AS similarity,
           count(*) AS n_raters
    FROM centered a JOIN centered b ON a.user_id = b.user_id AND a.item_id < b.item_id
    GROUP BY 1, 2 HAVING count(*) >= 2
"""

USER_PEARSON_SIMILARITY = f"""
    SELECT a.user_id AS user_a, b.user_id AS user_b,
           CASE WHEN count(DISTINCT a.rating) > 1 AND count(DISTINCT b.rating) > 1
                THEN round(corr(a.rating, b.rating), 9) + 0 END AS correlation,
           count(*) AS n_books
    FROM {LATEST} a JOIN {LATEST} b ON a.item_id = b.item_id AND a.user_id < b.user_id
    GROUP BY 1, 2 HAVING count(*) >= 3
"""
