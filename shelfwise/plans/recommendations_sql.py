"""DuckDB reference SQL for the queries in ``recommendations``."""

from shelfwise.operators.matrix import ITEMS, USERS, Axis
from shelfwise.plans.inputs_sql import (
    CATALOG,
    LOG,
    TRAIN_LINES,
    neighbor_edges,
    first_pair_edges,
    scores,
    top_n,
    unrated,
    unseen_recommendations,
    where,
)

_NESTED_RECOMMENDATIONS = (
    "list(struct_pack(score, item_id) ORDER BY score DESC, item_id DESC)"
)


def _top_fifty(ratings_sql: str, edges_sql: str, axis: Axis) -> str:
    return f"SELECT * FROM {top_n(scores(ratings_sql, edges_sql, axis), axis, 50)}"


def _candidates(axis: Axis) -> str:
    return f"""
        SELECT user_id, item_id, source, similarity, n, total FROM (
            SELECT c.{axis.across}, target AS {axis.id}, source, similarity, n, total
            FROM (
                SELECT user_id, item_id, count(*) AS n, sum(rating) AS total FROM {LOG} GROUP BY ALL
            ) c JOIN {neighbor_edges(LOG, axis)} e ON c.{axis.id} = e.source
        )
    """


def _all_scores(axis: Axis) -> str:
    scores_sql = scores(LOG, neighbor_edges(LOG, axis), axis)
    return f"SELECT user_id, item_id, score FROM {scores_sql}"


def _unrated_scores(axis: Axis) -> str:
    return unrated(scores(LOG, neighbor_edges(LOG, axis), axis), LOG)


def _knn_recommendations(edges_sql: str, axis: Axis, k: int) -> str:
    top_k_edges_sql = f"""(
        SELECT * FROM {edges_sql} QUALIFY row_number() OVER (
            PARTITION BY target ORDER BY round(similarity, 9) DESC, source DESC) <= {k}
    )"""
    scores_sql = unrated(scores(LOG, top_k_edges_sql, axis), LOG)
    return f"SELECT * FROM {top_n(scores_sql, ITEMS, 10, 'user_id, item_id, score, n_neighbors')}"


ITEM_CF = _top_fifty(TRAIN_LINES, neighbor_edges(TRAIN_LINES, ITEMS), ITEMS)

ITEM_CF_FIRST_PAIR = _top_fifty(
    TRAIN_LINES, first_pair_edges(TRAIN_LINES, ITEMS, "line_no"), ITEMS
)

USER_CF = _top_fifty(TRAIN_LINES, neighbor_edges(TRAIN_LINES, USERS), USERS)

USER_CF_FIRST_PAIR = _top_fifty(
    TRAIN_LINES, first_pair_edges(TRAIN_LINES, USERS, "line_no"), USERS
)

PUBLISH_RECOMMENDATION_LISTS = f"""
    SELECT 'item' AS method, user_id, count(item_id)::INT AS n_books,
           coalesce({_NESTED_RECOMMENDATIONS} FILTER (item_id IS NOT NULL), []) AS recommendations
    FROM (SELECT DISTINCT user_id FROM {TRAIN_LINES}) u LEFT JOIN ({ITEM_CF_FIRST_PAIR}) l
        USING (user_id)
    GROUP BY user_id
    UNION ALL
    SELECT 'user', user_id, count(*)::INT, {_NESTED_RECOMMENDATIONS} FROM ({USER_CF_FIRST_PAIR}) GROUP BY user_id
"""

ITEM_CANDIDATES = _candidates(ITEMS)

USER_CANDIDATES = _candidates(USERS)

ITEM_BASED_SCORES = _all_scores(ITEMS)

USER_BASED_SCORES = _all_scores(USERS)

TOP_ITEMS_PER_USER = _top_fifty(LOG, neighbor_edges(LOG, ITEMS), ITEMS)

TOP_USERS_PER_ITEM = _top_fifty(LOG, neighbor_edges(LOG, USERS), USERS)

REGROUP_BY_USER = f"""
    SELECT user_id, {_NESTED_RECOMMENDATIONS} AS recommendations
    FROM ({TOP_USERS_PER_ITEM}) GROUP BY user_id
"""

ITEM_CF_UNSEEN = f"SELECT * FROM {unseen_recommendations(LOG, 50)}"

ITEM_CF_FOR_REQUESTS = f"""
    SELECT * FROM {unseen_recommendations(LOG, 20)} l
    JOIN (SELECT user_id, count(DISTINCT request_id) AS n_requests FROM rec_requests GROUP BY 1) r
        USING (user_id)
"""

FEATURED_BOOK_AUDIENCES = f"""
    SELECT item_id, user_id, campaign, score, rank
    FROM {top_n(_unrated_scores(USERS), USERS, 50)} l JOIN featured_books USING (item_id)
"""

NEW_BOOK_AUDIENCES = f"""
    WITH books AS {CATALOG}, r AS {LOG}, scored AS (
        SELECT unrated.item_id, user_id, author, round(avg(rating), 9) AS score,
               count(DISTINCT r.item_id) AS n_books
        FROM (FROM books ANTI JOIN r USING (item_id)) unrated
        JOIN books rated USING (author) JOIN r ON r.item_id = rated.item_id
        GROUP BY 1, 2, 3
    )
    SELECT * FROM {top_n("scored", USERS, 50, "*")}
"""

ITEM_KNN_RECOMMENDATIONS = _knn_recommendations(
    where(neighbor_edges(LOG, ITEMS), "overlap >= 2"), ITEMS, 10
)

USER_KNN_RECOMMENDATIONS = _knn_recommendations(neighbor_edges(LOG, USERS), USERS, 20)

_BLENDED_SCORES = f"""(
    WITH r AS {LOG}, by_items AS (
        SELECT user_id, target AS item_id,
               coalesce(sum(similarity * rating) / nullif(sum(similarity), 0), 0) AS x
        FROM r JOIN {neighbor_edges(LOG, ITEMS)} e ON source = r.item_id GROUP BY 1, 2
    ), by_users AS (
        SELECT target AS user_id, item_id,
               coalesce(sum(similarity * rating) / nullif(sum(similarity), 0), 0) AS y
        FROM r JOIN {neighbor_edges(LOG, USERS)} e ON source = r.user_id GROUP BY 1, 2
    )
    SELECT user_id, item_id, round(x, 9) AS item_score, round(y, 9) AS user_score,
           round(coalesce((x + y) / 2, x, y), 9) AS score
    FROM by_items FULL JOIN by_users USING (user_id, item_id)
)"""

BLEND_RECOMMENDATIONS = (
    f"SELECT * FROM {top_n(unrated(_BLENDED_SCORES, LOG), ITEMS, 10, '*')}"
)

EXPLAIN_RECOMMENDATIONS = f"""
    WITH sources AS (
        SELECT l.user_id, l.item_id, source AS source_id, sum(similarity) AS weight,
               avg(rating) AS source_rating
        FROM {unseen_recommendations(LOG, 10)} l JOIN {LOG} r ON r.user_id = l.user_id
        JOIN {neighbor_edges(LOG, ITEMS)} e ON e.source = r.item_id AND e.target = l.item_id
        GROUP BY 1, 2, 3
    ), shares AS (
        SELECT *, round(coalesce(
            weight / nullif(sum(weight) OVER (PARTITION BY user_id, item_id), 0), 0), 9) AS share
        FROM sources
    )
    SELECT user_id, item_id, source_id,
           row_number() OVER (
               PARTITION BY user_id, item_id ORDER BY share DESC, source_id DESC
           )::INT AS source_rank,
           share, source_rating
    FROM shares QUALIFY source_rank <= 3
"""

POPULAR_BOOKS = f"""
    SELECT item_id, count(*) AS n_raters, sum(n)::BIGINT AS n_ratings, avg(mean) AS mean_rating,
           row_number() OVER (ORDER BY count(*) DESC, item_id DESC)::INT AS rank
    FROM (SELECT user_id, item_id, count(*) AS n, avg(rating) AS mean FROM {LOG} GROUP BY ALL)
    GROUP BY item_id QUALIFY rank <= 50
"""

RECOMMENDATIONS_WITH_FALLBACK = f"""
    WITH personal AS {unseen_recommendations(LOG, 50)}, offers AS (
        SELECT user_id, item_id, 'personal' AS source, score, rank
        FROM personal JOIN readers USING (user_id)
        UNION ALL
        SELECT user_id, item_id, 'popular', NULL, 1000 + rank
        FROM (SELECT user_id, item_id, rank FROM readers, ({POPULAR_BOOKS})) p
        ANTI JOIN {LOG} r USING (user_id, item_id) ANTI JOIN personal USING (user_id, item_id)
    )
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY rank)::INT AS position,
           item_id, source, score
    FROM offers QUALIFY position <= 10
"""

_CATALOG_SCORES = where(
    _unrated_scores(ITEMS), f"item_id IN (SELECT item_id FROM {CATALOG})"
)

RECOMMENDATIONS_WITH_TITLES = f"""
    SELECT l.*, title, author
    FROM {top_n(_CATALOG_SCORES, ITEMS, 10)} l JOIN {CATALOG} c USING (item_id)
"""
