"""DuckDB SQL equivalents of the ``updates`` queries, fully recomputing the old and new state."""

from shelfwise.operators.matrix import ITEMS
from shelfwise.plans.inputs_sql import (
    FEED,
    LOG,
    cosine_similarities,
    unseen_recommendations,
)

_LOG_EVENTS = f"""
    SELECT user_id, item_id, rating, false AS deleted, rated_at AS updated_at, seq AS event_id,
           'ratings' AS source
    FROM {LOG}
"""


def _current_ratings(events: str) -> str:
    return f"""
        SELECT user_id, item_id, rating, updated_at, source FROM ({events})
        QUALIFY NOT deleted AND 1 = row_number() OVER (
            PARTITION BY user_id, item_id
            ORDER BY updated_at DESC NULLS LAST, source = 'ratings', event_id DESC)
    """


MERGE_RATING_CHANGES = _current_ratings(
    f"{_LOG_EVENTS} UNION ALL SELECT *, 'rating_changes' FROM {FEED}"
)

_STATE_CTES = f"""
    old_state AS (SELECT user_id, item_id, rating FROM ({_current_ratings(_LOG_EVENTS)})),
    new_state AS (SELECT user_id, item_id, rating FROM ({MERGE_RATING_CHANGES}))
"""

UPDATE_ITEM_SIMILARITY = f"""
    WITH {_STATE_CTES}, both_states AS (
        SELECT user_id, item_id, o.rating AS was, n.rating AS now
        FROM old_state o FULL JOIN new_state n USING (user_id, item_id)
    ), touched AS (
        SELECT DISTINCT a.item_id AS source, b.item_id AS target
        FROM both_states a JOIN both_states b ON a.user_id = b.user_id AND a.item_id < b.item_id
        WHERE coalesce(a.was + b.was, a.now + b.now) IS NOT NULL
          AND (a.was IS DISTINCT FROM a.now OR b.was IS DISTINCT FROM b.now)
    )
    SELECT source AS item_a, target AS item_b,
           o.similarity AS old_similarity, n.similarity AS new_similarity,
           coalesce(o.support, 0) AS old_support, coalesce(n.support, 0) AS new_support
    FROM touched
    LEFT JOIN {cosine_similarities("(FROM old_state)", ITEMS)} o USING (source, target)
    LEFT JOIN {cosine_similarities("(FROM new_state)", ITEMS)} n USING (source, target)
"""

REFRESH_RECOMMENDATIONS = f"""
    WITH {_STATE_CTES}
    SELECT user_id, item_id,
           CASE WHEN o.rank IS NULL THEN 'added' WHEN n.rank IS NULL THEN 'removed'
                ELSE 'moved' END AS change,
           o.rank AS old_rank, n.rank AS new_rank, n.score AS new_score
    FROM {unseen_recommendations("(FROM old_state)", 10)} o
    FULL JOIN {unseen_recommendations("(FROM new_state)", 10)} n USING (user_id, item_id)
    WHERE o.rank IS DISTINCT FROM n.rank
"""
