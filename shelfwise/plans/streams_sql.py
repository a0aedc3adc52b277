"""DuckDB SQL equivalents of the final results of the queries in ``streams``."""

from shelfwise.operators.matrix import ITEMS
from shelfwise.plans.inputs_sql import (
    ACCEPTED_LINES,
    FEED,
    LINES,
    LOG,
    predictions,
    split,
    where,
)
from shelfwise.plans.recommendations_sql import POPULAR_BOOKS
from shelfwise.plans.similarities_sql import ITEM_SIMILARITY, SIMILAR_BOOKS

STREAM_INGEST_RATINGS = f"""
    SELECT line_no, file_name, status, a.user_id, a.item_id, a.rating, split
    FROM {LINES} l LEFT JOIN {split(ACCEPTED_LINES)} a USING (line_no)
"""

STREAM_CURRENT_RATINGS = f"""
    SELECT * FROM {FEED} QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id, item_id ORDER BY changed_at DESC NULLS LAST, change_id DESC)
"""

STREAM_BOOK_STATS = f"""
    SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
           avg(rating) AS mean_rating, max(rated_at) AS last_rated_at
    FROM (SELECT DISTINCT user_id, item_id, rating, rated_at FROM {LOG}) GROUP BY item_id
"""

STREAM_TRENDING_BOOKS = f"""
    SELECT window_start, item_id, count(DISTINCT user_id) AS n_raters,
           row_number() OVER (
               PARTITION BY window_start ORDER BY n_raters DESC, item_id DESC)::INT AS rank
    FROM (
        SELECT *, to_timestamp((floor(epoch(rated_at) / 86400) - days) * 86400) AS window_start
        FROM {LOG} r, range(7) earlier(days) WHERE rated_at IS NOT NULL
    ) GROUP BY window_start, item_id QUALIFY rank <= 10
"""

STREAM_ITEM_SIMILARITY = (
    f"SELECT item_a, item_b, similarity, support FROM ({ITEM_SIMILARITY})"
)

STREAM_SERVE_REQUESTS = f"""
    WITH asked AS (
        SELECT DISTINCT request_id, user_id, item_id AS on_screen FROM rec_requests
    ), offers AS (
        SELECT asked.*, neighbor_id AS item_id, rank
        FROM asked JOIN ({SIMILAR_BOOKS}) s ON s.item_id = on_screen
        UNION ALL SELECT asked.*, item_id, 1000 + rank FROM asked, ({POPULAR_BOOKS})
    )
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY min(rank))::INT AS position,
           item_id, if(min(rank) < 1000, 'similar', 'popular') AS source
    FROM offers ANTI JOIN {LOG} r USING (user_id, item_id)
    WHERE item_id IS DISTINCT FROM on_screen
    GROUP BY request_id, item_id QUALIFY position <= 5
"""

STREAM_ERROR_MONITOR = f"""
    SELECT make_timestamp(epoch_us(changed_at))::DATE AS day, count(*) AS n_ratings,
           count(prediction) AS n_predicted, avg(abs(prediction - rating)) AS mae
    FROM {predictions(where(FEED, "NOT deleted AND changed_at IS NOT NULL"), LOG, ITEMS)}
    GROUP BY 1
"""
