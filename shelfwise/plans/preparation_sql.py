"""DuckDB reference SQL for the queries in ``preparation``."""

from shelfwise.operators.matrix import ITEMS, USERS, Axis
from shelfwise.plans.inputs_sql import ACCEPTED_LINES, CATALOG, LINES, LOG, split


def _histories(axis: Axis, output_col: str) -> str:
    return f"""
        SELECT {axis.id}, sum(times)::BIGINT AS n_ratings,
               count(DISTINCT {axis.across}) AS {axis.count_name},
               list(struct_pack({axis.across}, rating, times) ORDER BY {axis.across}, rating)
                   AS {output_col}
        FROM (SELECT user_id, item_id, rating, count(*) AS times FROM {LOG} GROUP BY ALL)
        GROUP BY {axis.id}
    """


INGEST_RATINGS = f"SELECT * FROM {ACCEPTED_LINES}"

RATING_FILE_AUDIT = f"""
    SELECT file_name, count(*) AS n_lines,
           count(*) FILTER (status = 'header') AS n_headers,
           count(*) FILTER (status = 'rejected') AS n_rejected,
           count(*) FILTER (accepted) AS n_accepted,
           count(*) FILTER (accepted AND plain) AS n_plain,
           count(*) FILTER (accepted AND repair = 'zero') AS n_zero,
           count(*) FILTER (accepted AND repair = 'unreadable') AS n_unreadable,
           count(*) FILTER (accepted AND (rating < 1 OR rating > 10)) AS n_out_of_range,
           count(*) FILTER (accepted AND line_no > first_line) AS n_repeats
    FROM (
        SELECT *, status = 'accepted' AS accepted,
               min(line_no) OVER (PARTITION BY status, user_id, item_id) AS first_line
        FROM {LINES}
    ) GROUP BY file_name
"""

INGEST_CATALOG = f"SELECT * FROM {CATALOG}"

CLEAN_RATINGS = f"SELECT * FROM {LOG}"

SPLIT_RATINGS = f"SELECT seq, user_id, item_id, rating, bucket, split FROM {split(LOG)}"

FILTER_MIN_HISTORY = f"""
    SELECT seq, user_id, item_id, rating,
           count(*) OVER (PARTITION BY user_id) AS user_rows,
           count(*) OVER (PARTITION BY item_id) AS item_rows
    FROM {LOG} QUALIFY user_rows >= 2 AND item_rows >= 2
"""

USER_HISTORIES = _histories(USERS, "history")

ITEM_RATERS = _histories(ITEMS, "raters")

REPEATED_RATINGS = f"""
    SELECT user_id, item_id, count(*) AS n_ratings, count(DISTINCT rating) AS n_values,
           arg_min(rating, seq) AS first_rating, arg_max(rating, seq) AS last_rating
    FROM {LOG} GROUP BY user_id, item_id HAVING count(*) >= 2
"""

RATING_MATRIX_PROFILE = f"""
    WITH degrees AS (
        SELECT 'user' AS axis, count(DISTINCT item_id) AS degree, count(*) AS n
        FROM {LOG} GROUP BY user_id
        UNION ALL
        SELECT 'item', count(DISTINCT user_id), count(*) FROM {LOG} GROUP BY item_id
    )
    SELECT axis, (2 ** floor(log2(degree)))::BIGINT AS band, count(*) AS n_ids,
           sum(n)::BIGINT AS n_ratings, sum(degree)::BIGINT AS n_cells, max(degree) AS max_degree,
           sum(degree * (degree - 1) // 2)::BIGINT AS n_pairs
    FROM degrees GROUP BY 1, 2
"""

UNCATALOGUED_BOOKS = f"""
    WITH listed AS {CATALOG}, missing AS (
        SELECT item_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_raters,
               regexp_replace(replace(item_id, 'x', 'X'), '[^0-9X]', '', 'g') AS bare
        FROM {LOG} r ANTI JOIN listed USING (item_id) GROUP BY item_id
    )
    SELECT missing.item_id, n_ratings, n_raters, listed.item_id AS suggested_id
    FROM missing LEFT JOIN listed ON listed.item_id = if(length(bare) = 9, '0' || bare, bare)
"""
