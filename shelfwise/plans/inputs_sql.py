"""DuckDB subqueries shared by the ``*_sql`` modules.

They operate directly on individual ratings, without cell aggregation, tiling or blocking, so that
they validate those optimizations independently instead of reimplementing them.
"""

from shelfwise.operators.matrix import ITEMS, Axis

CLEAN_RATING = """
    CASE WHEN rating IS NULL OR NOT isfinite(rating) THEN 3 WHEN rating = 0 THEN 1 ELSE rating END
"""
REPAIR = """
    CASE WHEN rating IS NULL OR NOT isfinite(rating) THEN 'unreadable'
         WHEN rating = 0 THEN 'zero' ELSE 'none' END
"""

LOG = f"""(
    SELECT seq, user_id, item_id, {CLEAN_RATING} AS rating, rated_at, {REPAIR} AS repair
    FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
)"""

LATEST = f"""(
    SELECT * FROM {LOG} QUALIFY seq = max(seq) OVER (PARTITION BY user_id, item_id)
)"""

LINES = rf'''(
    WITH cut AS (
        SELECT line_no, file_name, string_split(replace(line, '"', ''), ';') AS fields,
               regexp_full_match(line, '"[^";]+";"[^";]+";"[^";]*"') AS plain,
               regexp_full_match(line, '"[^";]+;""[^";]+"";""[^";]*"""') AS wrapped
        FROM rating_lines
    ), typed AS (
        SELECT *, trim(fields[3], ' ' || chr(9)) AS given,
               CASE WHEN regexp_full_match(given, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN try_cast(given AS DOUBLE) END AS rating
        FROM cut
    )
    SELECT line_no, file_name, plain, fields[1] AS user_id, fields[2] AS item_id,
           {CLEAN_RATING} AS rating, {REPAIR} AS repair,
           CASE WHEN NOT (plain OR wrapped) THEN 'rejected'
                WHEN fields[1] = 'user' AND fields[2] = 'item' THEN 'header'
                ELSE 'accepted' END AS status
    FROM typed
)'''

ACCEPTED_LINES = f"""(
    SELECT line_no, user_id, item_id, rating FROM {LINES} WHERE status = 'accepted'
)"""

CATALOG = r"""(
    WITH as_plain AS (
        SELECT line_no,
               CASE WHEN regexp_full_match(line, '"[^";]+;([^"]|"")*"')
                    THEN regexp_replace(replace(line[2:-2], '""', '"'), '^[^;]+', '"\0"')
                    ELSE line END AS line
        FROM book_lines
    ), books AS (
        SELECT line_no, unnest(regexp_extract(
                   line, '^"([^"]+)";"((?:[^"]|"")*)";"((?:[^"]|"")*)"(?:;|$)',
                   ['item_id', 'title', 'author']))
        FROM as_plain WHERE regexp_full_match(line, '"[^";]+"(;"([^"]|"")*"){2,}')
    )
    SELECT item_id,
           nullif(replace(arg_max(title, line_no), '""', '"'), '') AS title,
           nullif(replace(arg_max(author, line_no), '""', '"'), '') AS author,
           max(line_no) AS line_no, count(*) AS n_lines
    FROM books WHERE NOT (item_id = 'item' AND title = 'title') GROUP BY item_id
)"""

FEED = f"""(
    SELECT user_id, item_id, CASE WHEN op = 'put' THEN {CLEAN_RATING} END AS rating,
           op = 'delete' AS deleted, changed_at, change_id
    FROM (SELECT DISTINCT * FROM rating_changes)
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND op IN ('put', 'delete')
)"""


def split(ratings_sql: str) -> str:
    """Build SQL that adds the hash ``bucket`` and train/test ``split`` columns."""
    return f"""(
        SELECT *,
               (('0x' || left(sha1('11|' || user_id || '|' || item_id), 8))::BIGINT % 100)::INT
                   AS bucket,
               CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split
        FROM {ratings_sql}
    )"""


def where(relation_sql: str, condition: str) -> str:
    """Build SQL that filters a relation by ``condition``."""
    return f"(SELECT * FROM {relation_sql} WHERE {condition})"


def cosine_similarities(ratings_sql: str, axis: Axis) -> str:
    """Build SQL for the cosine similarity of pairs sharing a user (or book), in both directions."""
    return f"""(
        WITH r AS {ratings_sql}
        SELECT a.{axis.id} AS source, b.{axis.id} AS target,
               sum(a.rating * b.rating) / sqrt(sum(a.rating ** 2) * sum(b.rating ** 2))
                   AS similarity,
               count(*) AS support, count(DISTINCT a.{axis.across}) AS overlap
        FROM r a JOIN r b ON a.{axis.across} = b.{axis.across} AND a.{axis.id} <> b.{axis.id}
        GROUP BY ALL
    )"""


def neighbor_edges(ratings_sql: str, axis: Axis) -> str:
    """Build SQL for the neighbor edges: pairs with a non-negative cosine similarity."""
    return where(cosine_similarities(ratings_sql, axis), "similarity >= 0")


def first_pairs(ratings_sql: str, axis: Axis, order_by: str) -> str:
    """Build SQL that pairs the first two ratings of each user (or book)."""
    return f"""(
        SELECT {axis.across}, {axis.id} AS id_a, lead({axis.id}) OVER arrival AS id_b,
               rating AS rating_a, lead(rating) OVER arrival AS rating_b
        FROM {ratings_sql} WINDOW arrival AS (PARTITION BY {axis.across} ORDER BY {order_by})
        QUALIFY row_number() OVER arrival = 1 AND id_b IS NOT NULL
    )"""


def first_pair_edges(ratings_sql: str, axis: Axis, order_by: str) -> str:
    """Build SQL for the neighbor edges computed from ``first_pairs``, in both directions."""
    return f"""(
        SELECT unnest([id_a, id_b]) AS source, unnest([id_b, id_a]) AS target, similarity
        FROM (
            SELECT id_a, id_b,
                   sum(rating_a * rating_b) / sqrt(sum(rating_a ** 2) * sum(rating_b ** 2))
                       AS similarity
            FROM {first_pairs(ratings_sql, axis, order_by)} WHERE id_a <> id_b GROUP BY ALL
        ) WHERE similarity >= 0
    )"""


WEIGHTED_MEAN = "coalesce(sum(similarity * r.rating) / nullif(sum(similarity), 0), 0)"


def scores(ratings_sql: str, edges_sql: str, axis: Axis) -> str:
    """Build SQL that scores each candidate by the similarity-weighted mean of neighbor ratings."""
    return f"""(
        SELECT r.{axis.across}, target AS {axis.id}, round({WEIGHTED_MEAN}, 9) AS score,
               count(DISTINCT source)::INT AS n_neighbors
        FROM {ratings_sql} r JOIN {edges_sql} e ON r.{axis.id} = e.source GROUP BY 1, 2
    )"""


def unrated(scores_sql: str, ratings_sql: str) -> str:
    """Build SQL that drops the scores of books the user has already rated."""
    return f"(SELECT * FROM {scores_sql} s ANTI JOIN {ratings_sql} r USING (user_id, item_id))"


def top_n(
    scores_sql: str, axis: Axis, n: int, columns: str = "user_id, item_id, score"
) -> str:
    """Build SQL for the top ``n`` books per user (or users per book) by score."""
    return f"""(
        SELECT * FROM (
            SELECT {columns}, row_number() OVER (
                       PARTITION BY {axis.across} ORDER BY score DESC, {axis.id} DESC)::INT AS rank
            FROM {scores_sql}
        ) WHERE rank <= {n}
    )"""


def unseen_recommendations(ratings_sql: str, n: int) -> str:
    """Build SQL for each user's top ``n`` unrated books under the item-based model."""
    return top_n(
        unrated(
            scores(ratings_sql, neighbor_edges(ratings_sql, ITEMS), ITEMS), ratings_sql
        ),
        ITEMS,
        n,
    )


def predictions(test_sql: str, train_sql: str, axis: Axis) -> str:
    """Build SQL that adds to each test row its prediction and the number of training rows used."""
    return f"""(
        WITH asked AS {test_sql}, answers AS (
            SELECT t.user_id, t.item_id, round({WEIGHTED_MEAN}, 9) AS prediction,
                   count(*) AS n_used
            FROM (SELECT DISTINCT user_id, item_id FROM asked) t
            JOIN {train_sql} r ON r.{axis.across} = t.{axis.across}
            JOIN {neighbor_edges(train_sql, axis)} e ON e.source = r.{axis.id} AND e.target = t.{axis.id}
            GROUP BY 1, 2
        )
        SELECT asked.*, prediction, coalesce(n_used, 0) AS n_used
        FROM asked LEFT JOIN answers USING (user_id, item_id)
    )"""


TRAIN_LOG = where(split(LOG), "split = 'train'")
TEST_LOG = where(split(LOG), "split = 'test'")
TRAIN_LINES = where(split(ACCEPTED_LINES), "split = 'train'")
TEST_LINES = where(split(ACCEPTED_LINES), "split = 'test'")
