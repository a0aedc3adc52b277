"""DuckDB reference SQL for the queries in ``identifiers``."""

from shelfwise.plans.inputs_sql import FEED, LOG, where


def _hash(text_expr: str, modulus: int) -> str:
    """Build SQL for the SHA-1 digest modulo ``modulus``, reduced one hex digit at a time."""
    return f"""list_reduce(
        [('0x' || digit)::BIGINT FOR digit IN string_split(sha1({text_expr}), '')],
        lambda rest, digit: (rest * 16 + digit) % {modulus})::INT"""


def _hashed_dictionary(axis_name: str, key_expr: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY id_key) AS n_sharing
        FROM (SELECT DISTINCT '{axis_name}' AS axis, {axis_name}_id AS id, {key_expr} AS id_key FROM {LOG})
    """


def _ids(ratings_sql: str) -> str:
    return f"""(
        SELECT axis, id, count(*) AS n_ratings
        FROM (SELECT unnest(['user', 'item']) AS axis, unnest([user_id, item_id]) AS id FROM {ratings_sql})
        GROUP BY ALL
    )"""


_USER_KEY = _hash("user_id", 1_000_000)
_ITEM_KEY = _hash("""'"' || item_id || '"'""", 100_000_000)

HASH_IDS = f"""
    SELECT seq, {_USER_KEY} AS user_key, {_ITEM_KEY} AS item_key,
           {_hash("item_id", 100_000_000)} AS bare_item_key, rating
    FROM {LOG}
"""

USER_ID_DICTIONARY = _hashed_dictionary("user", _USER_KEY)

ITEM_ID_DICTIONARY = _hashed_dictionary("item", _ITEM_KEY)

ID_DICTIONARIES = f"{USER_ID_DICTIONARY} UNION ALL {ITEM_ID_DICTIONARY}"

DENSE_ID_DICTIONARIES = f"""
    SELECT axis, id, (row_number() OVER (PARTITION BY axis ORDER BY id) - 1)::INT AS id_key,
           n_ratings
    FROM {_ids(LOG)}
"""

EXTEND_ID_DICTIONARIES = f"""
    SELECT axis, id, is_new, CASE WHEN NOT is_new THEN id_key END AS old_key, id_key
    FROM (
        SELECT axis, id, logged.n_ratings IS NULL AS is_new,
               (row_number() OVER (PARTITION BY axis ORDER BY is_new, id) - 1)::INT AS id_key
        FROM {_ids(LOG)} logged FULL JOIN {_ids(where(FEED, "NOT deleted"))} put USING (axis, id)
    )
"""
