"""DuckDB SQL reference queries for the ``graphs`` queries that use a fixed iteration count."""

from shelfwise.operators.matrix import ITEMS
from shelfwise.plans.inputs_sql import LOG, cosine_similarities


def _pagerank_iteration(iteration: int) -> str:
    previous_cte = f"values_{iteration - 1}"
    return f"""
        values_{iteration} AS MATERIALIZED (
            SELECT item_id, n, n_links,
                   0.15 / n + 0.85 * (coalesce(received, 0) + (
                       SELECT coalesce(sum(centrality), 0) FROM {previous_cte} WHERE n_links = 0) / n)
                       AS centrality
            FROM values_0 LEFT JOIN (
                SELECT target AS item_id, sum(share * centrality) AS received
                FROM links JOIN {previous_cte} ON item_id = source GROUP BY target
            ) r USING (item_id)
        )"""


BOOK_CENTRALITY = f"""
    WITH links AS MATERIALIZED (
        SELECT source, target, similarity / sum(similarity) OVER (PARTITION BY source) AS share
        FROM {cosine_similarities(LOG, ITEMS)} WHERE similarity > 0
    ), values_0 AS MATERIALIZED (
        SELECT item_id, count(*) OVER () AS n, count(source) AS n_links, 1 / n AS centrality
        FROM (SELECT DISTINCT item_id FROM {LOG}) b LEFT JOIN links ON source = item_id
        GROUP BY item_id
    ), {",".join(_pagerank_iteration(iteration) for iteration in range(1, 21))}
    SELECT item_id, centrality, n_links FROM values_20
"""
