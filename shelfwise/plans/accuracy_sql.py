"""DuckDB SQL reference queries for ``accuracy``."""

from shelfwise.operators.matrix import ITEMS, USERS
from shelfwise.plans import recommendations_sql as lists
from shelfwise.plans.inputs_sql import (
    CATALOG,
    LOG,
    TEST_LINES,
    TEST_LOG,
    TRAIN_LOG,
    WEIGHTED_MEAN,
    neighbor_edges,
    predictions,
    scores,
    split,
    top_n,
    unseen_recommendations,
    where,
)

_MAE = "count(prediction) AS n_predicted, avg(abs(prediction - rating)) AS mae"
_MSE = "avg((prediction - rating) ** 2) AS mse"
_RMSE = "sqrt(avg((prediction - rating) ** 2)) AS rmse"


def _holdout_matches(recs_sql: str, test_sql: str) -> str:
    return f"""(
        SELECT l.*, t.item_id AS rated_id, t.rating FROM ({recs_sql}) l JOIN {test_sql} t
        ON l.user_id = t.user_id AND regexp_replace(l.item_id, '[^[:ascii:]]', '', 'g')
                                   = regexp_replace(t.item_id, '[^[:ascii:]]', '', 'g')
    )"""


def _holdout_error(recs_sql: str, test_sql: str) -> str:
    return f"""
        SELECT count(*) AS n_matched, coalesce(avg(abs(score - rating)), 0) AS mae
        FROM {_holdout_matches(recs_sql, test_sql)}
    """


def _errors_by_pair_mode(all_pairs_sql: str, first_pairs_sql: str) -> str:
    return f"""
        SELECT 'all' AS pair_mode, * FROM ({_holdout_error(all_pairs_sql, TEST_LINES)})
        UNION ALL SELECT 'first', * FROM ({_holdout_error(first_pairs_sql, TEST_LINES)})
    """


def _coverage(method: str, recs_sql: str) -> str:
    return f"""(
        WITH entries AS ({recs_sql}), exposures AS (
            SELECT count(user_id) AS x, row_number() OVER (ORDER BY count(user_id)) AS i,
                   count(*) OVER () AS n
            FROM {CATALOG} c LEFT JOIN entries USING (item_id) GROUP BY item_id
        )
        SELECT '{method}' AS method, (SELECT count(*) FROM entries) AS n_entries,
               ((SELECT count(*) FROM entries) - coalesce(sum(x), 0))::BIGINT AS n_uncatalogued,
               avg((x > 0)::INT) AS coverage,
               sum((2 * i - n - 1) * x) / nullif(count(*) * sum(x), 0) AS gini
        FROM exposures
    )"""


def _fold_errors(fold: int) -> str:
    test_sql, train_sql = (
        where(split(LOG), f"bucket // 20 {op} {fold}") for op in ("=", "<>")
    )
    return f"""
        SELECT {fold} AS fold, count(*) AS n_test, {_MAE}, {_RMSE}
        FROM {predictions(test_sql, train_sql, ITEMS)}
    """


def _band(count_col: str) -> str:
    return f"""CASE WHEN {count_col} IS NULL THEN 'none' WHEN {count_col} = 1 THEN 'one'
                    WHEN {count_col} <= 9 THEN 'few' ELSE 'many' END"""


def _bias_iteration(iteration: int) -> str:
    return f"""
        items_{iteration} AS MATERIALIZED (
            SELECT item_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 5) AS bias
            FROM train JOIN users_{iteration - 1} USING (user_id) GROUP BY item_id
        ), users_{iteration} AS MATERIALIZED (
            SELECT user_id, count(*) AS n, sum(rating - mean - bias) / (count(*) + 5) AS bias
            FROM train JOIN items_{iteration} USING (item_id) GROUP BY user_id
        )"""


ITEM_CF_MAE = _errors_by_pair_mode(lists.ITEM_CF, lists.ITEM_CF_FIRST_PAIR)

USER_CF_MAE = _errors_by_pair_mode(lists.USER_CF, lists.USER_CF_FIRST_PAIR)

CATALOG_COVERAGE = f"""
    {_coverage("item_cf", lists.ITEM_CF)} UNION ALL {_coverage("user_cf", lists.USER_CF)}
"""

_TRAIN_LISTS = top_n(
    scores(TRAIN_LOG, neighbor_edges(TRAIN_LOG, ITEMS), ITEMS), ITEMS, 50
)

MATCH_HOLDOUT = f"""
    SELECT user_id, item_id, score, rank, rating, count(*) AS times
    FROM {_holdout_matches(_TRAIN_LISTS, TEST_LOG)} GROUP BY 1, 2, 3, 4, 5, rated_id
"""

HOLDOUT_MAE = _holdout_error(_TRAIN_LISTS, TEST_LOG)

ITEM_CF_PREDICTIONS = f"""
    SELECT seq, user_id, item_id, rating, prediction, n_used
    FROM {predictions(TEST_LOG, TRAIN_LOG, ITEMS)}
"""

USER_CF_PREDICTIONS = f"""
    SELECT seq, user_id, item_id, rating, prediction, n_used
    FROM {predictions(TEST_LOG, TRAIN_LOG, USERS)}
"""

COLD_START_REPORT = f"""
    SELECT {_band("u.n")} AS user_band, {_band("i.n")} AS item_band, count(*) AS n_test, {_MAE}
    FROM ({ITEM_CF_PREDICTIONS}) p
    LEFT JOIN (SELECT user_id, count(*) AS n FROM {TRAIN_LOG} GROUP BY 1) u USING (user_id)
    LEFT JOIN (SELECT item_id, count(*) AS n FROM {TRAIN_LOG} GROUP BY 1) i USING (item_id)
    GROUP BY 1, 2
"""

ERROR_BY_READER_SEGMENT = f"""
    SELECT coalesce(nullif(lower(trim(country, ' ')), ''), 'unknown') AS country,
           CASE WHEN age BETWEEN 5 AND 24 THEN 'under_25' WHEN age BETWEEN 25 AND 44 THEN '25_to_44'
                WHEN age BETWEEN 45 AND 110 THEN '45_plus' ELSE 'unknown' END AS age_band,
           count(*) AS n_test, count(DISTINCT user_id) AS n_users, {_MAE}
    FROM ({ITEM_CF_PREDICTIONS}) p LEFT JOIN readers USING (user_id) GROUP BY 1, 2
"""

RANKING_METRICS = f"""
    WITH cutoffs(k) AS (VALUES (5), (10), (50)), per_user AS (
        SELECT k, user_id, count(*) AS relevant, count(*) FILTER (rank <= k) AS hits,
               coalesce(sum(1 / log2(rank + 1)) FILTER (rank <= k), 0) AS gain
        FROM (SELECT DISTINCT user_id, item_id FROM {TEST_LOG} WHERE rating >= 7) liked
        LEFT JOIN {unseen_recommendations(TRAIN_LOG, 50)} l USING (user_id, item_id), cutoffs
        GROUP BY k, user_id
    )
    SELECT k, count(user_id) AS n_users, avg(hits / k) AS precision,
           avg(hits / relevant) AS recall, avg((hits > 0)::INT) AS hit_rate,
           avg(gain / list_sum([1 / log2(i + 2) FOR i IN range(least(k, relevant))])) AS ndcg
    FROM cutoffs LEFT JOIN per_user USING (k) GROUP BY k
"""

CROSS_VALIDATE_ITEM_CF = " UNION ALL ".join(_fold_errors(fold) for fold in range(5))

NEIGHBORHOOD_TUNING = f"""
    WITH settings AS (
        SELECT * FROM (VALUES (1), (5), (20)) a(k), (VALUES (1), (2), (3)) b(min_raters)
    ), kept AS (
        SELECT k, min_raters, t.user_id, t.item_id, similarity, r.rating
        FROM (SELECT DISTINCT user_id, item_id FROM {TEST_LOG}) t
        JOIN {TRAIN_LOG} r ON r.user_id = t.user_id
        JOIN {neighbor_edges(TRAIN_LOG, ITEMS)} e ON e.source = r.item_id AND e.target = t.item_id
        JOIN settings ON overlap >= min_raters
        QUALIFY dense_rank() OVER (
            PARTITION BY k, min_raters, t.user_id, t.item_id
            ORDER BY round(similarity, 9) DESC, source DESC) <= k
    ), answers AS (
        SELECT k, min_raters, user_id, item_id, {WEIGHTED_MEAN} AS prediction
        FROM kept r GROUP BY 1, 2, 3, 4
    )
    SELECT k, min_raters, {_MAE}, {_RMSE}
    FROM settings LEFT JOIN (answers JOIN {TEST_LOG} t USING (user_id, item_id))
        USING (k, min_raters)
    GROUP BY k, min_raters
"""

_HIDDEN = f"""(
    SELECT user_id, arg_max(item_id, seq) AS item_id
    FROM {LOG} r GROUP BY user_id HAVING count(DISTINCT r.item_id) >= 2
)"""
_VISIBLE = f"(SELECT * FROM {LOG} r ANTI JOIN {_HIDDEN} h USING (user_id, item_id))"

LEAVE_LAST_OUT_RANKS = f"""
    SELECT user_id, item_id, rank, score
    FROM {_HIDDEN} h LEFT JOIN {unseen_recommendations(_VISIBLE, 50)} l USING (user_id, item_id)
"""

MONTHLY_BACKTEST = f"""
    WITH dated AS (
        SELECT user_id, item_id, rating,
               date_trunc('month', make_timestamp(epoch_us(rated_at)))::DATE AS month
        FROM {LOG} WHERE rated_at IS NOT NULL
    ), train AS (
        SELECT m.month, user_id, item_id, rating
        FROM (SELECT DISTINCT month FROM dated) m JOIN dated ON dated.month < m.month
    ), links AS (
        SELECT a.month, a.item_id AS source, b.item_id AS target,
               sum(a.rating * b.rating) / sqrt(sum(a.rating ** 2) * sum(b.rating ** 2))
                   AS similarity
        FROM train a JOIN train b
            ON a.month = b.month AND a.user_id = b.user_id AND a.item_id <> b.item_id
        GROUP BY 1, 2, 3 HAVING similarity >= 0
    ), answers AS (
        SELECT t.month, t.user_id, t.item_id, round({WEIGHTED_MEAN}, 9) AS prediction
        FROM (SELECT DISTINCT month, user_id, item_id FROM dated) t
        JOIN train r ON r.month = t.month AND r.user_id = t.user_id
        JOIN links e ON e.month = t.month AND e.source = r.item_id AND e.target = t.item_id
        GROUP BY 1, 2, 3
    )
    SELECT month, coalesce(any_value(n), 0) AS n_train, count(*) AS n_test, {_MAE}
    FROM dated LEFT JOIN answers USING (month, user_id, item_id)
    LEFT JOIN (SELECT month, count(*) AS n FROM train GROUP BY 1) sizes USING (month)
    GROUP BY month
"""

BASELINE_ERRORS = f"""
    WITH train AS {TRAIN_LOG}, predicted AS (
        SELECT split, rating,
               unnest(['global_mean', 'user_mean', 'item_mean']) AS predictor,
               unnest([(SELECT avg(rating) FROM train), u.mean, i.mean]) AS prediction
        FROM {split(LOG)} r
        LEFT JOIN (SELECT user_id, avg(rating) AS mean FROM train GROUP BY 1) u USING (user_id)
        LEFT JOIN (SELECT item_id, avg(rating) AS mean FROM train GROUP BY 1) i USING (item_id)
    )
    SELECT predictor, split, count(rating) AS n_ratings, {_MAE}, {_MSE}, {_RMSE}
    FROM (VALUES ('global_mean'), ('user_mean'), ('item_mean')) p(predictor)
    CROSS JOIN (VALUES ('train'), ('test')) s(split)
    LEFT JOIN predicted USING (predictor, split) GROUP BY 1, 2
"""

BIAS_BASELINE = f"""
    WITH train AS (SELECT *, avg(rating) OVER () AS mean FROM {TRAIN_LOG}),
         users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS bias FROM train),
         {",".join(_bias_iteration(iteration) for iteration in range(1, 11))}
    SELECT *, (SELECT avg(rating) FROM train) AS global_mean FROM (
        SELECT 'user' AS axis, user_id AS id, n AS n_train, bias FROM users_10
        UNION ALL SELECT 'item', item_id, n, bias FROM items_10
    )
"""

BIAS_PREDICTIONS = f"""
    WITH biases AS ({BIAS_BASELINE})
    SELECT seq, user_id, item_id, split, rating, u.global_mean + u.bias + i.bias AS prediction
    FROM {split(LOG)} r
    LEFT JOIN biases u ON u.axis = 'user' AND u.id = user_id
    LEFT JOIN biases i ON i.axis = 'item' AND i.id = item_id
"""

BIAS_ERRORS = f"""
    SELECT split, count(*) AS n_ratings, count(prediction) AS n_predicted, {_MSE}, {_RMSE}
    FROM ({BIAS_PREDICTIONS}) GROUP BY split
"""

PUBLISH_BIAS_ERRORS = f"""
    SELECT split, unnest(['mse', 'rmse']) AS metric, unnest([mse, rmse]) AS value
    FROM ({BIAS_ERRORS})
"""
