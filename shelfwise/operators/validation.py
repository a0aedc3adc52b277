"""Offline evaluation of the item-based model on held-out ratings.

Folds and months are represented as a column in a single query plan instead of a loop of jobs.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    max_by,
    unix_date,
)

from shelfwise.functions.dates import utc_month
from shelfwise.functions.numeric import round_score
from shelfwise.operators.evaluation import compute_errors_by, fill_missing_labels
from shelfwise.operators.matrix import (
    CELL_KEYS,
    CELL_SUM_COLUMNS,
    ITEMS,
    split,
    aggregate_to_cells,
)
from shelfwise.operators.prediction import gather_evidence, fit_neighbors
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.operators.scoring import unseen_top_books, weighted_mean
from shelfwise.operators.similarity import (
    PAIR,
    SIDES,
    co_ratings,
    cosine_terms,
    filter_neighbors,
    sum_terms,
)
from shelfwise.operators.skew import lookup_join
from shelfwise.storage.scratch import materialize


def cross_validate(ratings: DataFrame, n_folds: int) -> DataFrame:
    """Compute error metrics for each ``fold`` using a model trained on the other folds."""
    folds = list(range(n_folds))
    fold_ratings = materialize(
        split(ratings).selectExpr(
            *CELL_KEYS, "rating", f"int(bucket * {n_folds} div 100) AS trial"
        )
    )
    metrics = _run_trials(
        fold_ratings,
        lit(folds),
        learns_from=lambda test_fold, train_fold: train_fold != test_fold,
    )
    return fill_missing_labels(metrics.withColumnRenamed("trial", "fold"), fold=folds)


def backtest_by_month(ratings: DataFrame) -> DataFrame:
    """Compute error metrics for each UTC ``month``, training on the ``n_train`` earlier ratings."""
    dated_ratings = ratings.dropna(subset=["rated_at"]).withColumn(
        "trial", utc_month(col("rated_at"))
    )
    # Safe to collect: there is one row per month, regardless of the number of ratings.
    monthly_counts = dict(
        sorted(dated_ratings.groupBy(unix_date("trial")).count().collect())
    )
    months = array(*[date_from_unix_date(lit(day)) for day in monthly_counts]).cast(
        "array<date>"
    )
    cumulative_counts = lit([0, *accumulate(monthly_counts.values())]).cast(
        "array<long>"
    )
    metrics = _run_trials(
        dated_ratings,
        months,
        learns_from=lambda test_month, train_month: train_month < test_month,
    )
    n_train = cumulative_counts[array_position(months, col("trial")) - 1]
    return metrics.withColumn("n_train", n_train).withColumnRenamed("trial", "month")


def tune_neighborhood(
    train: DataFrame, test: DataFrame, sizes: Sequence[int], min_raters: Sequence[int]
) -> DataFrame:
    """Grid search over neighbor count ``k`` and ``min_raters``, returning ``test`` error metrics.

    Each test cell's neighbor ratings are gathered from ``train`` once and reused for all settings.
    """
    targets = materialize(test.select(*CELL_KEYS).distinct())
    eligible_evidence = (
        gather_evidence(targets, train, fit_neighbors(train, ITEMS), ITEMS)
        .withColumn("min_raters", explode(lit(list(min_raters))))
        .where(col("overlap") >= col("min_raters"))
    )
    rounded_similarity = round_score(col("similarity"))
    predictions = (
        top_n_per_group(
            eligible_evidence,
            [*CELL_KEYS, "min_raters"],
            rounded_similarity,
            "source",
            max(sizes),
        )
        .withColumn("k", explode(lit(list(sizes))))
        .where(col("rank") <= col("k"))
        .groupBy(*CELL_KEYS, "k", "min_raters")
        .agg(weighted_mean().alias("prediction"))
    )
    metrics = compute_errors_by(
        lookup_join(test, predictions, CELL_KEYS), ["k", "min_raters"]
    )
    return fill_missing_labels(metrics, k=sizes, min_raters=min_raters)


def leave_last_out(ratings: DataFrame, n: int) -> DataFrame:
    """Hold out the latest book of each user with two or more; return its rank in their top ``n``."""
    held_out = materialize(
        ratings.groupBy(*CELL_KEYS)
        .agg(F.max("seq").alias("seq"))
        .groupBy("user_id")
        .agg(max_by("item_id", "seq").alias("item_id"), count("*").alias("n_books"))
        .where(col("n_books") >= 2)
        .select(*CELL_KEYS)
    )
    train_cells = materialize(
        aggregate_to_cells(ratings).join(held_out, CELL_KEYS, "left_anti")
    )
    return held_out.join(unseen_top_books(train_cells, n), CELL_KEYS, "left").select(
        *CELL_KEYS, "rank", "score"
    )


def _run_trials(
    ratings: DataFrame, trials: Column, learns_from: Callable[[Column, Column], Column]
) -> DataFrame:
    """Compute error metrics for each ``trial``, training on the trials ``learns_from`` selects.

    Co-ratings are generated once for all trials. A book pair needs at least two co-ratings to
    contribute to a prediction: one containing the test rating and another to train the similarity.
    Most pairs occur only once, so they are dropped before rows are replicated per trial.
    """
    cells = materialize(aggregate_to_cells(ratings, ["trial"]))
    pairs = co_ratings(cells, ITEMS, [*CELL_SUM_COLUMNS, "trial"])
    recurring_pairs = pairs.groupBy(*PAIR).count().where(col("count") > 1).select(*PAIR)
    pairs = materialize(lookup_join(pairs, recurring_pairs, PAIR, "left_semi"))

    trial = col("trial")
    train_pairs = pairs.withColumn("trial", explode(trials)).where(
        learns_from(trial, col("trial_a")) & learns_from(trial, col("trial_b"))
    )
    neighbors = filter_neighbors(
        sum_terms(cosine_terms(train_pairs, ["trial"]), ["trial"])
    )
    direction_structs = ", ".join(
        f"struct(trial{suffix} AS trial, id{suffix} AS item_id, trial{other_suffix} AS other,"
        f" n{other_suffix} AS n, total{other_suffix} AS total)"
        for suffix, other_suffix in (SIDES, SIDES[::-1])
    )
    test_pairs = pairs.selectExpr(
        "user_id", *PAIR, f"inline(array({direction_structs}))"
    )
    eligible_evidence = test_pairs.where(learns_from(trial, col("other")))
    predictions = (
        lookup_join(
            eligible_evidence,
            neighbors.select("trial", *PAIR, "similarity"),
            ["trial", *PAIR],
        )
        .groupBy("trial", *CELL_KEYS)
        .agg(round_score(weighted_mean()).alias("prediction"))
    )
    return compute_errors_by(
        lookup_join(ratings, predictions, ["trial", *CELL_KEYS], "left"),
        ["trial"],
        "n_test",
    )
