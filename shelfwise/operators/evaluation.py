"""Evaluation metrics for rating predictions and top-N recommendations."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    element_at,
    explode,
    expr,
    isnull,
    least,
    lit,
    log2,
    sqrt,
    try_divide,
    when,
)

from shelfwise.functions.numeric import ratio_or_zero, sum_or_zero
from shelfwise.functions.text import ascii_only
from shelfwise.operators.matrix import CELL_KEYS, count_rating_values
from shelfwise.operators.skew import prefilter_by_keys
from shelfwise.storage.scratch import materialize


def error_metrics() -> list[Column]:
    """Return aggregate expressions for ``n_predicted``, ``mae``, ``mse`` and ``rmse``.

    They compare ``prediction`` with ``rating`` and ignore rows with a null prediction. The errors
    are null if there are no predictions.
    """
    error = col("prediction") - col("rating")
    return [
        count("prediction").alias("n_predicted"),
        avg(F.abs(error)).alias("mae"),
        avg(error * error).alias("mse"),
        sqrt(avg(error * error)).alias("rmse"),
    ]


def compute_errors_by(
    predictions: DataFrame, keys: Sequence[str], count_name: str = "n_ratings"
) -> DataFrame:
    """Compute the row count and ``error_metrics`` for each group."""
    return predictions.groupBy(*keys).agg(
        count("*").alias(count_name), *error_metrics()
    )


def fill_missing_labels(report: DataFrame, **labels: Sequence) -> DataFrame:
    """Return one report row per label combination, filling missing counts (``n_*``) with 0."""
    label_grid = report.sparkSession.range(1, numPartitions=1)
    for name, values in labels.items():
        label_grid = label_grid.withColumn(name, explode(lit(list(values))))
    count_columns = [name for name in report.columns if name.startswith("n_")]
    return (
        label_grid.select(*labels)
        .join(report, list(labels), "left")
        .fillna(0, count_columns)
    )


def unpivot_metrics(
    report: DataFrame, labels: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Unpivot a report to long format, with the labels, ``metric`` and ``value`` in each row."""
    return report.unpivot(list(labels), list(metrics), "metric", "value")


def match_holdout(recommendations: DataFrame, test: DataFrame) -> DataFrame:
    """Join recommendations to the held-out ratings for the same user and book.

    Non-ASCII characters in a book id are encoding artifacts and are stripped from the join key.
    Duplicate ratings are collapsed into one row, with their count in ``times``.
    """
    book_key = ascii_only(col("item_id")).alias("book")
    join_keys = ["user_id", "book"]
    holdout = materialize(
        count_rating_values(test).select("user_id", book_key, "rating", "times")
    )
    return (
        prefilter_by_keys(recommendations.select("*", book_key), holdout, join_keys)
        .join(holdout, join_keys)
        .drop("book")
    )


def compute_holdout_error(
    recommendations: DataFrame, test: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_matched`` and the ``mae`` against held-out ratings (0 if nothing matches)."""
    mae = ratio_or_zero(expr("sum(abs(score - rating) * times)"), F.sum("times"))
    matches = match_holdout(recommendations, test).groupBy(*keys)
    return matches.agg(sum_or_zero("times").alias("n_matched"), mae.alias("mae"))


def compute_list_sizes(
    recommendations: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Count the entries, distinct users and distinct books in the recommendation lists."""
    return recommendations.groupBy(*keys).agg(
        count("*").alias("n_entries"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("item_id").alias("n_books"),
    )


def compute_ranking_metrics(
    recommendations: DataFrame, relevant: DataFrame, cutoffs: Sequence[int]
) -> DataFrame:
    """Compute mean precision, recall, hit rate and NDCG at each cutoff ``k``.

    ``relevant`` holds the distinct (user, book) pairs that count as hits. Every user in it is
    evaluated, including those without recommendations.
    """
    ideal_dcgs = list(
        accumulate(1 / math.log2(rank + 2) for rank in range(max(cutoffs)))
    )
    is_hit = col("rank") <= col("k")
    relevant = materialize(relevant)
    per_user = (
        relevant.join(
            prefilter_by_keys(
                recommendations.select(*CELL_KEYS, "rank"), relevant, CELL_KEYS
            ),
            CELL_KEYS,
            "left",
        )
        .withColumn("k", explode(lit(list(cutoffs))))
        .groupBy("k", "user_id")
        .agg(
            count("*").alias("relevant"),
            count_if(is_hit).alias("hits"),
            sum_or_zero(when(is_hit, 1 / log2(col("rank") + 1))).alias("gain"),
        )
    )
    ideal_dcg = element_at(lit(ideal_dcgs), least("k", "relevant").cast("int"))
    report = per_user.groupBy("k").agg(
        count("*").alias("n_users"),
        expr("avg(hits / k)").alias("precision"),
        expr("avg(hits / relevant)").alias("recall"),
        expr("avg(int(hits > 0))").alias("hit_rate"),
        avg(col("gain") / ideal_dcg).alias("ndcg"),
    )
    return fill_missing_labels(report, k=cutoffs)


def build_exposure_report(
    recommendations: DataFrame, catalog: DataFrame, methods: Sequence[str]
) -> DataFrame:
    """Compute catalog coverage and the Gini index of book exposure for each ``method``.

    Books with the same exposure are interchangeable in the index, so it is computed from an
    exposure histogram, which avoids sorting the catalog. For e entries, the histogram has at most
    sqrt(2e) + 1 rows per method.
    """
    join_keys = ["method", "item_id"]
    books = catalog.select(
        explode(lit(list(methods))).alias("method"),
        "item_id",
        lit(True).alias("listed"),
    )
    exposures = recommendations.groupBy(*join_keys).agg(count("*").alias("exposure"))
    method_window = Window.partitionBy("method")
    histogram = (
        books.join(exposures, join_keys, "full")
        .fillna(0, ["exposure"])
        .groupBy("method", "exposure")
        .agg(
            count("listed").alias("books"), count_if(isnull("listed")).alias("unlisted")
        )
        .withColumn(
            "below",
            F.sum("books").over(method_window.orderBy("exposure")) - col("books"),
        )
        .withColumn(
            "above", F.sum("books").over(method_window) - col("below") - col("books")
        )
    )
    gini_numerator = expr("sum(double(below - above) * books * exposure)")
    gini_denominator = expr("double(sum(books)) * sum(books * exposure)")
    report = histogram.groupBy("method").agg(
        expr("sum((books + unlisted) * exposure)").alias("n_entries"),
        expr("sum(unlisted * exposure)").alias("n_uncatalogued"),
        expr("try_divide(sum(if(exposure > 0, books, 0)), sum(books))").alias(
            "coverage"
        ),
        try_divide(gini_numerator, gini_denominator).alias("gini"),
    )
    return fill_missing_labels(report, method=methods)
