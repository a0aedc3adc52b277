"""Approximate similarity searches and aggregates, each with a documented error bound."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    percentile_approx,
    posexplode,
    regexp_replace,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from shelfwise.functions.dates import utc_month
from shelfwise.functions.numeric import sum_or_zero
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS, ratings_as_cells
from shelfwise.operators.similarity import PAIR, SIDES, co_ratings, co_ratings_for_pairs
from shelfwise.operators.skew import lookup_join, pairs_within_key, tiled_join
from shelfwise.storage.scratch import materialize

MAX_SEARCHED_COPIES = 16

# Bucket users into activity bands so that even a bestseller's window has only a few dozen rows.
_BANDS_PER_DOUBLING = 4
# Order-independent 128-bit fingerprint of a set of books.
_FINGERPRINT_EXPR = (
    "array(bit_xor(xxhash64(1, item_id)), bit_xor(xxhash64(2, item_id)))"
)
# A sketch keeps 2**14 hashes: it is exact below that, with a standard error of 0.8% above.
_SKETCH_BITS = 14
_QUANTILE_ACCURACY = 2_000


def find_similar_users(
    cells: DataFrame, min_jaccard: float, min_books: int, miss_rate: float = 0.005
) -> DataFrame:
    """Find user pairs with similar book sets, with their exact ``n_common`` and ``jaccard``.

    Uses MinHash-style LSH: each hash function buckets a user by their minimum and maximum book
    hash. *Both* must match, so sharing a single bestseller never produces a candidate pair. A pair
    at the threshold is missed with probability at most ``miss_rate``. More similar pairs are
    missed less often, and identical sets are always found.
    """
    n_hashes = _required_hash_count(min_jaccard, min_books, miss_rate)
    hash_exprs = [f"xxhash64(item_id, {seed})" for seed in range(n_hashes)]
    bucket_exprs = ", ".join(
        f"xxhash64(min({expr}), max({expr}))" for expr in hash_exprs
    )
    item_sets = materialize(
        cells.groupBy(col("user_id").alias("id"))
        .agg(
            count("*").alias("size"),
            F.expr(f"array({bucket_exprs})").alias("buckets"),
            F.expr(_FINGERPRINT_EXPR).alias("fingerprint"),
        )
        .where(col("size") >= min_books)
    )
    set_counts = item_sets.groupBy("fingerprint", "size").agg(F.min("id"), count("*"))
    large_groups = materialize(
        set_counts.toDF("fingerprint", "size", "leader", "n").where(
            col("n") > MAX_SEARCHED_COPIES
        )
    )
    if large_groups.isEmpty():
        return _find_similar_item_sets(item_sets, cells, min_jaccard)

    # Identical sets collide under every hash function, so search with one leader per large group.
    with_leader = item_sets.join(large_groups, ["fingerprint", "size"], "left")
    with_leader = materialize(
        with_leader.withColumn("leader", coalesce("leader", "id"))
    )
    leader_pairs = _find_similar_item_sets(
        with_leader.where("id = leader"), cells, min_jaccard
    )
    self_pairs = large_groups.selectExpr("leader", "leader", "size", "1d")
    return _expand_to_member_pairs(
        leader_pairs.union(self_pairs), with_leader.select("leader", "id")
    )


def estimate_cosine_similarities(
    ratings: DataFrame, min_similarity: float, max_error: float
) -> DataFrame:
    """Find book pairs with an estimated cosine over *all* users of at least ``min_similarity``.

    Every estimate is off by less than ``max_error``, and every pair at least that far above the
    minimum is returned. Candidates come from the prefixes of ``compute_cosine_prefixes``. If the
    omitted ratings could affect the result, the pair's exact cosine is computed instead.
    ``ratings`` must have one rating per user and book.
    """
    recall_threshold = min_similarity + max_error
    normalized = materialize(compute_cosine_prefixes(ratings, recall_threshold))
    error_bounds = (
        F.max(f"omitted{side}")
        * sqrt(F.expr(f"greatest(1 - sum(pow(rating{other_side}, 2)), 0d)"))
        for side, other_side in (SIDES, SIDES[::-1])
    )
    within_tolerance = col("slack") < max_error
    candidates = materialize(
        co_ratings(normalized.where("in_prefix"), ITEMS, ["rating", "omitted"])
        .groupBy(*PAIR)
        .agg(
            F.expr("sum(rating_a * rating_b) AS similarity"),
            greatest(*error_bounds).alias("slack"),
        )
        .where(
            F.expr("similarity + slack")
            >= when(within_tolerance, min_similarity).otherwise(recall_threshold)
        )
    )
    verified = (
        co_ratings_for_pairs(
            candidates.where(~within_tolerance), ratings_as_cells(normalized), ITEMS
        )
        .groupBy(*PAIR)
        .agg(F.expr("sum(total_a * total_b) AS similarity"))
    )
    estimates = candidates.where(within_tolerance).drop("slack").union(verified)
    return estimates.where(col("similarity") >= min_similarity)


def compute_cosine_prefixes(ratings: DataFrame, threshold: float) -> DataFrame:
    """L2-normalize each book's ratings and flag those in its prefix with ``in_prefix``.

    The most active users generate most of the pairs but contribute little to a widely rated book's
    vector. The prefix excludes a book's most active raters as long as the norm of the ``omitted``
    part stays below the threshold. All books use the same user order, so the terms missing from a
    pair's dot product lie within one book's omitted part. Two books with disjoint prefixes are
    therefore below the threshold (Bayardo, Ma and Srikant, WWW 2007).
    """
    activity_band = floor(_BANDS_PER_DOUBLING * log2(count("*")))
    banded = lookup_join(
        ratings,
        ratings.groupBy("user_id").agg(activity_band.alias("band")),
        ["user_id"],
    )
    item_window = Window.partitionBy("item_id")
    prefix_bounds = (
        banded.groupBy("item_id", "band")
        .agg(F.expr("sum(rating * rating)").alias("mass"))
        .withColumn("whole", F.sum("mass").over(item_window))
        .withColumn("from_top", F.sum("mass").over(item_window.orderBy(desc("band"))))
        .where((col("whole") > 0) & (col("from_top") >= threshold**2 * col("whole")))
        .groupBy("item_id")
        .agg(
            F.max("band").alias("last_band"),
            sqrt(F.max("whole")).alias("length"),
            F.expr("sqrt(min((from_top - mass) / whole)) AS omitted"),
        )
    )
    return lookup_join(banded, prefix_bounds, ["item_id"]).selectExpr(
        *CELL_KEYS,
        "rating / length AS rating",
        "omitted",
        "band <= last_band AS in_prefix",
    )


def estimate_distinct_counts(ratings: DataFrame) -> DataFrame:
    """Count ratings and estimate distinct users, books and cells per ``period``.

    A period is a UTC month, 'unknown' or 'all'. The monthly sketches are merged for 'all', so the
    ratings are scanned once and never shuffled.
    """
    columns_by_metric = {
        "n_users": ["user_id"],
        "n_books": ["item_id"],
        "n_cells": CELL_KEYS,
    }
    month = regexp_replace(utc_month(col("rated_at")).cast("string"), "-01$", "")
    monthly = ratings.groupBy(coalesce(month, lit("unknown")).alias("period")).agg(
        count("*").alias("n_ratings"),
        *[
            theta_sketch_agg(xxhash64(*columns), _SKETCH_BITS).alias(name)
            for name, columns in columns_by_metric.items()
        ],
    )
    overall = monthly.agg(
        lit("all").alias("period"),
        sum_or_zero("n_ratings").alias("n_ratings"),
        *[
            theta_union_agg(name, _SKETCH_BITS).alias(name)
            for name in columns_by_metric
        ],
    )
    estimates = {name: theta_sketch_estimate(name) for name in columns_by_metric}
    return monthly.unionByName(overall).withColumns(estimates)


def estimate_percentiles(
    df: DataFrame, column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate the percentiles of a column to within 0.05 percentile points.

    Returns one row per ``percentile`` with the exact ``n_values``, or no rows if there are no
    values.
    """
    estimates = percentile_approx(
        column, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        df.agg(count(column).alias("n_values"), estimates.alias("found"))
        .select("n_values", posexplode("found").alias("index", column))
        .select(
            lit(list(percentiles))[col("index")].alias("percentile"), "n_values", column
        )
    )


def _find_similar_item_sets(
    item_sets: DataFrame, cells: DataFrame, min_jaccard: float
) -> DataFrame:
    """Pair item sets that share an LSH bucket and filter them by exact Jaccard similarity."""
    bucketed = item_sets.select("id", "size", explode("buckets").alias("bucket"))
    candidates = (
        pairs_within_key(bucketed, "bucket", SIDES)
        .where(col("id_a") < col("id_b"))
        .where(least("size_a", "size_b") / greatest("size_a", "size_b") >= min_jaccard)
        .select(*PAIR, F.expr("size_a + size_b AS sizes"))
    )
    candidates = materialize(candidates.distinct())
    return (
        co_ratings_for_pairs(candidates, cells, USERS)
        .groupBy(*PAIR)
        .agg(count("*").alias("n_common"))
        .join(candidates, PAIR)
        .selectExpr(*PAIR, "n_common", "n_common / (sizes - n_common) AS jaccard")
        .where(col("jaccard") >= min_jaccard)
    )


def _expand_to_member_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of group leaders into all pairs of their members."""
    for side in SIDES:
        side_members = members.toDF(f"id{side}", f"member{side}")
        pairs = tiled_join(materialize(pairs), side_members, [f"id{side}"])
    ordered_ids = [
        "least(member_a, member_b) AS id_a",
        "greatest(member_a, member_b) AS id_b",
    ]
    unique_pairs = pairs.where("id_a <> id_b OR member_a < member_b")
    return unique_pairs.selectExpr(*ordered_ids, "n_common", "jaccard")


def _required_hash_count(min_jaccard: float, min_books: int, miss_rate: float) -> int:
    """Return the number of hash functions needed to stay within ``miss_rate``.

    A pair with intersection size c and union size u collides under one hash function with
    probability c(c-1) / (u(u-1)).
    """
    union_size = math.ceil(2 * min_books / (1 + min_jaccard))
    collision_prob = (
        min_jaccard * (min_jaccard * union_size - 1) / max(1, union_size - 1)
    )
    if collision_prob <= 0:
        raise ValueError(
            "min_jaccard and min_books must imply at least two common books"
        )
    return (
        1
        if collision_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log(1 - collision_prob))
    )
