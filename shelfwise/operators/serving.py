"""Recommendation lists for serving, padded with popular books when the model returns too few."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from shelfwise.functions.numeric import round_score
from shelfwise.operators.matrix import CELL_KEYS, ITEMS
from shelfwise.operators.ranking import top_n_per_group, limit_per_group
from shelfwise.operators.similarity import (
    symmetrize_pairs,
    filter_neighbors,
    top_k_neighbors,
    supported_similarity,
)
from shelfwise.operators.skew import lookup_join, restrict
from shelfwise.storage.scratch import materialize

N_POPULAR = 50
N_SIMILAR = 10


def most_rated_books(cells: DataFrame, n: int = N_POPULAR) -> DataFrame:
    """Return the top ``n`` books by distinct raters. ``mean_rating`` weights raters equally."""
    book_stats = cells.groupBy("item_id").agg(
        count("*").alias("n_raters"),
        F.sum("n").alias("n_ratings"),
        expr("avg(total / n)").alias("mean_rating"),
    )
    entry = struct("n_raters", "item_id", "n_ratings", "mean_rating")
    return (
        book_stats.orderBy(desc("n_raters"), desc("item_id"))
        .limit(n)
        .agg(sort_array(collect_list(entry), asc=False).alias("leaders"))
        .select(posexplode("leaders").alias("index", "book"))
        .selectExpr(
            *[f"book.{name}" for name in book_stats.columns], "index + 1 AS rank"
        )
    )


def most_similar_books(cells: DataFrame, n: int = N_SIMILAR) -> DataFrame:
    """Return ranked edges to each book's ``n`` nearest neighbors with at least two common raters."""
    supported_pairs = filter_neighbors(
        supported_similarity(cells, ITEMS, min_overlap=2)
    )
    return top_k_neighbors(symmetrize_pairs(supported_pairs), n)


def audiences_by_author(cells: DataFrame, catalog: DataFrame, n: int) -> DataFrame:
    """For each unrated catalog book, return the ``n`` users who rate its author's books highest.

    Users are ranked once per author, and only for authors with an unrated book.
    """
    books = catalog.select("item_id", "author").dropna()
    unrated_books = materialize(
        books.join(cells.select("item_id").distinct(), "item_id", "left_anti")
    )
    author_scores = (
        lookup_join(cells, restrict(books, unrated_books, "author"), ["item_id"])
        .groupBy("author", "user_id")
        .agg(
            round_score(expr("sum(total) / sum(n)")).alias("score"),
            count("*").alias("n_books"),
        )
    )
    audiences = lookup_join(
        unrated_books,
        top_n_per_group(author_scores, ["author"], "score", "user_id", n),
        ["author"],
    )
    return audiences.select("item_id", "user_id", "author", "score", "n_books", "rank")


def popular_ids(cells: DataFrame, n: int = N_POPULAR) -> list[str]:
    """Collect the ids of ``most_rated_books`` in rank order."""
    return [
        item_id
        for _, item_id in sorted(
            most_rated_books(cells, n)["rank", "item_id"].collect()
        )
    ]


def personalized_with_fallback(
    target_users: DataFrame, personalized: DataFrame, cells: DataFrame, n: int
) -> DataFrame:
    """Return ``n`` books per user: their ranked ``personalized`` list first, then popular books.

    The personalized lists are shuffled once, and popular books are exploded only for empty slots.
    """
    popular_item_ids = popular_ids(cells)
    users = target_users.select("user_id").distinct()
    recs = personalized.join(target_users, "user_id", "left_semi")
    recs = materialize(limit_per_group(recs, ["user_id"], ["rank"], n, name="position"))
    is_popular = col("item_id").isin(popular_item_ids)
    recommended_or_rated = recs.select(*CELL_KEYS, "position").union(
        cells.where(is_popular).select(*CELL_KEYS, lit(0))
    )
    filled_slots = recommended_or_rated.groupBy("user_id").agg(
        F.max("position").alias("taken")
    )
    excluded_items = (
        recommended_or_rated.where(is_popular)
        .groupBy("user_id")
        .agg(collect_set("item_id").alias("known"))
    )
    underfilled_users = (
        users.join(filled_slots, "user_id", "left")
        .fillna(0, ["taken"])
        .where(col("taken") < n)
    )
    popular_array = lit(popular_item_ids).cast("array<string>")
    fallback_ids = F.slice(
        coalesce(array_except(popular_array, "known"), popular_array),
        1,
        n - col("taken"),
    )
    fallback_recs = (
        underfilled_users.join(excluded_items, "user_id", "left")
        .select("user_id", "taken", posexplode(fallback_ids).alias("place", "item_id"))
        .select(
            *CELL_KEYS,
            (array_position(popular_array, col("item_id")) - 1)
            .cast("int")
            .alias("rank"),
            expr("taken + place + 1 AS position"),
            lit("popular").alias("source"),
        )
    )
    recs = recs.withColumn("source", lit("personal"))
    return recs.unionByName(fallback_recs, allowMissingColumns=True)


def similar_with_fallback(
    requests: DataFrame,
    similar_books: DataFrame,
    popular_item_ids: list[str],
    cells: DataFrame,
    n: int,
) -> DataFrame:
    """Return ``n`` books per distinct request: books similar to its book, then popular books.

    The book being viewed and any books the user has rated are excluded.
    """
    request_context = requests.select(
        "request_id", "user_id", col("item_id").alias("on_screen")
    )
    neighbors = similar_books.selectExpr(
        "source AS on_screen", "target AS item_id", "rank", "'similar' AS source"
    )

    def exclude_seen(candidates: DataFrame) -> DataFrame:
        other_books = candidates.where(~col("item_id").eqNullSafe(col("on_screen")))
        return other_books.join(cells, CELL_KEYS, "left_anti")

    recs = exclude_seen(request_context.join(neighbors, "on_screen"))
    return _fill_with_fallback(
        recs,
        exclude_seen(_popular_candidates(request_context, popular_item_ids)),
        "request_id",
        n,
    )


def _popular_candidates(requests: DataFrame, popular_item_ids: list[str]) -> DataFrame:
    ranked_books = posexplode(lit(popular_item_ids).cast("array<string>")).alias(
        "rank", "item_id"
    )
    return requests.select("*", ranked_books, lit("popular").alias("source"))


def _fill_with_fallback(
    recs: DataFrame, fallback_recs: DataFrame, key: str, n: int
) -> DataFrame:
    """Append non-duplicate fallbacks to each key's ``recs``, keeping ``n`` rows by ``position``."""
    new_fallback_recs = fallback_recs.join(recs, [key, "item_id"], "left_anti")
    combined = recs.unionByName(new_fallback_recs, allowMissingColumns=True)
    return limit_per_group(
        combined, [key], [col("source") == "popular", "rank"], n, name="position"
    )
