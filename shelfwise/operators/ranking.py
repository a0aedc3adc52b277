"""Top-N lists, as flat ranked rows or as one nested list per user."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, inline, sort_array, struct


def limit_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Keep and number the first ``n`` rows of each group.

    Spark also applies the limit before the shuffle (for n up to 1000 by default), so a skewed group
    shuffles at most ``n`` rows from each task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(name, row_number).where(col(name) <= n)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    value: Column | str,
    tiebreaker: str,
    n: int,
    name: str = "rank",
) -> DataFrame:
    """Keep and rank the ``n`` highest values of each group. Ties go to the bytewise higher id."""
    return limit_per_group(df, group_cols, [desc(value), desc(tiebreaker)], n, name)


def nest_lists(
    scored: DataFrame,
    fields: Sequence[str] = ("score", "item_id"),
    everyone: DataFrame | None = None,
) -> DataFrame:
    """Collect scored rows into ``recommendations`` per user, sorted by ``fields`` descending.

    Users in ``everyone`` with no scored rows get an empty list.
    """
    entries = scored.select("user_id", struct(*fields).alias("entry"))
    if everyone is not None:
        placeholders = everyone.select("user_id").distinct()
        entries = entries.unionByName(placeholders, allowMissingColumns=True)
    sorted_entries = sort_array(collect_list("entry"), asc=False)
    return entries.groupBy("user_id").agg(sorted_entries.alias("recommendations"))


def flatten_lists(lists: DataFrame) -> DataFrame:
    """Explode ``recommendations`` into one row per user and entry, reversing ``nest_lists``."""
    return lists.select("user_id", inline("recommendations"))
