"""Serve recommendation requests from a model saved by a factorization job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
)

from shelfwise.concurrency import run_concurrently
from shelfwise.operators.factor_model import FactorModel
from shelfwise.operators.ids import hashed_key
from shelfwise.operators.matrix import ITEMS, USERS, Axis
from shelfwise.storage.outputs import OutputFolder, job_output
from shelfwise.storage.scratch import materialize

BOOKS_PER_USER = 20
USERS_PER_BOOK = 10


def run_recommend(
    spark: SparkSession,
    model_dir: str,
    requests: DataFrame,
    output_dir: str,
    n_books: int = BOOKS_PER_USER,
    n_users: int = USERS_PER_BOOK,
) -> OutputFolder:
    """Recommend the top books for each requested user and the top users for each requested book.

    ``requests`` has a ``user_id`` column, an ``item_id`` column or both; nulls and duplicates are
    ignored. Uses only the saved model, without retraining. Writes ``answers``, one row per ``axis``
    and ``id``. Unknown ids get a null ``vector`` and an empty list. A model trained on hashed ids
    is queried with the original ids, but its recommendations contain the hashed keys.
    """
    model = FactorModel.load(OutputFolder(spark, model_dir))
    steps = [
        partial(_build_responses, model, requests, axis, n)
        for axis, n in ((USERS, n_books), (ITEMS, n_users))
        if axis.id in requests.columns
    ]
    if not steps:
        raise ValueError("the requests need a column user_id or item_id")
    with job_output(spark, output_dir, job="recommend", model=model_dir) as output:
        first_df, *other_dfs = run_concurrently(spark, *steps)
        output.write("answers", first_df.union(*other_dfs) if other_dfs else first_df)
    return output


def _build_responses(
    model: FactorModel, requests: DataFrame, axis: Axis, n: int
) -> DataFrame:
    query_vectors = model.vectors(axis)
    candidate_vectors = model.vectors(ITEMS if axis == USERS else USERS)
    join_key = (
        col(axis.id)
        if dict(query_vectors.dtypes)[axis.id] == "string"
        else hashed_key(axis)
    )
    distinct_ids = requests.select(axis.id).dropna().distinct()
    keyed_requests = materialize(
        distinct_ids.select(col(axis.id).alias("id"), join_key.alias(axis.id))
    )
    restricted_model = model.restrict(axis, keyed_requests)
    entry = struct("score", col(axis.across).cast("string").alias("id"), "vector")
    top_n_lists = (
        (
            restricted_model.top_books(n)
            if axis == USERS
            else restricted_model.top_users(n)
        )
        .join(candidate_vectors, axis.across)
        .groupBy(axis.id)
        .agg(sort_array(collect_list(entry), asc=False).alias("answers"))
    )
    answers = coalesce("answers", array())
    return (
        keyed_requests.join(query_vectors, axis.id, "left")
        .join(top_n_lists, axis.id, "left")
        .select(
            lit(axis.name).alias("axis"),
            "id",
            isnotnull("vector").alias("known"),
            size(answers).alias("n_answers"),
            "vector",
            answers.alias("answers"),
        )
    )
