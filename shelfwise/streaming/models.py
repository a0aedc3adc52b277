"""Streaming jobs that update models incrementally instead of rebuilding them in batch."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, size

from shelfwise.concurrency import run_concurrently
from shelfwise.jobs.maintenance import CurrentRatings
from shelfwise.jobs.publishing import LISTS_SCHEMA, build_ranked_lists
from shelfwise.operators import als
from shelfwise.operators.factor_model import AlsSettings, FactorModel
from shelfwise.operators.least_squares import refit_changed
from shelfwise.operators.matrix import (
    CELL_KEYS,
    ITEMS,
    USERS,
    clean_rating_log,
    merge_cells,
    select_axis,
    aggregate_to_cells,
)
from shelfwise.operators.ranking import top_n_per_group, flatten_lists
from shelfwise.operators.similarity import (
    PAIR,
    co_ratings,
    co_ratings_between,
    cosine_terms,
    canonicalize_pairs,
    sum_terms,
    with_axis_names,
)
from shelfwise.storage.scratch import materialize, scratch_scope
from shelfwise.storage.versioned import KeyedTable
from shelfwise.streaming.base import StreamJob


class IncrementalSimilarityJob(StreamJob):
    """Incrementally maintains item similarities from a stream of ratings.

    Cosine similarity decomposes into sums over rating pairs, so each micro-batch only generates
    the new pairs: those within the batch, and those with the same users' previous ratings.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        cells_schema = (
            "user_id string, item_id string, n long, total double, squares double"
        )
        pairs_schema = (
            "id_a string, id_b string, dot double, squares_a double, squares_b double,"
            " support long, similarity double"
        )
        self.cells = KeyedTable(spark, f"{folder}/cells", cells_schema, CELL_KEYS)
        self.pairs = KeyedTable(spark, f"{folder}/item_similarity", pairs_schema, PAIR)

    def land(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return super().land(aggregate_to_cells(clean_rating_log(batch_df)), batch_id)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        history_df = materialize(
            self.cells.read_matching(batch_df, "user_id", batch_id - 1)
        )
        cross_pairs_df = canonicalize_pairs(
            co_ratings_between(batch_df, history_df, ITEMS)
        )
        terms_df = cosine_terms(
            co_ratings(batch_df, ITEMS).unionByName(cross_pairs_df)
        ).drop("overlap")
        delta_df = materialize(sum_terms(terms_df))
        existing_pairs_df = self.pairs.read_matching(
            delta_df, "id_a", batch_id - 1
        ).join(delta_df, PAIR, "semi")
        self.pairs.upsert(sum_terms(existing_pairs_df.unionByName(delta_df)), batch_id)
        existing_cells_df = history_df.join(batch_df, CELL_KEYS, "left_semi")
        self.cells.upsert(
            merge_cells(existing_cells_df.unionByName(batch_df)), batch_id
        )

    def result(self) -> DataFrame:
        return with_axis_names(
            self.pairs.read().select(*PAIR, "similarity", "support"), ITEMS
        )


class FactorRefreshJob(StreamJob):
    """Updates the last saved ALS model and its top-N recommendations from the change feed.

    Only users and books whose ratings changed are refitted. The model and the recommendations each
    record the ratings version they reflect, so after a restart each resumes from its own version.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: AlsSettings = AlsSettings(),
        n: int = 10,
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.n = n
        self.ratings = CurrentRatings(spark, folder)
        schema = "axis string, id string, vector array<float>"
        self.factors = KeyedTable(spark, f"{folder}/factors", schema, ["axis", "id"])
        self.lists = KeyedTable(
            spark, f"{folder}/recommendations", LISTS_SCHEMA, ["user_id"]
        )

    def bootstrap(self, rating_log_df: DataFrame) -> None:
        """Train the initial model on the rating log, unless a saved model already exists."""
        if self.factors.version() < 0:
            with scratch_scope(self.spark):
                self.ratings.merge_log(rating_log_df)
                self._follow_ratings()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.merge_changes(batch_df)
        self._follow_ratings()

    def model(self) -> FactorModel:
        """Load the last saved model."""
        return FactorModel.from_factors(self.factors.read(), self.settings)

    def result(self) -> DataFrame:
        """Return the current recommendations with the factor vectors used to score them."""
        recs_df = flatten_lists(self.lists.read()).select(
            "user_id", "rank", "item_id", "score"
        )
        return self.model().with_vectors(recs_df, offered=ITEMS)

    def _follow_ratings(self) -> None:
        model_version = self.factors.version()
        ratings_version = self.ratings.version()
        if model_version < 0:
            self.factors.replace(
                als.fit(self.ratings.cells(ratings_version), self.settings).factors(),
                ratings_version,
            )
        elif model_version < ratings_version:
            changed_df = self.ratings.changed_cells(model_version, ratings_version)
            cells_by_axis = {
                axis: self.ratings.cells_of(changed_df, axis.id, ratings_version)
                for axis in (USERS, ITEMS)
            }
            refitted_df = refit_changed(self._model_for, cells_by_axis, changed_df)
            self.factors.upsert(refitted_df, ratings_version, remove=isnull("vector"))
        if (lists_version := self.lists.version()) < 0:
            self.lists.replace(
                build_ranked_lists(self.model().top_books(self.n)), ratings_version
            )
        elif lists_version < ratings_version:
            updated_df = self._updated_lists(
                materialize(self.factors.keys_written(lists_version, ratings_version))
            )
            self.lists.upsert(
                updated_df, ratings_version, remove=size("recommendations") == 0
            )

    def _model_for(self, ids_df: DataFrame) -> FactorModel:
        factors_df = materialize(self.factors.read_matching(ids_df, "id"))
        return FactorModel.from_factors(factors_df, self.settings)

    def _updated_lists(self, changed_keys_df: DataFrame) -> DataFrame:
        """Recompute the recommendation lists that the changed factor vectors may affect.

        All books are rescored only for users whose vector changed or whose list contains a changed
        book. Other lists already hold the top unchanged books, so only changed books are scored.
        """
        model = self.model()
        stored_df = flatten_lists(self.lists.read())
        changed_books_df = select_axis(changed_keys_df, ITEMS)
        affected_users_df = stored_df.join(changed_books_df, "item_id", "semi").select(
            "user_id"
        )
        stale_users_df = materialize(
            select_axis(changed_keys_df, USERS).union(affected_users_df).distinct()
        )
        other_users_model = replace(
            model, users=model.users.join(stale_users_df, "user_id", "anti")
        )
        recomputed_df, candidates_df = run_concurrently(
            self.spark,
            lambda: model.restrict(USERS, stale_users_df).top_books(self.n),
            lambda: other_users_model.restrict(ITEMS, changed_books_df).top_books(
                self.n
            ),
        )
        cutoffs_df = stored_df.where(col("rank") == self.n).selectExpr(
            "user_id", "score AS floor"
        )
        above_cutoff_df = candidates_df.join(cutoffs_df, "user_id", "left").where(
            "floor IS NULL OR score > floor"
        )
        new_entries_df = materialize(above_cutoff_df.drop("floor"))
        combined_df = stored_df.join(new_entries_df, "user_id", "semi").unionByName(
            new_entries_df
        )
        reranked_df = top_n_per_group(
            combined_df, ["user_id"], "score", "item_id", self.n
        )
        return build_ranked_lists(
            recomputed_df.unionByName(reranked_df), everyone=stale_users_df
        )
