"""A trained matrix factorization model: persistence, prediction and top-N recommendations."""

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfwise.functions.vectors import dot, unit
from shelfwise.operators.matrix import (
    CELL_KEYS,
    ITEMS,
    USERS,
    Axis,
    select_axis,
    union_axes,
)
from shelfwise.operators.numbering import add_sorted_row_numbers
from shelfwise.operators.skew import broadcast_if_small
from shelfwise.operators.vector_search import approx_top_matches, top_matches
from shelfwise.storage.outputs import OutputFolder


@dataclass(frozen=True)
class AlsSettings:
    """Hyperparameters for ALS training.

    ``penalty`` is the L2 regularization strength, scaled by each vector's number of ratings. If
    ``implicit``, rating values are ignored: an observed cell has target 1 and weight
    ``1 + confidence``, and every unobserved cell has target 0 and weight 1.
    """

    n_factors: int = 5
    iterations: int = 10
    penalty: float = 0.01
    implicit: bool = False
    confidence: float = 40.0
    seed: int = 11

    def __post_init__(self) -> None:
        if min(self.n_factors, self.iterations) < 1 or self.penalty <= 0:
            raise ValueError("n_factors, iterations and penalty must be positive")


@dataclass(frozen=True)
class FactorModel:
    """A factor ``vector`` for each user and each book, whose dot product predicts the rating."""

    users: DataFrame
    items: DataFrame
    settings: AlsSettings

    def save(self, output: OutputFolder, name: str = "model") -> None:
        """Write the model. Vectors, ids and keys share one table so that they stay consistent."""
        spark = self.users.sparkSession
        setting_columns = [
            lit(value).alias(key) for key, value in asdict(self.settings).items()
        ]
        output.ensure(
            f"{name}/settings",
            lambda: spark.range(1, numPartitions=1).select(*setting_columns),
        )
        output.write(f"{name}/factors", self.factors())

    @classmethod
    def ensure(
        cls,
        output: OutputFolder,
        train_fn: Callable[[], "FactorModel"],
        name: str = "model",
    ) -> "FactorModel":
        """Load a model, training and saving it first if it does not exist yet."""
        if not output.has(f"{name}/factors"):
            train_fn().save(output, name)
        return cls.load(output, name)

    @classmethod
    def load(cls, output: OutputFolder, name: str = "model") -> "FactorModel":
        """Read a saved model."""
        settings = AlsSettings(**output.read(f"{name}/settings").first().asDict())
        return cls.from_factors(output.read(f"{name}/factors"), settings)

    @classmethod
    def from_factors(cls, factors: DataFrame, settings: AlsSettings) -> "FactorModel":
        """Build a model from a table in the format returned by ``factors``."""
        value_columns = factors.drop("axis", "id").columns
        return cls(
            select_axis(factors, USERS, *value_columns),
            select_axis(factors, ITEMS, *value_columns),
            settings,
        )

    def factors(self) -> DataFrame:
        """Return the user and item factors as one table, keyed by ``axis`` and ``id``."""
        return union_axes(self.users, self.items)

    def with_keys(self) -> "FactorModel":
        """Add a dense surrogate ``id_key`` for each id, for systems that index the vectors."""
        numbered = add_sorted_row_numbers(self.factors(), ["id"], per=["axis"])
        keyed = numbered.selectExpr("axis", "id", "number AS id_key", "vector")
        return FactorModel.from_factors(keyed, self.settings)

    def vectors(self, axis: Axis) -> DataFrame:
        """Return the id and ``vector`` of every user or every book, depending on ``axis``."""
        return (self.users if axis == USERS else self.items).select(axis.id, "vector")

    def with_vectors(self, df: DataFrame, offered: Axis | None = None) -> DataFrame:
        """Add ``user_vector`` and ``item_vector``, dropping rows of unknown users or books.

        For top-N lists, pass the recommended axis as ``offered``. A few of its ids tend to dominate
        all lists, in which case their vectors are broadcast to avoid a skewed shuffle join.
        """
        joined = df
        for axis in (ITEMS, USERS) if offered == USERS else (USERS, ITEMS):
            vectors = self.vectors(axis)
            if axis == offered:
                vectors = broadcast_if_small(self.restrict(axis, df).vectors(axis))
            joined = joined.join(vectors.toDF(axis.id, f"{axis.name}_vector"), axis.id)
        return joined.select(*df.columns, "user_vector", "item_vector")

    def predict(self, df: DataFrame) -> DataFrame:
        """Apply ``with_vectors`` and add the unclamped dot product as ``prediction``."""
        prediction = dot("user_vector", "item_vector", self.settings.n_factors)
        return self.with_vectors(df).withColumn("prediction", prediction)

    def restrict(self, axis: Axis, allowed_ids: DataFrame) -> "FactorModel":
        """Return the model filtered to the users or books that occur in ``allowed_ids``."""
        field_name = "users" if axis == USERS else "items"
        ids = allowed_ids.select(axis.id).distinct()
        return replace(
            self,
            **{field_name: getattr(self, field_name).join(ids, axis.id, "left_semi")},
        )

    def top_books(self, n: int, exclude: DataFrame | None = None) -> DataFrame:
        """Return each user's top ``n`` books, omitting the distinct cells in ``exclude``."""
        excluded_pairs = (
            None
            if exclude is None
            else exclude.select(*CELL_KEYS).toDF("query", "target")
        )
        matches = top_matches(
            *self._sides(USERS, ITEMS), self.settings.n_factors, n, excluded_pairs
        )
        return _to_recommendations(matches, USERS)

    def near_top_books(self, n: int) -> DataFrame:
        """Approximate ``top_books`` using a shortlist of candidate books. Scores are exact."""
        matches = approx_top_matches(
            *self._sides(USERS, ITEMS), self.settings.n_factors, n
        )
        return _to_recommendations(matches, USERS)

    def top_users(self, n: int) -> DataFrame:
        """Return each book's top ``n`` users."""
        return _to_recommendations(
            top_matches(*self._sides(ITEMS, USERS), self.settings.n_factors, n), ITEMS
        )

    def similar_books(self, n: int) -> DataFrame:
        """Return each book's ``n`` nearest neighbors by cosine similarity, excluding itself."""
        n_factors = self.settings.n_factors
        books = self.items.select("item_id", unit("vector", n_factors))
        self_pairs = books.selectExpr("item_id AS query", "item_id AS target")
        matches = top_matches(
            books.toDF("query", "vector"),
            books.toDF("target", "vector"),
            n_factors,
            n,
            self_pairs,
        )
        return matches.selectExpr(
            "query AS item_id", "rank", "target AS neighbor_id", "score AS similarity"
        )

    def _sides(self, query_axis: Axis, offered: Axis) -> tuple[DataFrame, DataFrame]:
        queries = self.vectors(query_axis)
        targets = self.vectors(offered)
        return queries.toDF("query", "vector"), targets.toDF("target", "vector")


def _to_recommendations(matches: DataFrame, axis: Axis) -> DataFrame:
    return matches.selectExpr(
        f"query AS {axis.id}", "rank", f"target AS {axis.across}", "score"
    )
