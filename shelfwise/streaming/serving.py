"""Streaming jobs that use a fixed model to serve recommendations and monitor prediction error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfwise.functions.dates import utc_day
from shelfwise.operators.changes import feed_events
from shelfwise.operators.matrix import CELL_KEYS, ITEMS
from shelfwise.operators.prediction import (
    fit_neighbors,
    predict_cells,
    with_predictions,
)
from shelfwise.operators.serving import (
    most_similar_books,
    popular_ids,
    similar_with_fallback,
)
from shelfwise.operators.skew import restrict, drop_local_duplicates
from shelfwise.storage.scratch import materialize
from shelfwise.storage.versioned import AppendTable, KeyedTable
from shelfwise.streaming.base import StreamJob


class RecommendationServingJob(StreamJob):
    """Recommend ``n`` books once per request, using a model built from ``cells`` at startup."""

    def __init__(self, spark: SparkSession, folder: str, cells: DataFrame, n: int = 5):
        super().__init__(spark, folder)
        self.cells = cells
        self.n = n
        self.similar = materialize(
            most_similar_books(cells).select("source", "target", "rank")
        )
        self.popular = popular_ids(cells)
        schema = "request_id long, position int, item_id string, source string"
        self.table = AppendTable(spark, f"{folder}/answers", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_local_duplicates(
            stream.select("request_id", *CELL_KEYS)
        ).dropDuplicates(["request_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        user_ratings = restrict(self.cells, batch, "user_id")
        recommendations = similar_with_fallback(
            batch, self.similar, self.popular, user_ratings, self.n
        )
        self.table.append(recommendations, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class ErrorMonitorJob(StreamJob):
    """Track the daily MAE on new change feed ratings of an item-based model fit on ``cells``."""

    def __init__(self, spark: SparkSession, folder: str, cells: DataFrame):
        super().__init__(spark, folder)
        self.cells = cells
        self.neighbors = fit_neighbors(cells, ITEMS)
        schema = "day date, n_ratings long, n_predicted long, error_sum double"
        self.table = KeyedTable(spark, f"{folder}/daily_errors", schema, ["day"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        upserts = feed_events(stream).where(
            ~col("deleted") & col("updated_at").isNotNull()
        )
        ratings = upserts.select(
            "event_id", utc_day(col("updated_at")).alias("day"), *CELL_KEYS, "rating"
        )
        return drop_local_duplicates(ratings).dropDuplicates(["event_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        targets = materialize(batch.select(*CELL_KEYS).distinct())
        user_ratings = restrict(self.cells, targets, "user_id")
        predictions = predict_cells(
            targets, user_ratings, ITEMS, neighbors=self.neighbors
        )
        batch_errors = with_predictions(batch, predictions).selectExpr(
            "day",
            "1L AS n_ratings",
            "bigint(prediction IS NOT NULL) AS n_predicted",
            "abs(prediction - rating) AS error_sum",
        )
        sum_exprs = [
            F.sum(name).alias(name) for name in batch_errors.drop("day").columns
        ]
        daily_totals = (
            batch_errors.unionByName(self.table.read(batch_id - 1))
            .groupBy("day")
            .agg(*sum_exprs)
        )
        self.table.replace(daily_totals, batch_id)

    def result(self) -> DataFrame:
        return self.table.read().selectExpr(
            "day",
            "n_ratings",
            "n_predicted",
            "try_divide(error_sum, n_predicted) AS mae",
        )
