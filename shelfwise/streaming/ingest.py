"""Streaming ingestion of rating files and the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwise.jobs.maintenance import CurrentRatings
from shelfwise.operators.matrix import CELL_KEYS, split
from shelfwise.sources.lines import (
    ACCEPTED,
    HEADER,
    REJECTED,
    filter_lines_by_status,
    number_lines,
)
from shelfwise.sources.rating_files import RATINGS_SCHEMA, classify_rating_lines
from shelfwise.sources.tables import LINES_SCHEMA
from shelfwise.storage.versioned import AppendTable
from shelfwise.streaming.base import StreamJob


class RatingIngestJob(StreamJob):
    """Routes each incoming rating line to ``ratings``, ``rejected`` or ``headers`` exactly once.

    Accepts numbered lines, or raw text from ``stream_lines``, which it numbers in arrival order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = f"{RATINGS_SCHEMA}, file_name string, split string"
        self.ratings = AppendTable(spark, f"{folder}/ratings", schema)
        self.rejected = AppendTable(
            spark, f"{folder}/rejected_rating_lines", LINES_SCHEMA
        )
        self.headers = AppendTable(spark, f"{folder}/header_lines", LINES_SCHEMA)
        self._batch_sizes = AppendTable(spark, f"{folder}/batch_sizes", "count long")

    def land(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        classified_df = classify_rating_lines(batch_df)
        if "line_no" in batch_df.columns:
            return super().land(classified_df, batch_id)
        line_offset = (
            self._batch_sizes.read(batch_id - 1).agg(F.sum("count")).first()[0] or 0
        )
        numbered_df = number_lines(classified_df, first=line_offset + 1)
        self._batch_sizes.append(numbered_df.groupBy().count(), batch_id)
        return numbered_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.append(split(batch_df.where(col("status") == ACCEPTED)), batch_id)
        self.rejected.append(filter_lines_by_status(batch_df, REJECTED), batch_id)
        self.headers.append(filter_lines_by_status(batch_df, HEADER), batch_id)

    def result(self) -> DataFrame:
        """Return every line with its ``status`` and, if accepted, its rating and ``split``."""
        lines_df = self.ratings.read().withColumn("status", lit(ACCEPTED))
        for status, table in ((REJECTED, self.rejected), (HEADER, self.headers)):
            status_df = table.read().withColumn("status", lit(status))
            lines_df = lines_df.unionByName(status_df, allowMissingColumns=True)
        return lines_df.select(
            "line_no", "file_name", "status", *CELL_KEYS, "rating", "split"
        )


class ChangeFeedMergeJob(StreamJob):
    """Merges the change feed into ``CurrentRatings``. The merge is inherently idempotent."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.ratings = CurrentRatings(spark, folder)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.ratings.merge_changes(batch_df)

    def result(self) -> DataFrame:
        """Return the latest change for each user and book, including deletes."""
        return self.ratings.states.read().selectExpr(
            *CELL_KEYS,
            "rating",
            "deleted",
            "updated_at AS changed_at",
            "event_id AS change_id",
        )
