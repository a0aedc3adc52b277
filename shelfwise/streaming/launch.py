"""Registry and launcher for the streaming jobs and their source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.operators.matrix import clean_rating_log, aggregate_to_cells
from shelfwise.sources.lines import stream_lines
from shelfwise.sources.tables import read_table, stream_table
from shelfwise.storage.scratch import materialize
from shelfwise.streaming.base import StreamJob
from shelfwise.streaming.ingest import ChangeFeedMergeJob, RatingIngestJob
from shelfwise.streaming.models import FactorRefreshJob, IncrementalSimilarityJob
from shelfwise.streaming.serving import ErrorMonitorJob, RecommendationServingJob
from shelfwise.streaming.statistics import BookStatsJob, TrendingBooksJob

# Maps job name to (job class, source table). None means the source is a directory of text files.
STREAMS: dict[str, tuple[type[StreamJob], str | None]] = {
    "rating-files": (RatingIngestJob, None),
    "rating-lines": (RatingIngestJob, "rating_lines"),
    "current-ratings": (ChangeFeedMergeJob, "rating_changes"),
    "book-stats": (BookStatsJob, "ratings"),
    "trending": (TrendingBooksJob, "ratings"),
    "similarity": (IncrementalSimilarityJob, "ratings"),
    "requests": (RecommendationServingJob, "rec_requests"),
    "errors": (ErrorMonitorJob, "rating_changes"),
    "als": (FactorRefreshJob, "rating_changes"),
}


def open_stream(
    spark: SparkSession,
    name: str,
    source: str,
    folder: str,
    files_per_batch: int | None = None,
) -> tuple[StreamJob, DataFrame]:
    """Return the named job, which writes to ``folder``, and its input stream from ``source``.

    Jobs that need an initial model build it from the rating log in ``source``.
    """
    job_class, source_table = STREAMS[name]
    if job_class in (RecommendationServingJob, ErrorMonitorJob):
        cells_df = materialize(
            aggregate_to_cells(clean_rating_log(read_table(spark, source, "ratings")))
        )
        job = job_class(spark, folder, cells_df)
    else:
        job = job_class(spark, folder)
    if job_class is FactorRefreshJob:
        job.bootstrap(read_table(spark, source, "ratings"))
    if source_table is None:
        return job, stream_lines(spark, source, files_per_batch)
    return job, stream_table(spark, source, source_table, files_per_batch)


def start_stream(
    spark: SparkSession,
    name: str,
    source: str,
    folder: str,
    interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start or resume a job. Without an ``interval``, it processes available input and stops."""
    job, stream_df = open_stream(spark, name, source, folder, files_per_batch)
    return job.start(stream_df, interval)
