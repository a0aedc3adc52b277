"""Queries that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.plans.inputs import output_path
from shelfwise.streaming.launch import open_stream


def stream_ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every ingested rating line with its status and, if accepted, its rating and split."""
    return _run_stream_job(spark, "rating-lines", data_dir, output_dir)


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest state of every rating in the change feed, including deletes."""
    return _run_stream_job(spark, "current-ratings", data_dir, output_dir)


def stream_book_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each book's rating count and mean, after deduplicating redelivered ratings."""
    return _run_stream_job(spark, "book-stats", data_dir, output_dir)


def stream_trending_books(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten books by distinct raters in each seven-day sliding window."""
    return _run_stream_job(spark, "trending", data_dir, output_dir)


def stream_item_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return item similarities computed incrementally across micro-batches."""
    return _run_stream_job(spark, "similarity", data_dir, output_dir)


def stream_serve_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend five books per request: those similar to the viewed book, then popular ones."""
    return _run_stream_job(spark, "requests", data_dir, output_dir)


def stream_error_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the item-based model's daily prediction error on ratings received after training."""
    return _run_stream_job(spark, "errors", data_dir, output_dir)


def stream_als_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each user's top ten books from ALS, fit on the log and updated by the change feed."""
    return _run_stream_job(spark, "als", data_dir, output_dir)


def _run_stream_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    job, stream_df = open_stream(spark, name, data_dir, output_path(spark, output_dir))
    return job.catch_up(stream_df)
