"""Queries that ingest, clean and profile the ratings and the catalog."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import ingest
from shelfwise.operators import approximate, matrix, profiling
from shelfwise.operators.matrix import CELL_KEYS, ITEMS, USERS
from shelfwise.plans.inputs import (
    catalog,
    clean_log,
    output_folder,
    output_path,
    rating_files,
    repartitioned_log,
)
from shelfwise.sources.lines import read_lines
from shelfwise.sources.rating_files import audit_files, classify_rating_lines
from shelfwise.sources.tables import read_table, table_path


def ingest_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse well-formed lines into typed, cleaned ratings and quarantine malformed lines."""
    output = ingest.run_rating_ingest(
        spark, rating_files(data_dir), output_path(spark, output_dir)
    )
    return output.read("ratings")


def rating_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, rejected, repaired and duplicate lines in each rating file."""
    return audit_files(read_lines(spark, rating_files(data_dir), classify_rating_lines))


def ingest_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each book's latest title and author, and quarantine malformed catalog lines."""
    output_root = output_path(spark, output_dir)
    output = ingest.run_catalog_ingest(
        spark, table_path(data_dir, "book_lines"), output_root
    )
    return output.read("catalog")


def clean_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair the log's ratings, record the repair type and quarantine rows with missing IDs."""
    raw_ratings = read_table(spark, data_dir, "ratings")
    return ingest.ingest_rating_log(output_folder(spark, output_dir), raw_ratings)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to train or test using a deterministic 80/20 split."""
    return matrix.split(repartitioned_log(spark, data_dir))


def filter_min_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the ratings whose user and book each have at least two ratings."""
    ratings = clean_log(spark, data_dir).select("seq", *CELL_KEYS, "rating")
    return matrix.filter_by_min_ratings(ratings, min_rows=2)


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with all their books and ratings."""
    histories = matrix.collect_histories(clean_log(spark, data_dir), USERS)
    return histories.selectExpr("user_id", "n_ratings", "n_books", "entries AS history")


def item_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per book with all its raters and ratings."""
    histories = matrix.collect_histories(clean_log(spark, data_dir), ITEMS)
    return histories.selectExpr("item_id", "n_ratings", "n_raters", "entries AS raters")


def repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user-book pairs rated more than once, which carry extra weight in every model."""
    return profiling.find_repeated_ratings(clean_log(spark, data_dir))


def rating_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile matrix sparsity and skew, showing which degree bands generate the most pairs."""
    return profiling.degree_profile(
        matrix.aggregate_to_cells(clean_log(spark, data_dir))
    )


def approx_matrix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct counts of users, books and user-book pairs, per month and overall."""
    return approximate.estimate_distinct_counts(clean_log(spark, data_dir))


def uncatalogued_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rated book IDs missing from the catalog and suggest a match for mistyped ones."""
    cells = matrix.aggregate_to_cells(clean_log(spark, data_dir))
    return profiling.find_missing_from_catalog(cells, catalog(spark, data_dir))
