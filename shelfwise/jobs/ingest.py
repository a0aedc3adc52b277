"""Ingest raw files and logs into typed tables. Bad records are quarantined and never fail a job."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.concurrency import run_concurrently
from shelfwise.operators.matrix import clean_rating_log, has_user_and_item, split
from shelfwise.sources.catalog_files import (
    CATALOG_SCHEMA,
    classify_catalog_lines,
    latest_books,
)
from shelfwise.sources.lines import REJECTED, filter_lines_by_status, read_lines
from shelfwise.sources.rating_files import (
    RATINGS_SCHEMA,
    accepted_ratings,
    classify_rating_lines,
)
from shelfwise.storage.outputs import OutputFolder, job_output

_Transform = Callable[[DataFrame], DataFrame]


def run_rating_ingest(
    spark: SparkSession, ratings_path: str, output_dir: str
) -> OutputFolder:
    """Load rating text files. Writes ``ratings`` and ``rejected_rating_lines``."""
    with job_output(
        spark, output_dir, job="ingest-ratings", ratings=ratings_path
    ) as output:
        ingest_ratings(output, ratings_path, with_split=False)
    return output


def run_catalog_ingest(
    spark: SparkSession, books_path: str, output_dir: str
) -> OutputFolder:
    """Load catalog text files. Writes ``catalog`` and ``rejected_book_lines``."""
    with job_output(
        spark, output_dir, job="ingest-catalog", books=books_path
    ) as output:
        ingest_catalog(output, books_path)
    return output


def ingest_ratings(
    output: OutputFolder, ratings_path: str, with_split: bool = True
) -> DataFrame:
    """Validate, quarantine and optionally split ratings as every recommender job's first step."""

    def build_ratings(lines: DataFrame) -> DataFrame:
        valid_df = accepted_ratings(lines).to(StructType.fromDDL(RATINGS_SCHEMA))
        return split(valid_df) if with_split else valid_df

    transforms = {
        "ratings": build_ratings,
        "rejected_rating_lines": _filter_rejected_lines,
    }
    return _ingest_lines(output, ratings_path, classify_rating_lines, transforms)


def ingest_catalog(output: OutputFolder, books_path: str) -> DataFrame:
    """Validate catalog files, quarantine invalid lines and write one row per book."""
    schema = StructType.fromDDL(CATALOG_SCHEMA)
    transforms = {
        "catalog": lambda lines: latest_books(lines).to(schema),
        "rejected_book_lines": _filter_rejected_lines,
    }
    return _ingest_lines(output, books_path, classify_catalog_lines, transforms)


def ingest_rating_log(output: OutputFolder, rating_log: DataFrame) -> DataFrame:
    """Write cleaned ``ratings`` from a typed log; rows missing an id go to ``rejected_rows``."""
    output.ensure("rejected_rows", lambda: rating_log.where(~has_user_and_item()))
    return output.ensure("ratings", lambda: clean_rating_log(rating_log))


def _ingest_lines(
    output: OutputFolder,
    path: str,
    classify: _Transform,
    transforms: dict[str, _Transform],
) -> DataFrame:
    """Build tables from classified lines and return the first. Skips the read if all exist."""
    lines = (
        None
        if all(map(output.has, transforms))
        else read_lines(output.spark, path, classify)
    )
    steps = (
        partial(output.ensure, name, partial(transforms[name], lines))
        for name in transforms
    )
    return run_concurrently(output.spark, *steps)[0]


def _filter_rejected_lines(lines: DataFrame) -> DataFrame:
    return filter_lines_by_status(lines, REJECTED)
