"""Input DataFrames and path helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators.matrix import (
    CELL_KEYS,
    clean_rating_log,
    split,
    aggregate_to_cells,
)
from shelfwise.operators.skew import repartition_small_scan
from shelfwise.sources.catalog_files import classify_catalog_lines, latest_books
from shelfwise.sources.lines import read_lines
from shelfwise.sources.tables import read_table, table_path
from shelfwise.storage.outputs import OutputFolder
from shelfwise.storage.scratch import materialize, scratch_path


def clean_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the rating log, with repaired ratings."""
    return clean_rating_log(read_table(spark, data_dir, "ratings"))


def repartitioned_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean log without timestamps, repartitioned so row hashing uses all cores."""
    return repartition_small_scan(
        clean_log(spark, data_dir).select("seq", *CELL_KEYS, "rating"), "seq"
    )


def split_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the clean log with its ``bucket`` and ``split`` columns."""
    return materialize(split(repartitioned_log(spark, data_dir)))


def log_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the full log to user-item matrix cells and materialize the result."""
    return materialize(aggregate_to_cells(clean_log(spark, data_dir)))


def split_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the full log's user-item cells with their ``bucket`` and ``split`` columns."""
    return materialize(split(aggregate_to_cells(clean_log(spark, data_dir))))


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the catalog, deduplicated to the latest record for each book."""
    lines = read_lines(
        spark, table_path(data_dir, "book_lines"), classify_catalog_lines
    )
    return materialize(latest_books(lines))


def rating_files(data_dir: str) -> str:
    """Return the path from which the jobs read the raw rating lines."""
    return table_path(data_dir, "rating_lines")


def output_path(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a scratch directory scoped to this run."""
    return output_dir or scratch_path(spark, "output")


def output_folder(spark: SparkSession, output_dir: str | None) -> OutputFolder:
    """Return an ``OutputFolder`` for writing tables under ``output_path``."""
    return OutputFolder(spark, output_path(spark, output_dir))
