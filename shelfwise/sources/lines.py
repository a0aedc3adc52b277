"""Read text files as numbered lines with columns ``line_no``, ``file_name`` and ``line``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8

from shelfwise.operators.numbering import add_row_numbers
from shelfwise.operators.skew import repartition_small_scan
from shelfwise.sources.tables import LINES_SCHEMA

ACCEPTED = "accepted"
HEADER = "header"
REJECTED = "rejected"

_FILE_SPLIT_COLUMNS = ["file_path", "split_start"]


def read_lines(
    spark: SparkSession,
    path: str,
    parse: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Read and parse a text file, directory or glob pattern, optionally compressed.

    ``parse`` must be a row-wise transformation that passes unknown columns through. Text input is
    parsed first, then materialized once to assign line numbers. A path ending in ``.parquet`` is
    read as a table of already numbered lines and is parsed during the scan.
    """
    if str(path).rstrip("/").endswith(".parquet"):
        lines_df = spark.read.schema(LINES_SCHEMA).parquet(str(path))
        # The generator blocks predicate pushdown, which would re-parse each line for every filter.
        return parse(repartition_small_scan(lines_df, "line_no")).selectExpr(
            "inline(array(struct(*)))"
        )
    return number_lines(parse(_with_file_metadata(spark.read.text(str(path)))))


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of text files as a stream. Pass each micro-batch to ``number_lines``."""
    reader = spark.readStream.schema("value string")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(str(input_dir)))


def number_lines(text_df: DataFrame, first: int = 1) -> DataFrame:
    """Assign consecutive line numbers to a fresh text scan, across files ordered by path."""
    numbered_df = add_row_numbers(text_df, chunk=_FILE_SPLIT_COLUMNS)
    line_no = (col("number") + first).alias("line_no")
    return numbered_df.select(line_no, *text_df.drop(*_FILE_SPLIT_COLUMNS).columns)


def filter_lines_by_status(classified_df: DataFrame, status: str) -> DataFrame:
    """Return the line number, file name and text of the lines with the given status."""
    return classified_df.where(col("status") == status).select(
        "line_no", "file_name", "line"
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        "_metadata.file_path",
        "_metadata.file_name",
        col("_metadata.file_block_start").alias("split_start"),
        make_valid_utf8("value").alias("line"),
    )
