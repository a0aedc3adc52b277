"""Source tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "line_no long, file_name string, line string"

SCHEMAS = {
    "ratings": "seq long, user_id string, item_id string, rating double, rated_at timestamp",
    "rating_lines": LINES_SCHEMA,
    "book_lines": LINES_SCHEMA,
    "readers": "user_id string, country string, age int",
    "rating_changes": (
        "change_id long, user_id string, item_id string, op string, rating double,"
        " changed_at timestamp"
    ),
    "rec_requests": "request_id long, user_id string, item_id string, requested_at timestamp",
    "featured_books": "item_id string, campaign string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file source requires a directory or a glob; using a glob also matches a single-file table.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
