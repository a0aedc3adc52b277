"""Output schemas and file formats for published recommendations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, size

from shelfwise.operators.ranking import nest_lists
from shelfwise.storage.outputs import OutputFolder

LISTS_SCHEMA = "user_id string, recommendations array<struct<score: double, item_id: string, rank: int>>"
PUBLISHED_SCHEMA = (
    "method string, user_id string, n_books int,"
    " recommendations array<struct<score: double, item_id: string>>"
)
OUTPUT_FORMATS = ("parquet", "json")


def build_ranked_lists(
    ranked_df: DataFrame, everyone: DataFrame | None = None
) -> DataFrame:
    """Call ``nest_lists`` with the fields all jobs write: ``score``, ``item_id`` and ``rank``."""
    return nest_lists(ranked_df, ("score", "item_id", "rank"), everyone)


def publish_lists(
    output: OutputFolder,
    lists_by_method: Mapping[str, DataFrame],
    formats: Sequence[str] = OUTPUT_FORMATS,
) -> None:
    """Union each method's nested lists and write one ``lists_<format>`` table per format."""
    labelled_dfs = [
        lists_df.select(
            lit(method).alias("method"),
            "user_id",
            size("recommendations").alias("n_books"),
            "recommendations",
        )
        for method, lists_df in lists_by_method.items()
    ]
    combined_df = reduce(DataFrame.unionByName, labelled_dfs)
    for file_format in formats:
        # Write each format from the previous one's output, so the lists are computed only once.
        combined_df = output.write(f"lists_{file_format}", combined_df, file_format)


def read_published(output: OutputFolder, file_format: str = "parquet") -> DataFrame:
    """Read published lists with an explicit schema, so numeric-looking ids remain strings."""
    return output.read(f"lists_{file_format}", PUBLISHED_SCHEMA, file_format)
