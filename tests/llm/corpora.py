"""Small test corpora. All texts are synthetic."""

import random
import string

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfwise.sources.tables import table_path
from tests.comparing import create_df

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "block count fingerprint first gram ids kept key lines passed place position receiver row run"
    " spans start turn value window words"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 3000) -> str:
    """Generate random text with twelve words per sentence and five sentences per line."""
    rng = random.Random(seed)
    separators = {11: ". ", 23: ". ", 35: ". ", 47: ". ", 59: ".\n"}
    words = (
        _generate_word(rng.randrange(vocabulary)) + separators.get(i % 60, " ")
        for i in range(n_words)
    )
    return "".join(words).rstrip(". \n") + "."


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering null and duplicate ids, duplicate rows, and null, empty, unusual and very long texts."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\r\n"),
        (903, "One"),
        (904, "Zwei  WÖRTER"),
        (None, generate_text(905, 70)),
        (None, None),
        (906, generate_text(906, 80)),
        (906, generate_text(906, 80)),
        (906, generate_text(907, 80)),
        (
            908,
            "emoji 🙂 and no-break İstanbul ΣΟΦΟΣ é \x00 nul\x1f <|endoftext|> end.",
        ),
        (909, generate_text(909, 30_000)),
        (910, "x" * 20_000),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of ``doc_id``, ``text`` and any ``extra_schema`` columns.

    Also add columns whose names collide with the operators' internal columns.
    """
    df = create_df(spark, rows, "doc_id long, text string" + extra_schema)
    return df.withColumns(
        {name: lit("extra") for name in COLLIDING_COLUMN_NAMES}
    ).repartition(3)


def read_table_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a generated table as a list of tuples."""
    table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def _generate_word(seed: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
