"""Tests for reading text files and validating their lines. The malformed lines are synthetic."""

import gzip
import random

import pytest

from shelfwise.plans import preparation, preparation_sql
from shelfwise.sources.lines import read_lines
from shelfwise.sources.rating_files import classify_rating_lines
from shelfwise.sources.tables import LINES_SCHEMA
from tests import small_site
from tests.comparing import assert_matches_sql, assert_rows_equal, create_df, settings
from tests.small_site import format_csv_line

RATING_PARSE_CASES = {
    "8": (8.0, "none"),
    " 7 ": (7.0, "none"),
    "\t7.5": (7.5, "none"),
    "-2": (-2.0, "none"),
    "+6": (6.0, "none"),
    "9.": (9.0, "none"),
    ".5": (0.5, "none"),
    "1e1": (10.0, "none"),
    "0": (1.0, "zero"),
    "-0.0": (1.0, "zero"),
    **dict.fromkeys(
        [
            "",
            ".",
            "n/a",
            "5d",
            "4f",
            "7,5",
            "nan",
            "inf",
            "1e999",
            "0x1p3",
            "٧",
            "7\n",
            "7 7",
        ],
        (3.0, "unreadable"),
    ),
}


def create_lines_df(spark, texts):
    return create_df(
        spark,
        [(line_no, "f.csv", text) for line_no, text in enumerate(texts)],
        LINES_SCHEMA,
    )


@pytest.mark.parametrize("wrapped", [True, False])
def test_rating_values_are_parsed_or_repaired(spark, wrapped):
    lines_df = create_lines_df(
        spark,
        [
            format_csv_line(["007", " 00001X", text], wrapped)
            for text in RATING_PARSE_CASES
        ],
    )
    assert_rows_equal(
        classify_rating_lines(lines_df).select(
            "line_no", "user_id", "item_id", "rating", "repair"
        ),
        [
            (line_no, "007", " 00001X", *expected)
            for line_no, expected in enumerate(RATING_PARSE_CASES.values())
        ],
    )


def test_only_well_formed_rating_lines_are_accepted(spark):
    status_by_line = {
        '"101;""000000001X"";""8"""': "accepted",
        '"101";"000000001X";"8"': "accepted",
        '"user";"book";"8"': "accepted",
        '"user;""item"";""rating"""': "header",
        '"user";"item";"7"': "header",
        '"101";"000000001X";"8"\n': "rejected",
        '"101;""000000001X"";"8"': "rejected",
        '"101";"0";"8";"9"': "rejected",
        '"";"0";"8"': "rejected",
        "": "rejected",
        "9" * 100_000: "rejected",
    }
    classified_df = classify_rating_lines(create_lines_df(spark, status_by_line))
    assert_rows_equal(
        classified_df.select("line_no", "status"),
        list(enumerate(status_by_line.values())),
    )


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    files = {
        "a.csv": [f"a{i}" for i in range(5)],
        "b.csv": [f"b{i}" if i % 50 else "" for i in range(3_000)],
        "c.csv.gz": ["c0", "c1"],
    }
    (tmp_path / "a.csv").write_bytes("\r\n".join(files["a.csv"]).encode())
    (tmp_path / "b.csv").write_text("\n".join(files["b.csv"]) + "\n")
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress(b"c0\nc1\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = read_lines(spark, str(tmp_path))
    expected_lines = [(name, text) for name, texts in files.items() for text in texts]
    assert_rows_equal(
        lines_df,
        [(line_no, *line) for line_no, line in enumerate(expected_lines, start=1)],
    )


def test_parsing_fuzzed_lines_matches_reference_sql(spark, tmp_path):
    rng = random.Random(2)

    def generate_fuzzed_line(line_no):
        fields = [
            "".join(rng.choices('";\\ 7e.-é', k=rng.randrange(4))) for _ in range(3)
        ]
        line = format_csv_line(
            [str(line_no), *fields[: rng.choice([2, 2, 3])]], rng.random() < 0.5
        )
        pos = rng.randrange(len(line))
        return (
            line[:pos]
            + rng.choice(["", "", '"', ";"])
            + line[pos + rng.choice([0, 0, 1]) :]
        )

    texts = [generate_fuzzed_line(line_no) for line_no in range(20_000)]
    lines = create_lines_df(spark, texts).toArrow()
    data_dir = small_site.write(tmp_path, {"rating_lines": lines, "book_lines": lines})
    for query, sql in (
        (preparation.ingest_ratings, preparation_sql.INGEST_RATINGS),
        (preparation.ingest_catalog, preparation_sql.INGEST_CATALOG),
    ):
        accepted_df = query(spark, data_dir)
        assert 1_000 < accepted_df.count() < 15_000
        assert_matches_sql(accepted_df, data_dir, sql)
