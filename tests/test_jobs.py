"""End-to-end tests that run the batch jobs through the CLI on real text files."""

import pytest

from shelfwise.cli import main
from shelfwise.jobs import publishing
from shelfwise.operators.ranking import flatten_lists, nest_lists
from shelfwise.plans import (
    accuracy_sql,
    inputs_sql,
    preparation_sql,
    recommendations_sql,
)
from shelfwise.storage.outputs import OutputFolder
from shelfwise.storage.scratch import scratch_scope
from tests import small_site
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    create_df,
    to_sorted_rows,
    run_sql,
)

RECOMMENDATION_COLUMNS = ["user_id", "item_id", "score", "rank"]


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    """Write the edge-case dataset's rating and catalog files and return their directories."""
    input_dirs = {}
    for table_name in ("rating_lines", "book_lines"):
        input_dir = tmp_path_factory.mktemp(table_name)
        for file_name, lines in (
            small_site.generate_tables()[table_name].to_pandas().groupby("file_name")
        ):
            (input_dir / file_name).write_text(
                "".join(lines.line + "\n"), encoding="utf-8"
            )
        input_dirs[table_name] = str(input_dir)
    return input_dirs


def column(data_dir, select_list, subquery):
    return to_sorted_rows(run_sql(data_dir, f"SELECT {select_list} FROM {subquery}"))


def test_item_cf_job_preserves_file_order_and_empty_lists(
    spark, odd_dir, files, tmp_path, capsys
):
    command = ["item-cf", files["rating_lines"], str(tmp_path), "--pairs", "first"]
    main(command)
    lists = spark.read.parquet(str(tmp_path / "recommendations"))
    flat_df = flatten_lists(lists).select(*RECOMMENDATION_COLUMNS)
    assert_matches_sql(flat_df, odd_dir, recommendations_sql.ITEM_CF_FIRST_PAIR)
    train_users = column(odd_dir, "DISTINCT user_id", inputs_sql.TRAIN_LINES)
    assert_rows_equal(lists.select("user_id"), train_users)
    assert lists.where("size(recommendations) = 0").count() > 0
    errors_sql = f"FROM ({accuracy_sql.ITEM_CF_MAE}) WHERE pair_mode = 'first'"
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "errors")), odd_dir, errors_sql
    )

    with pytest.raises(SystemExit, match="1"):
        main(command)
    assert "will not be overwritten" in capsys.readouterr().err


def test_user_cf_job_truncates_and_exports_lists(spark, odd_dir, files, tmp_path):
    main(["user-cf", files["rating_lines"], str(tmp_path), "--top", "3"])
    flat_df = flatten_lists(
        spark.read.parquet(str(tmp_path / "recommendations"))
    ).select(*RECOMMENDATION_COLUMNS)
    assert_matches_sql(
        flat_df, odd_dir, f"FROM ({recommendations_sql.USER_CF}) WHERE rank <= 3"
    )

    main(["export", str(tmp_path), "recommendations", str(tmp_path / "json")])
    exported = spark.read.json(str(tmp_path / "json"), publishing.LISTS_SCHEMA)
    assert_rows_equal(
        flatten_lists(exported).select(*RECOMMENDATION_COLUMNS), to_sorted_rows(flat_df)
    )


@pytest.mark.parametrize("options", [[], ["--hashed-ids"]])
def test_als_job_writes_all_outputs(spark, odd_dir, files, tmp_path, options):
    paths = [files["book_lines"], files["rating_lines"], str(tmp_path)]
    main(["als", *paths, "--factors", "3", "--iterations", "2", "--top", "4", *options])
    output = OutputFolder(spark, str(tmp_path))
    list_sizes = (
        output.read("recommendations").selectExpr("size(recommendations)").distinct()
    )
    assert_rows_equal(list_sizes, [(4,)])
    assert_rows_equal(
        output.read("model/factors").selectExpr("size(vector)").distinct(), [(3,)]
    )
    assert_rows_equal(
        output.read("errors").where("value > 0").drop("value"),
        [(split, metric) for split in ("train", "test") for metric in ("mse", "rmse")],
    )
    expected_users = column(odd_dir, "DISTINCT user_id", inputs_sql.ACCEPTED_LINES)
    assert_rows_equal(output.read("user_ids").select("user_id"), expected_users)
    catalog_join_sql = f"{inputs_sql.ACCEPTED_LINES} r LEFT JOIN {inputs_sql.CATALOG} c USING (item_id)"
    expected_books = column(odd_dir, "DISTINCT item_id, title", catalog_join_sql)
    assert_rows_equal(
        output.read("item_ids").select("item_id", "title"), expected_books
    )

    serving_dir = tmp_path / "served"
    main(
        [
            "recommend",
            str(tmp_path),
            str(serving_dir),
            "--users",
            "77",
            "nobody",
            "--top-books",
            "2",
        ]
    )
    actual = OutputFolder(spark, str(serving_dir)).read("answers")[
        "axis", "id", "known", "n_answers"
    ]
    assert_rows_equal(actual, [("user", "77", True, 2), ("user", "nobody", False, 0)])


def test_rejected_lines_are_quarantined_with_file_name_and_line_number(
    spark, odd_dir, files, tmp_path
):
    main(["ingest-ratings", files["rating_lines"], str(tmp_path)])
    rejected_sql = f"""
        SELECT row_number() OVER (ORDER BY line_no) AS line_no, l.file_name, line
        FROM rating_lines l JOIN {inputs_sql.LINES} c USING (line_no) QUALIFY status = 'rejected'
    """
    quarantine = spark.read.parquet(str(tmp_path / "rejected_rating_lines"))
    assert quarantine.count() > len(small_site.MALFORMED_LINES)
    assert_matches_sql(quarantine, odd_dir, rejected_sql)


def test_catalog_job_line_counts_reconcile_with_input(spark, odd_dir, files, tmp_path):
    main(["ingest-catalog", files["book_lines"], str(tmp_path)])
    output = OutputFolder(spark, str(tmp_path))
    books = output.read("catalog").drop("line_no")
    assert_rows_equal(books, column(odd_dir, "* EXCLUDE line_no", inputs_sql.CATALOG))
    n_accepted = books.groupBy().sum("n_lines").first()[0]
    n_headers = 2
    n_rejected = output.read("rejected_book_lines").count()
    assert n_accepted + n_headers + n_rejected == len(
        small_site.generate_tables()["book_lines"]
    )


def test_both_output_formats_preserve_edge_case_ids_and_empty_lists(spark, tmp_path):
    rows = [("007", book, i / 7) for i, book in enumerate(small_site.BOOKS + ['"\n\\'])]
    scores = create_df(spark, rows, "user_id string, item_id string, score double")
    lists = nest_lists(
        scores, everyone=create_df(spark, [("007",), (" ",)], "user_id string")
    )
    output = OutputFolder(spark, str(tmp_path))
    publishing.publish_lists(output, {"item": lists})
    expected_entries = [(score, book) for _, book, score in reversed(rows)]
    for file_format in publishing.OUTPUT_FORMATS:
        assert_rows_equal(
            publishing.read_published(output, file_format),
            [("item", "007", len(rows), expected_entries), ("item", " ", 0, [])],
        )


def test_queries_can_be_listed_and_run(spark, odd_dir, tmp_path, capsys):
    main(["queries"])
    assert "repeated_ratings" in capsys.readouterr().out
    main(["query", "repeated_ratings", odd_dir, str(tmp_path)])
    result = spark.read.parquet(str(tmp_path / "result"))
    assert_matches_sql(result, odd_dir, preparation_sql.REPEATED_RATINGS)


def test_query_writes_rejected_rows_to_output_dir(spark, odd_dir, tmp_path):
    with scratch_scope(spark):
        main(["query", "clean_ratings", odd_dir, str(tmp_path)])
    rejected = spark.read.parquet(str(tmp_path / "rejected_rows"))
    assert not rejected.isEmpty()
    assert_matches_sql(
        rejected, odd_dir, "FROM ratings WHERE user_id IS NULL OR item_id IS NULL"
    )


def test_user_in_every_audience_gets_one_sorted_list(spark, tmp_path):
    ratings = [(f"u{i % 40}", f"b{i}", str(1 + i % 10)) for i in range(1_500)]
    ratings += [("all", book, "5") for _, book, _ in ratings]
    (tmp_path / "r.csv").write_text(
        "".join(f"{small_site.format_csv_line(row, False)}\n" for row in ratings)
    )
    main(["user-cf", str(tmp_path / "r.csv"), str(tmp_path / "out")])
    output = OutputFolder(spark, str(tmp_path / "out"))
    [(_, entries)] = to_sorted_rows(
        output.read("recommendations").where("user_id = 'all'")
    )
    flat_df = output.read("audiences").where("user_id = 'all'")[
        "score", "item_id", "rank"
    ]
    assert len(entries) > 1_000 and list(entries) == sorted(
        to_sorted_rows(flat_df), reverse=True
    )
