"""Streaming jobs match their reference SQL despite out-of-order input and mid-batch failures."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shelfwise.cli import main
from shelfwise.plans import streams_sql, updates_sql
from shelfwise.storage.files import Location
from shelfwise.streaming.ingest import RatingIngestJob
from shelfwise.streaming.launch import STREAMS, open_stream
from tests import small_site
from tests.comparing import assert_matches_sql, assert_rows_equal, to_pandas
from tests.factor_checks import assert_top_n_lists, split_factors, rmse, query_to_pandas

EXPECTED_SQL = {
    "rating-lines": streams_sql.STREAM_INGEST_RATINGS,
    "current-ratings": streams_sql.STREAM_CURRENT_RATINGS,
    "book-stats": streams_sql.STREAM_BOOK_STATS,
    "trending": streams_sql.STREAM_TRENDING_BOOKS,
    "similarity": streams_sql.STREAM_ITEM_SIMILARITY,
    "requests": streams_sql.STREAM_SERVE_REQUESTS,
    "errors": streams_sql.STREAM_ERROR_MONITOR,
}


class StreamSourceSimulator:
    """Copy a dataset and deliver one job's source table in batches, with rows in random order."""

    def __init__(self, spark, name, data_dir, folder, n_pieces):
        source_name = f"{STREAMS[name][1]}.parquet"
        shutil.copytree(
            data_dir, folder / "site", ignore=shutil.ignore_patterns(source_name)
        )
        (folder / "site").chmod(0o755)
        self.inbox = folder / "site" / source_name
        self.inbox.mkdir()
        source_table = pq.read_table(f"{data_dir}/{source_name}")
        permutation = np.random.default_rng(3).permutation(len(source_table))
        self.pieces = [
            source_table.take(indices)
            for indices in np.array_split(permutation, n_pieces)
        ]
        self.open = lambda: open_stream(
            spark, name, str(folder / "site"), str(folder / "job"), 1
        )

    def deliver(self):
        pq.write_table(self.pieces.pop(), self.inbox / f"{len(self.pieces)}.parquet")

    def run(self):
        job, stream = self.open()
        return job.catch_up(stream)

    def run_until_first_commit(self):
        """Fail the job after it commits one table, before the other tables or the batch commit."""
        job, stream = self.open()
        original_touch = Location.touch

        def touch_and_fail(marker):
            original_touch(marker)
            raise InterruptedError("made-up stop")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Location, "touch", touch_and_fail)
            with pytest.raises(StreamingQueryException, match="made-up stop"):
                job.catch_up(stream)


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_restarted_stream_processes_rows_exactly_once(spark, odd_dir, tmp_path, name):
    simulator = StreamSourceSimulator(spark, name, odd_dir, tmp_path, n_pieces=3)
    simulator.deliver()
    assert not simulator.run().isEmpty()
    simulator.deliver()
    simulator.run_until_first_commit()
    simulator.deliver()
    assert_matches_sql(simulator.run(), odd_dir, EXPECTED_SQL[name])


def test_als_stream_resumes_from_saved_model(spark, sample_dir, tmp_path):
    simulator = StreamSourceSimulator(spark, "als", sample_dir, tmp_path, n_pieces=2)
    job, _ = simulator.open()
    initial_users, initial_books = split_factors(to_pandas(job.factors.read()))
    simulator.deliver()
    simulator.run_until_first_commit()
    simulator.deliver()
    recs = to_pandas(simulator.run())

    users, books = split_factors(to_pandas(job.factors.read()))
    ratings = query_to_pandas(sample_dir, f"({updates_sql.MERGE_RATING_CHANGES})")
    assert (set(users), set(books)) == (set(ratings.user_id), set(ratings.item_id))
    assert_top_n_lists(recs, "user_id", "item_id", users, books, 10)
    assert rmse(ratings, users, books) < ratings.rating.std() / 2

    unchanged_users = set(initial_users) - set(
        query_to_pandas(sample_dir, "rating_changes").user_id
    )
    assert unchanged_users and all(
        (users[user] == initial_users[user]).all() for user in unchanged_users
    )
    changes = ratings[ratings.source == "rating_changes"]
    changes = changes[
        changes.user_id.isin(initial_users) & changes.item_id.isin(initial_books)
    ]
    assert rmse(changes, users, books) < rmse(changes, initial_users, initial_books) / 2


def test_line_numbering_continues_across_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    job_dir = str(tmp_path / "job")
    input_dir.mkdir()
    line = small_site.format_csv_line(["101", "000000001X", "0"], wrapped=True)
    for name, text in (
        ("z.csv", f'"user";"item";"rating"\n{line}\n'),
        ("a.csv", f"{line}\n\n"),
    ):
        (input_dir / name).write_text(text)
        main(["stream", "rating-files", str(input_dir), job_dir])
    assert_rows_equal(
        RatingIngestJob(spark, job_dir)
        .result()
        .select("line_no", "file_name", "status", "rating"),
        [
            (1, "z.csv", "header", None),
            (2, "z.csv", "accepted", 1.0),
            (3, "a.csv", "accepted", 1.0),
            (4, "a.csv", "rejected", None),
        ],
    )
