"""Command-line interface: ``python -m shelfwise <command> ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import SparkSession

from shelfwise.jobs.comparison import run_comparison
from shelfwise.jobs.factorization import run_als
from shelfwise.jobs.ingest import run_catalog_ingest, run_rating_ingest
from shelfwise.jobs.maintenance import run_refresh
from shelfwise.jobs.neighborhood import PAIR_MODES, run_item_cf, run_user_cf
from shelfwise.jobs.serving import run_recommend
from shelfwise.operators.factor_model import AlsSettings
from shelfwise.plans import (
    accuracy,
    factorization,
    graphs,
    identifiers,
    preparation,
    recommendations,
    similarities,
    streams,
    updates,
)
from shelfwise.plans.running import Query, discover_queries, write_result
from shelfwise.session import build_session
from shelfwise.storage.outputs import OutputFolder
from shelfwise.streaming.launch import STREAMS, start_stream

_QUERY_MODULES = (
    preparation,
    identifiers,
    similarities,
    recommendations,
    accuracy,
    factorization,
    graphs,
    updates,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in discover_queries(module).items()
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    handler = options.pop("run")
    if handler is None:
        for name, query in get_all_queries().items():
            print(f"{name:32}{_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    try:
        handler(build_session(f"shelfwise {command}"), **options)
    except (FileExistsError, FileNotFoundError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Book recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=handler.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    for name, handler in (("item-cf", run_item_cf), ("user-cf", run_user_cf)):
        neighborhood = add_command(name, handler, "ratings_path", "output_dir")
        neighborhood.add_argument("--pairs", dest="pair_mode", choices=PAIR_MODES)
        neighborhood.add_argument(
            "--top", dest="n", type=_positive_int, help="list length (50)"
        )

    als = add_command("als", _run_als, "books_path", "ratings_path", "output_dir")
    als.add_argument(
        "--hashed-ids", action="store_true", help="hash ids, merging collisions"
    )
    als.add_argument("--top", dest="n", type=_positive_int, help="list length (10)")
    als.add_argument(
        "--factors", dest="n_factors", type=_positive_int, help="vector length (5)"
    )
    als.add_argument("--iterations", type=_positive_int, help="alternations (10)")
    als.add_argument("--penalty", type=float, help="ridge penalty per rating (0.01)")
    als.add_argument("--seed", type=int, help="seed of the starting vectors (11)")

    recommend = add_command("recommend", _run_recommend, "model_dir", "output_dir")
    recommend.add_argument(
        "--users", nargs="+", metavar="ID", help="users to find books for"
    )
    recommend.add_argument(
        "--books", nargs="+", metavar="ID", help="books to find users for"
    )
    recommend.add_argument(
        "--requests", help="a Parquet table with user_id, item_id or both"
    )
    recommend.add_argument(
        "--top-books", dest="n_books", type=_positive_int, help="per user (20)"
    )
    recommend.add_argument(
        "--top-users", dest="n_users", type=_positive_int, help="per book (10)"
    )

    add_command("compare", run_comparison, "ratings_path", "output_dir")
    add_command("ingest-ratings", run_rating_ingest, "ratings_path", "output_dir")
    add_command("ingest-catalog", run_catalog_ingest, "books_path", "output_dir")
    add_command("export", _export_table, "output_dir", "table", "target")
    add_command("refresh", run_refresh, "data_dir", "folder")

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "source", help="the data folder; for rating-files, a folder of text files"
    )
    stream.add_argument(
        "folder", help="where the job keeps its tables and its checkpoint"
    )
    stream.add_argument(
        "--every", dest="interval", help="keep running, e.g. '1 minute'"
    )
    stream.add_argument("--files-per-batch", type=_positive_int)

    query = add_command("query", _run_query)
    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("output_dir")

    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        run=None
    )
    return parser


def _run_als(spark: SparkSession, **options) -> None:
    """Train an ALS model and recommend the top books for each user in the training set."""
    overrides = {
        name: options.pop(name) for name in vars(AlsSettings()) if name in options
    }
    run_als(spark, settings=AlsSettings(**overrides), **options)


def _run_recommend(
    spark: SparkSession,
    users: Sequence[str] = (),
    books: Sequence[str] = (),
    requests: str | None = None,
    **options,
) -> None:
    """Serve recommendations for the given users and books from a saved model, without retraining."""
    schema = "user_id string, item_id string"
    requests_df = spark.createDataFrame(list(zip_longest(users, books)), schema)
    if requests is not None:
        requests_df = requests_df.union(spark.read.schema(schema).parquet(requests))
    run_recommend(spark, requests=requests_df, **options)


def _export_table(
    spark: SparkSession, output_dir: str, table: str, target: str
) -> None:
    """Export one of a job's output tables, such as its recommendations, as JSON Lines."""
    OutputFolder(spark, output_dir).read(table).write.json(target)


def _run_stream(spark: SparkSession, **options) -> None:
    """Run a streaming job, either until all available data is processed or indefinitely."""
    start_stream(spark, **options).awaitTermination()


def _run_query(spark: SparkSession, name: str, data_dir: str, output_dir: str) -> None:
    """Run a built-in query and write its ``result`` alongside any tables and models it saves."""
    write_result(spark, get_all_queries()[name], data_dir, output_dir)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not a positive number")
    return int(text)
