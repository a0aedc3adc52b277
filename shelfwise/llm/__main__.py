"""The command line: ``python -m shelfwise.llm <report> <data folder> <output folder>``."""

import argparse
from collections.abc import Sequence

from shelfwise.llm import queries
from shelfwise.plans.running import discover_queries, write_result
from shelfwise.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected report and write it to the ``result`` table in the output folder."""
    reports = discover_queries(queries)
    parser = argparse.ArgumentParser(prog="shelfwise.llm", description=queries.__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    options = parser.parse_args(argv)
    spark = build_session(f"shelfwise {options.report}")
    write_result(spark, reports[options.report], options.data_dir, options.output_dir)


if __name__ == "__main__":
    main()
