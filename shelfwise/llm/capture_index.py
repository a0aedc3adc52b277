"""Build a globally sorted index of captures across archives using an external merge sort.

Each archive's captures are sorted within their input partition and written as a sorted run. The
runs are range-partitioned into bounded ranges, and each task merges its slices of all runs with a
loser tree. Partitioning uses the full sort key, so even a single hot URL can span many tasks.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    when,
)

from shelfwise.llm.documents import skew_join
from shelfwise.operators.numbering import add_row_numbers
from shelfwise.operators.skew import task_count
from shelfwise.shipping import register_pickle_by_value
from shelfwise.storage.scratch import materialize

CAPTURES_PER_RANGE = 200_000

_ORDER = ("url_key", "date", "tie", "archive", "offset")
_CARRIED = (
    "page_id url record_type refers_to payload_digest payload_bytes length".split()
)
_URL = r"^(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?)?([^/?#]*)([^?#]*)\??([^#]*)"
_LAST_ID = 2**63 - 1

register_pickle_by_value(__name__)


def url_key(url: Column) -> Column:
    """The form under which a URL's variants sort together, as ``org,example)/a?b=1&c=2``.

    It is lower case, has the host reversed and the parameters sorted, and lacks the scheme, the
    user, ``www``, a default port, a trailing slash and the fragment.
    """
    lower_url = lower(coalesce(url, lit("")))
    authority, path, query = (
        regexp_extract(lower_url, _URL, group) for group in (1, 2, 3)
    )
    host = regexp_replace(authority, r"^www\d*\.|:\d+$", "")
    port = regexp_extract(authority, r":(?!(?:80|443)$)\d+$", 0)
    sorted_query = concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")/"),
        regexp_replace(path, "^/|/$", ""),
        when(query != "", sorted_query).otherwise(""),
    )


def merge_capture_index(records: DataFrame) -> DataFrame:
    """Index the records from ``read_archives`` by ``url_key`` and ``date``, omitting payloads.

    ``position`` is a capture's global row number and ``capture_number`` its row number within its
    URL key, both zero-based. Ties on ``date`` are broken by ``page_id`` (nulls last), then by
    archive and offset, so duplicate rows get consecutive positions. Extra columns are dropped.
    """
    derived_cols = {
        "url_key": url_key(col("url")),
        "tie": coalesce("page_id", lit(_LAST_ID)),
    }
    captures = records.withColumns(derived_cols).select(*_ORDER, *_CARRIED)
    sorted_captures = captures.sortWithinPartitions("archive", *_ORDER)
    runs = materialize(
        sorted_captures.withColumn("run_place", monotonically_increasing_id())
    )
    n_ranges = task_count(records.sparkSession, runs.count() / CAPTURES_PER_RANGE)
    run_slices = runs.repartitionByRange(n_ranges, *_ORDER).sortWithinPartitions(
        "run_place"
    )
    merged = run_slices.mapInArrow(_merge_partition, runs.schema).drop(
        "tie", "run_place"
    )
    index = add_row_numbers(merged.withColumn("range", spark_partition_id()), ["range"])
    url_stats = index.groupBy("url_key").agg(
        F.min("number").alias("first"), count("*").alias("n")
    )
    return skew_join(
        index, url_stats.where("n > 1"), ["url_key"], "number", "left"
    ).select(
        col("number").alias("position"),
        coalesce(col("number") - col("first"), lit(0)).alias("capture_number"),
        *captures.drop("tie").columns,
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """K-way merge sorted runs with a loser tree, using one comparison per tree level per item.

    Each internal node stores the run that lost the comparison at that node. When the winning run
    advances to its next item, only the nodes on its path to the root are compared again.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]
    k = len(iterators)

    def compare_runs(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        )
        return (left, right) if left_wins else (right, left)

    winners = [0] * k + list(range(k))
    losers = [0] * k
    for node in reversed(range(1, k)):
        winners[node], losers[node] = compare_runs(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = k + winner
        while node := node // 2:
            winner, losers[node] = compare_runs(winner, losers[node])


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (batch_list := list(batches)):
        return
    captures = pa.Table.from_batches(batch_list)
    sort_keys = zip(
        *(captures[name].to_pylist() for name in _ORDER), range(len(captures))
    )
    # An archive that spans several input partitions has one sorted run per partition.
    partition_ids = captures["run_place"].to_numpy() >> 33
    run_ids = zip(partition_ids.tolist(), captures["archive"].to_pylist())
    runs = [
        [key for _, key in run]
        for _, run in groupby(zip(run_ids, sort_keys), itemgetter(0))
    ]
    yield from captures.take([key[-1] for key in loser_tree_merge(runs)]).to_batches(
        10_000
    )
