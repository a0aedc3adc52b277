"""Per-book statistics, updated incrementally as ratings arrive.

Duplicate and late ratings must be handled however late they arrive, so these streams have no
watermark. Their state grows with the number of distinct ratings. Use the RocksDB state store for
the Spark-managed state, as ``build_session`` does.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    flatten,
    isnull,
    sequence,
    transform,
)

from shelfwise.functions.dates import utc_day, utc_midnight
from shelfwise.operators.matrix import CELL_KEYS, clean_rating_log
from shelfwise.operators.ranking import top_n_per_group
from shelfwise.storage.scratch import materialize
from shelfwise.storage.versioned import KeyedTable
from shelfwise.streaming.base import StreamJob


class BookStatsJob(StreamJob):
    """Track each book's rating count, distinct raters, mean rating and latest rating time.

    Duplicate ratings are counted once.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "item_id string, n_ratings long, n_raters long, mean_rating double,"
            " last_rated_at timestamp"
        )
        self.table = KeyedTable(spark, f"{folder}/book_stats", schema, ["item_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Streaming aggregations don't support distinct counts. Emit a null marker row with each
        # rating instead: exactly one marker per user and book remains after deduplication.
        rating_and_marker = "inline(array(struct(rating, rated_at), struct(null AS rating, null AS rated_at)))"
        return (
            clean_rating_log(stream)
            .selectExpr(*CELL_KEYS, rating_and_marker)
            .dropDuplicates()
            .groupBy("item_id")
            .agg(
                count("rating").alias("n_ratings"),
                count_if(isnull("rating")).alias("n_raters"),
                avg("rating").alias("mean_rating"),
                F.max("rated_at").alias("last_rated_at"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class TrendingBooksJob(StreamJob):
    """Track the top ``n`` books by distinct raters in each sliding window of ``days`` UTC days.

    The job stores the days on which each user rated each book. A new day increments the rater
    count only for windows that contain none of the days already stored for that user and book.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 7, n: int = 10):
        super().__init__(spark, folder)
        self.days = days
        self.n = n
        seen_schema = "user_id string, item_id string, days array<date>"
        counts_schema = "window_start timestamp, item_id string, n_raters long"
        self.seen = KeyedTable(spark, f"{folder}/rating_days", seen_schema, CELL_KEYS)
        self.counts = KeyedTable(
            spark, f"{folder}/raters", counts_schema, ["window_start", "item_id"]
        )
        trending_schema = f"{counts_schema}, rank int"
        self.table = KeyedTable(
            spark, f"{folder}/trending", trending_schema, ["window_start", "rank"]
        )

    def land(self, batch: DataFrame, batch_id: int) -> DataFrame:
        rating_days = batch.select(
            *CELL_KEYS, utc_day(col("rated_at")).alias("day")
        ).dropna()
        return super().land(
            rating_days.groupBy(*CELL_KEYS).agg(collect_set("day").alias("new")),
            batch_id,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored rating days, the rater counts and each window's top ``n`` books.

        Counts never decrease, so only the previous top ``n`` and the updated books need ranking.
        """
        seen_days = self.seen.read_matching(batch, "user_id", batch_id - 1)
        cells = batch.join(seen_days, CELL_KEYS, "left").withColumn(
            "days", coalesce("days", array())
        )
        new_windows = explode(array_except(self._windows("new"), self._windows("days")))
        new_raters = cells.select(new_windows.alias("window_start"), "item_id").groupBy(
            self.counts.key
        )
        previous_counts = self.counts.read_matching(batch, "item_id", batch_id - 1)
        updated_counts = materialize(
            new_raters.count()
            .join(previous_counts, self.counts.key, "left")
            .selectExpr(*self.counts.key, "coalesce(n_raters, 0) + count AS n_raters")
        )
        candidates = (
            self._leaders(updated_counts)
            .unionByName(self.table.read(batch_id - 1))
            .groupBy("window_start", "item_id")
            .agg(F.max("n_raters").alias("n_raters"))
        )
        self.seen.upsert(cells.withColumn("days", array_union("days", "new")), batch_id)
        self.counts.upsert(updated_counts, batch_id)
        self.table.replace(self._leaders(candidates), batch_id)

    def result(self) -> DataFrame:
        return self.table.read()

    def _windows(self, days: str) -> Column:
        """Return the start times of all windows containing any date in the ``days`` column."""
        starts = transform(
            days, lambda day: sequence(date_sub(day, self.days - 1), day)
        )
        return transform(flatten(starts), lambda start: utc_midnight(start))

    def _leaders(self, counts: DataFrame) -> DataFrame:
        return top_n_per_group(counts, ["window_start"], "n_raters", "item_id", self.n)
