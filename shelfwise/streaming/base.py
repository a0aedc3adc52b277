"""Base class for streaming jobs: output directory, checkpointing and exactly-once batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwise.storage.scratch import materialize, scratch_scope


class StreamJob(ABC):
    """A streaming job with its tables and checkpoint in ``folder``. Reuse the folder to resume.

    On restart, Spark replays the uncommitted micro-batch with the same id and rows. ``store`` must
    therefore be idempotent, for example by using the batch id as the version of its output tables.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which can use Spark's state store."""
        return stream_df

    def land(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Materialize a micro-batch into the job's own session, where AQE is enabled."""
        return materialize(batch_df, self.spark)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one prepared micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current result from the stored tables."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, triggered every ``interval`` (e.g. '1 minute') or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._run_batch)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop the query, and return the ``result``."""
        query = self.start(stream_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.store(self.land(batch_df, batch_id), batch_id)
