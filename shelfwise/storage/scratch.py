"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates its lineage, survives executor loss, and gives Spark accurate
size statistics, so it is only broadcast in joins when it really is small. Its upstream shuffle
files are cleaned up as soon as the write completes.
"""

import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfwise.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchFolder(Location):
    """A uniquely named temporary directory. These are the only paths the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/shelfwise-{uuid.uuid4().hex}")
        self._system.mkdirs(self._handle)

    def remove(self) -> None:
        self._system.delete(self._handle, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._handle)


_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_active_writers: Counter[SparkSession] = Counter()
_active_writers_lock = threading.Lock()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path, deleted when the enclosing scope or the application ends."""
    return f"{_get_current_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back in ``spark`` or its own session."""
    spark = spark or df.sparkSession
    return _write_and_read(spark, df, scratch_path(spark, "table"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for long-running jobs."""
    folder = _ScratchFolder(spark, _get_current_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write inside the block.

    Otherwise shuffle files accumulate until the driver runs garbage collection. If the session
    already sets ``CLEANUP_SETTING`` explicitly, that value is left unchanged.
    """
    with _active_writers_lock:
        owns_setting = (
            spark in _active_writers or spark.conf.get(CLEANUP_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(CLEANUP_SETTING, "true")
            _active_writers[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _active_writers_lock:
                _active_writers[spark] -= 1
                if not _active_writers[spark]:
                    del _active_writers[spark]
                    spark.conf.unset(CLEANUP_SETTING)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, keeping only the latest one on disk."""

    def __init__(self) -> None:
        self._newest: _ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint the next state. This invalidates the previously returned DataFrame."""
        spark = df.sparkSession
        folder = _ScratchFolder(spark, _get_current_folder(spark))
        state_df = _write_and_read(spark, df, f"{folder.path}/state")
        if self._newest is not None:
            self._newest.remove()
        self._newest = folder
        return state_df


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    # Dictionary encoding can shrink a hundred million rows below the broadcast join threshold.
    writer = df.write.option("parquet.enable.dictionary", "false")
    with releasing_shuffles(df.sparkSession):
        writer.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _scope_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    if key not in _application_folders:
        folder = _ScratchFolder(spark, checkpoint_dir)
        folder.remove_at_exit()
        _application_folders[key] = folder.path
    return _application_folders[key]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured_dir:
        return configured_dir
    if context_dir := spark.sparkContext.getCheckpointDir():
        return context_dir
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
    )
