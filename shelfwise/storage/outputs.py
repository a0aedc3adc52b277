"""Resumable, write-once output directories for batch jobs."""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.storage.files import Location
from shelfwise.storage.scratch import releasing_shuffles, scratch_scope

_FINISHED = "_FINISHED"
_ATTEMPTS = "_attempts"
_FILE_COUNT_PREFIX = "_FILES-"

log = logging.getLogger(__name__)


class OutputFolder:
    """A directory of named tables, each committed atomically.

    A table is staged under ``_attempts`` and moved into place with a marker that records its
    file count. The count detects a partially completed rename on an object store.
    """

    def __init__(self, spark: SparkSession, path: str, staging_dir: str = _ATTEMPTS):
        self.spark = spark
        self.root = Location(spark, path)
        self._attempts = staging_dir

    def has(self, name: str) -> bool:
        """Return whether the table is fully committed."""
        entries = (self.root / name).names()
        return _file_count_marker(entries) in entries

    def read(
        self,
        name: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Read a committed table."""
        if not self.has(name):
            raise FileNotFoundError(
                f"{self.root.path} holds no finished output '{name}'"
            )
        return self.spark.read.load((self.root / name).path, file_format, schema)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write a new table and return a DataFrame backed by the written files."""
        target = self.root / name
        if target.exists():
            raise FileExistsError(
                f"{target.path} is in the way and will not be overwritten"
            )
        attempt_dir = self.root / f"{self._attempts}/{uuid.uuid4().hex}"
        with releasing_shuffles(df.sparkSession):
            df.write.save(attempt_dir.path, file_format)
        (attempt_dir / _file_count_marker(attempt_dir.names())).touch()
        attempt_dir.move_to(target)
        log.info("wrote %s", target.path)
        return self.spark.read.load(target.path, file_format, df.schema)

    def ensure(self, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the table, computing and writing it only if it is not already committed."""
        if not self.has(name):
            return self.write(name, compute())
        log.info("kept %s/%s from an earlier run", self.root.path, name)
        return self.read(name)


@contextmanager
def job_output(
    spark: SparkSession, path: str, **arguments: object
) -> Iterator[OutputFolder]:
    """Open a job's output directory and mark it as finished if the block succeeds.

    A finished directory raises ``FileExistsError``. An unfinished one is resumed only if the job
    was started with the same ``arguments``, to avoid mixing tables from different runs. A hash of
    the arguments is stored in the staging directory's name, so a run that fails before its first
    write (for example, on a mistyped input path) leaves nothing behind.
    """
    arguments_json = json.dumps(arguments, sort_keys=True, default=str)
    staging_dir = (
        f"{_ATTEMPTS}-{hashlib.sha256(arguments_json.encode()).hexdigest()[:16]}"
    )
    output = OutputFolder(spark, path, staging_dir)
    entries = output.root.names()
    if _FINISHED in entries:
        raise FileExistsError(
            f"{path} holds a finished run and will not be overwritten"
        )
    if any(name.startswith(_ATTEMPTS) and name != staging_dir for name in entries):
        raise FileExistsError(f"{path} holds an unfinished run with other arguments")
    with scratch_scope(spark):
        yield output
    (output.root / _FINISHED).touch()


def _file_count_marker(file_names: list[str]) -> str:
    return f"{_FILE_COUNT_PREFIX}{sum(name.startswith('part-') for name in file_names)}"
