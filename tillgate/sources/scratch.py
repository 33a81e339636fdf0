"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillgate.session import is_local_mode
from tillgate.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_active_writers: Counter[SparkSession] = Counter()
_previous_cleanup_settings: dict[SparkSession, str] = {}
_writers_lock = Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A path that is not in use yet, inside the shared folder named by ``spark.checkpoint.dir``.

    Only a session that runs in one process may do without that setting.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        root = _get_process_temp_dir()
    return f"{root.rstrip('/')}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    Unlike a cache, the result survives executor loss. Readers get column pruning, and the planner
    sees its actual size, so it is broadcast exactly when it is small enough.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """A new scratch directory for a job that is too large to retain all its intermediate data.

    A table's shuffle files are cleaned up as soon as it is written. When used as a context
    manager, the workspace also deletes its directory, including its tables, on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "work")

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = files.resolve_hadoop_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame in the workspace and read it back."""
        return self.table_of_parts([df])

    def table_of_parts(self, dfs: Iterable[DataFrame]) -> DataFrame:
        """Append one or more DataFrames to a new table sequentially and read back their union."""
        path = f"{self._folder}/{uuid4().hex}"
        for df in dfs:
            with _enable_shuffle_cleanup(self._spark):
                df.write.mode("append").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)


@cache
def _get_process_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="tillgate-")).as_uri()


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Enable per-query shuffle file cleanup. The last thread to exit restores the setting."""
    with _writers_lock:
        if not _active_writers[spark]:
            _previous_cleanup_settings[spark] = spark.conf.get(_SHUFFLE_CLEANUP)
            spark.conf.set(_SHUFFLE_CLEANUP, "true")
        _active_writers[spark] += 1
    try:
        yield
    finally:
        with _writers_lock:
            _active_writers[spark] -= 1
            if not _active_writers[spark]:
                del _active_writers[spark]
                spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings.pop(spark))
