"""Run streaming queries that write each micro-batch to the store exactly once."""

import logging
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unhex

from tillgate.functions.text import hash_columns
from tillgate.schemas import TABLES
from tillgate.session import STREAM_SETTINGS
from tillgate.sources.store import Change, Store, build_load_label

log = logging.getLogger(__name__)

_WAIT_FOR_WRITER_SECONDS = 5


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum new files per micro-batch and an optional trigger interval, such as '1 minute'.

    Without an interval, the stream processes the available data and stops.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def deduplicate_stream(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate a stream on ``columns`` (all by default), keeping the first occurrence.

    Duplicates can arrive arbitrarily late, so the state retains a 32-byte digest of every emitted
    row. Copies of a row are shuffled to one task, but the skew is bounded by the micro-batch size.
    """
    digest = unhex(hash_columns(*(columns or df.columns)))
    return df.withColumn("_digest", digest).dropDuplicates(["_digest"]).drop("_digest")


def run_stream(
    store: Store,
    sources: Sequence[str],
    targets: Sequence[str],
    df: DataFrame,
    build_changes: Callable[[DataFrame], list[Change]],
    pace: TriggerConfig,
) -> None:
    """Run a stream, committing the result of ``build_changes`` as one load per micro-batch.

    ``df`` streams from the ``sources`` tables, and the changes go to the ``targets`` tables. Each
    load is labelled with its batch ID, which makes replays idempotent.

    New files represent new rows only while a source is append-only. If a source has been
    moved, corrected, compacted or rebuilt, the stream truncates its targets and reprocesses all data.
    """
    source_paths = set(_get_source_versions(store, sources))
    while not _run_until_rewrite(store, sources, targets, df, build_changes, pace):
        if set(_get_source_versions(store, sources)) != source_paths:
            raise RuntimeError(
                f"A source of {targets[0]} has moved; start the stream again"
            )
        log.info("A source of %s was rewritten under the running stream", targets[0])


def upsert_stream(
    store: Store,
    source: str,
    target: str,
    df: DataFrame,
    key: list[str],
    pace: TriggerConfig,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into ``target`` and return that table."""
    run_stream(
        store,
        [source],
        [target],
        df,
        lambda batch: [Change.upsert(target, batch, key)],
        pace,
    )
    return store.read_or_empty(target)


def _run_until_rewrite(
    store: Store,
    sources: Sequence[str],
    targets: Sequence[str],
    df: DataFrame,
    build_changes: Callable[[DataFrame], list[Change]],
    pace: TriggerConfig,
) -> bool:
    """Run the query. Return True if it ends normally, or False if it fails after a source rewrite."""
    source_versions = _get_source_versions(store, sources)
    run_id = _get_or_create_run(store, targets, source_versions)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so that several changes can reuse it with adaptive query execution.
        materialized = store.hold(f"{targets[0]}-batch", batch)
        if _get_source_versions(store, sources) != source_versions:
            raise RuntimeError("The batch may hold rows that were read before")
        store.load(
            build_load_label(run_id, batch_id), lambda: build_changes(materialized)
        )

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update").foreachBatch(load_batch).trigger(**trigger)
    )
    with _apply_stream_defaults(store.spark):
        query = writer.option(
            "checkpointLocation", f"{store.root}/checkpoints/{run_id}"
        ).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if _get_source_versions(store, sources) == source_versions:
            raise
        return False
    finally:
        query.stop()
    return True


def _get_source_versions(store: Store, sources: Sequence[str]) -> dict[str, int]:
    """Wait for in-progress writes to finish, then map each source path to its last rewrite."""
    paths = {name: store.require(name, ["parquet"]) for name in sources}
    for folder in {path.rpartition("/")[0] for path in paths.values()} - {store.root}:
        while store.is_being_written(folder):
            log.info("Waiting for a write to %s to end", folder)
            time.sleep(_WAIT_FOR_WRITER_SECONDS)
    return {path: store.state(name).rewritten for name, path in paths.items()}


def _get_or_create_run(
    store: Store, targets: Sequence[str], source_versions: dict[str, int]
) -> str:
    """Return the last run ID if source versions match, else truncate the targets and create one."""
    metadata_key = f"streams/{targets[0]}"
    last_run = store.notes.read(metadata_key)
    if last_run and last_run["basis"] == source_versions:
        return last_run["run"]
    store.notes.write(metadata_key, None)
    for name in filter(store.locate, targets):
        store.rebuild(name, TABLES[name].empty(store.spark))
    run_id = build_load_label(targets[0], uuid4().hex[:12])
    store.notes.write(metadata_key, {"basis": source_versions, "run": run_id})
    return run_id


@contextmanager
def _apply_stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any ``STREAM_SETTINGS`` that are not already set on the session."""
    unset_keys = [
        name for name in STREAM_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, STREAM_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
