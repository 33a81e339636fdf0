"""The table store that jobs write to.

Tables are plain partitioned Parquet directories, ``NAME.parquet/month=2025-08/load=LABEL/``, that
any Spark job can read. Each load writes its own partitions using dynamic partition overwrite, so
writes are idempotent.

Every append to or overwrite of stored rows stages its data, writes a pending marker, then commits.
A write interrupted before the marker has no effect. One interrupted after it is recovered from the
staged data by the next job that opens the store; until then, no job can read from the store.

Only one job may use a store at a time.
"""

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_distinct, lit, pmod, xxhash64

from tillgate.functions.dates import month_label
from tillgate.operators.keys import skew_aware_join
from tillgate.schemas import TABLES, TEXT, Table
from tillgate.session import run_concurrently
from tillgate.settings import KEY_BUCKETS
from tillgate.sources import files
from tillgate.sources.csv_files import read_csv, write_csv
from tillgate.sources.notes import PENDING, MetadataFiles, TableState
from tillgate.sources.scratch import materialize, new_scratch_path
from tillgate.sources.tables import (
    Folder,
    Folders,
    Tables,
    as_folders,
    get_last_days_by_club,
)

log = logging.getLogger(__name__)

_LOAD_COLUMN = "load"

# Load label for the rows written when a table is copied into the store or rebuilt.
INITIAL_LOAD_LABEL = "initial"


@dataclass(frozen=True)
class Change:
    """Rows to add to a table and, optionally, the existing rows they replace.

    The rows to replace are identified either by the keys in ``removed`` or by ``sections``, a list
    of whole month or bucket partitions. ``rearranges`` marks a change, such as compaction, that
    rewrites those partitions without altering their data.
    """

    table: str
    added: DataFrame
    removed: DataFrame | None = None
    sections: Sequence[str] = ()
    rearranges: bool = False

    @classmethod
    def upsert(cls, table: str, rows: DataFrame, key: Sequence[str]) -> "Change":
        return cls(table, rows, rows.select(*key))


def build_load_label(*parts: object) -> str:
    """Join the parts that identify a load into a label that is safe as a directory name."""
    return re.sub(r"[^0-9A-Za-z-]", "_", "-".join(map(str, parts)))


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    emptied: Iterable[str] = (),
    whole: Sequence[str] = (),
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate those listed in ``emptied``.

    If ``whole`` lists values of the first partition column, overwrite those partitions entirely
    instead, including all their subpartitions.
    """
    top_level_column, *subpartition_columns = partition_by
    if whole:
        dfs_by_partition = {
            f"{top_level_column}={value}": rows.filter(
                col(top_level_column) == value
            ).drop(top_level_column)
            for value in whole
        }
    else:
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_by).parquet(path)
        dfs_by_partition, subpartition_columns = (
            dict.fromkeys(emptied, rows.drop(*partition_by).limit(0)),
            [],
        )
    write_tasks = [
        partial(_overwrite, df, f"{path}/{partition_dir}", subpartition_columns)
        for partition_dir, df in dfs_by_partition.items()
    ]
    run_concurrently(rows.sparkSession, write_tasks)


class Store(Tables):
    """Writable tables in ``store_dir``, with reads falling back to ``data_dir``.

    ``data_dir`` is read-only: a table is copied into the store the first time a job modifies it.
    Without a ``store_dir``, the job is a dry run that writes to a new scratch directory.
    """

    def __init__(
        self, spark: SparkSession, data_dir: Folders, store_dir: Folder | None = None
    ):
        self.spark = spark
        self.root = (
            str(store_dir).rstrip("/")
            if store_dir
            else new_scratch_path(spark, "store")
        )
        self.notes = MetadataFiles(spark, self.root)
        self._finish_stopped_writes()
        super().__init__(spark, [self.root, *as_folders(data_dir)])

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def holds(self, name: str) -> bool:
        return self._is_table(self.path(name))

    def scoped(self, name: str, club: str | None) -> str:
        """Suffix an output name with the club ID, if any, to avoid replacing chain-wide output."""
        return f"{name}-{build_load_label(self.club_id(club))}" if club else name

    def publish(
        self, name: str, rows: DataFrame, order_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a report or other recomputable table and read it back."""
        self._replace(f"{name}.parquet", rows, order_by=order_by)
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def hold(self, name: str, rows: DataFrame) -> DataFrame:
        """Materialize a micro-batch's intermediate result, overwriting the previous batch's."""
        _overwrite(rows, self._staged(f"held-{name}"))
        return self.spark.read.schema(rows.schema).parquet(self._staged(f"held-{name}"))

    def export_csv(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the named CSV directory and read it back."""
        self._replace(f"{name}.csv", rows)
        path = f"{self.root}/{name}.csv"
        table = Table(dict(rows.dtypes))
        return read_csv(self.spark, path, table, rows.columns)

    def rebuild(self, name: str, rows: DataFrame) -> None:
        """Overwrite an entire table, partitioned so that later loads can append to it."""
        partitioned_df = _with_partition_columns(name, rows, INITIAL_LOAD_LABEL).hint(
            "rebalance", *_partition_columns(name)
        )
        states = {name: asdict(self.notes.state(name).after_rebuild())}
        self._replace(
            f"{name}.parquet",
            partitioned_df,
            states,
            partition_by=_partition_columns(name),
        )
        self._last_days.pop(name, None)

    def load(self, label: str, plan_changes: Callable[[], list[Change]]) -> None:
        """Apply the changes from ``plan_changes``, unless this label was already committed."""
        if self.notes.read(f"loads/{label}"):
            log.info("Load %s was made before; nothing to do", label)
            return
        changes = plan_changes()
        # An append does not read its target table, so the table can be copied in concurrently.
        staging_tasks = [partial(self._stage, change, label) for change in changes]
        copy_tasks = [
            partial(self._adopt, change.table)
            for change in changes
            if change.removed is None
        ]
        commit_plans = run_concurrently(self.spark, [*copy_tasks, *staging_tasks])[
            len(copy_tasks) :
        ]
        plans_by_table = {
            change.table: commit_plan
            for change, commit_plan in zip(changes, commit_plans)
        }
        marker = {"staged": True, "label": label, "tables": plans_by_table}
        # Loads into different tables may run concurrently, so each has its own pending marker.
        self.notes.write(f"{PENDING}/{changes[0].table}", marker)
        self._finish_load(changes[0].table, marker)
        for name in plans_by_table:
            self._last_days.pop(name, None)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Upsert ``rows`` by ``key``, skipping rows that are unchanged."""
        changed_df = TABLES[name].conform(rows)
        if self.locate(name):
            changed_df = materialize(changed_df.subtract(self.read(name)))
            if changed_df.isEmpty():
                return
        self.load(
            build_load_label("upsert", uuid4().hex),
            lambda: [Change.upsert(name, changed_df, key)],
        )

    def compact(self, name: str) -> DataFrame:
        """Compact each month or bucket that has multiple load partitions into a single one.

        Return each compacted ``section`` with the number of ``loads`` it had.
        """
        stored_df = self.partitioned(name)
        partition_column = col(TABLES[name].section_column)
        load_counts_df = stored_df.groupBy(partition_column.alias("section")).agg(
            count_distinct(_LOAD_COLUMN).alias("loads")
        )
        fragmented_df = materialize(load_counts_df.filter(col("loads") > 1))
        if partition_values := [row.section for row in fragmented_df.collect()]:
            change = Change(
                name,
                stored_df.filter(partition_column.isin(partition_values)),
                None,
                partition_values,
                True,
            )
            self.load(build_load_label("compacted", uuid4().hex), lambda: [change])
        return fragmented_df

    def added_by(self, label: str, name: str) -> DataFrame:
        """Return the rows that the given load added to a table."""
        return (
            self.partitioned(name)
            .filter(col(_LOAD_COLUMN) == label)
            .drop(*_partition_columns(name))
        )

    def partitioned(self, name: str) -> DataFrame:
        """Read the store's copy of a table, including ``month`` or ``bucket`` and ``load``."""
        return self._read_partitioned(name, self.path(name))

    def matching(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Semi-join the stored table with ``keys_df`` on all columns of ``keys_df``.

        Partitions are pruned when the keys determine the month or bucket.
        """
        table = TABLES[name]
        stored_df = self.partitioned(name)
        if not self.holds(name):
            return stored_df
        if set(table.split_by) <= set(keys_df.columns):
            keys_df = keys_df.withColumn(table.section_column, _partition_value(table))
        if table.section_column in keys_df.columns:
            partition_values = [
                row[0]
                for row in keys_df.select(table.section_column).distinct().collect()
            ]
            stored_df = stored_df.filter(
                col(table.section_column).isin(partition_values)
            )
        return skew_aware_join(stored_df, keys_df.distinct(), keys_df.columns, "semi")

    def _adopt(self, name: str) -> None:
        """Ensure that loads can write to the table, copying it into the store if necessary.

        Source rows are roughly in time order, so they produce well-sized files without a shuffle.
        """
        source_path = self.locate(name)
        store_path = self.path(name)
        if source_path == store_path and files.has_unpartitioned_data(
            self.spark, store_path
        ):
            raise ValueError(
                f"{store_path} is not split by month and load; give it as data, not as store"
            )
        if source_path not in (None, store_path):
            df = _with_partition_columns(name, self.read(name), INITIAL_LOAD_LABEL)
            self._replace(f"{name}.parquet", df, partition_by=_partition_columns(name))

    def _stage(self, change: Change, label: str) -> dict:
        """Stage the new contents of the affected partitions and return the commit plan."""
        name = change.table
        staging_path = self._staged(change.table)
        df, affected_dirs = _with_partition_columns(name, change.added, label), []
        if change.removed is not None:
            self._adopt(name)
            affected_dirs, retained_df = self._without(name, change.removed)
            df = df.unionByName(retained_df)
        _overwrite(
            df.hint("rebalance", *_partition_columns(name)),
            staging_path,
            _partition_columns(name),
        )

        state = self.notes.state(name)
        partition_dirs = [
            *files.list_subfolders(self.spark, staging_path),
            *affected_dirs,
        ]
        partition_values = {
            *change.sections,
            *(re.split("[=/]", partition_dir)[1] for partition_dir in partition_dirs),
        }
        if change.rearranges:
            state = state.after_rewrite()
        elif affected_dirs or change.sections:
            state = state.after_correction(partition_values)
        else:
            state = state.after_append(
                partition_values, self._last_days_with_staged(name, state)
            )
        emptied_dirs = [
            partition_dir
            for partition_dir in affected_dirs
            if not files.exists(self.spark, f"{staging_path}/{partition_dir}")
        ]
        return {
            "emptied": emptied_dirs,
            "whole": list(change.sections),
            "state": asdict(state),
        }

    def _last_days_with_staged(
        self, name: str, state: TableState
    ) -> dict[str, str] | None:
        """Update each club's latest date from the staged rows, or return None if not tracked.

        Once a job has requested these dates, every append maintains them incrementally.
        """
        known_days = self._last_days.get(name, state.last_days)
        if known_days is None:
            return None
        staged_days = get_last_days_by_club(
            name, self._read_partitioned(name, self._staged(name))
        )
        return known_days | {
            club: max(day, known_days.get(club, day))
            for club, day in staged_days.items()
        }

    def _without(self, name: str, keys_df: DataFrame) -> tuple[list[str], DataFrame]:
        """Return the partitions that contain the given keys and their non-matching rows."""
        stored_df = self.partitioned(name)
        partition_column = TABLES[name].section_column
        if not self.locate(name):
            return [], stored_df
        partition_dir = concat(
            lit(f"{partition_column}="),
            partition_column,
            lit(f"/{_LOAD_COLUMN}="),
            _LOAD_COLUMN,
        )
        affected_dirs = [
            row[0]
            for row in self.matching(name, keys_df)
            .select(partition_dir)
            .distinct()
            .collect()
        ]
        affected_df = stored_df.filter(partition_dir.isin(affected_dirs))
        return affected_dirs, skew_aware_join(
            affected_df, keys_df.distinct(), keys_df.columns, "anti"
        )

    def _finish_load(self, target: str, marker: dict) -> None:
        def commit_table(name: str, commit_plan: dict) -> None:
            staged_df = self._read_partitioned(name, self._staged(name))
            path = self.path(name)
            overwrite_partitions(
                staged_df,
                path,
                _partition_columns(name),
                commit_plan["emptied"],
                commit_plan["whole"],
            )
            self.notes.write(f"tables/{name}", commit_plan["state"])

        run_concurrently(
            self.spark,
            [partial(commit_table, *item) for item in marker["tables"].items()],
        )
        self.notes.write(f"loads/{marker['label']}", {"tables": list(marker["tables"])})
        self.notes.write(f"{PENDING}/{target}", None)
        log.info("Load %s is in %s", marker["label"], ", ".join(marker["tables"]))

    def _replace(
        self, target: str, rows: DataFrame, states: dict | None = None, **layout
    ) -> None:
        """Overwrite a directory, skipping staging if there is no existing data to lose."""
        marker = {
            "staged": self._is_table(f"{self.root}/{target}"),
            "states": states or {},
        }
        if marker["staged"]:
            _overwrite(rows, self._staged(target))
        self.notes.write(f"{PENDING}/{target}", marker := marker | {"layout": layout})
        self._finish_replacing(target, marker, rows)

    def _finish_replacing(
        self, target: str, marker: dict, rows: DataFrame | None = None
    ) -> None:
        if marker["staged"]:
            rows = self.spark.read.parquet(self._staged(target))
        _overwrite(rows, f"{self.root}/{target}", **marker["layout"])
        for name, state in marker["states"].items():
            self.notes.write(f"tables/{name}", state)
        self.notes.write(f"{PENDING}/{target}", None)

    def _finish_stopped_writes(self) -> None:
        for target, marker in self.notes.pending().items():
            if "label" in marker:
                # Recovery overwrites files from the first attempt that a running stream may have read.
                for commit_plan in marker["tables"].values():
                    commit_plan["state"]["rewritten"] = commit_plan["state"]["version"]
                self._finish_load(target, marker)
            elif marker["staged"]:
                self._finish_replacing(target, marker)

    def _read_partitioned(self, name: str, path: str) -> DataFrame:
        table = Table(
            TABLES[name].fields | dict.fromkeys(_partition_columns(name), TEXT)
        )
        if not self._is_table(path):
            return table.empty(self.spark)
        return self.spark.read.schema(table.ddl).parquet(path)

    def _staged(self, name: str) -> str:
        return f"{self.root}/staging/{name}"


def _partition_columns(name: str) -> list[str]:
    return [TABLES[name].section_column, _LOAD_COLUMN]


def _partition_value(table: Table) -> Column:
    if table.time_column:
        return month_label(table.time_column)
    return pmod(xxhash64(*table.bucket_key), KEY_BUCKETS).cast(TEXT)


def _with_partition_columns(name: str, rows: DataFrame, label: str) -> DataFrame:
    table = TABLES[name]
    partition_exprs = {
        table.section_column: _partition_value(table),
        _LOAD_COLUMN: lit(label),
    }
    return table.conform(rows).withColumns(partition_exprs)


def _overwrite(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> None:
    if path.endswith(".csv"):
        write_csv(rows, path, "overwrite")
        return
    writer = (rows.orderBy(*order_by) if order_by else rows).write.mode("overwrite")
    writer.option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
