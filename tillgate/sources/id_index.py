"""Hash index for checking whether a visit or document is already stored, without a full scan.

A duplicate record can be of any age, so month partitions cannot be pruned by date. Instead, each
table that loads deduplicate against has an index that maps an 8-byte hash of each ID to its month,
bucketed by that hash. A load looks up its IDs in the index and reads only the matching months.

The index is updated lazily, so most nightly runs do not write to it; the few months that have
changed since the last update are always read. A stale entry or a hash collision only causes an
unnecessary read of one month.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, xxhash64

from tillgate.schemas import RECORD_KEYS, index_name
from tillgate.sources import files
from tillgate.sources.store import Change, Store, build_load_label

_MAX_UNINDEXED_MONTHS = 3


def read_stored_ids(store: Store, table_name: str, lookup_df: DataFrame) -> DataFrame:
    """Return a table's stored IDs from at least those months that contain a ``lookup_df`` ID."""
    key_columns = RECORD_KEYS[table_name]
    if not store.holds(table_name):
        return store.read_or_empty(table_name).select(*key_columns)
    months = _unindexed_months(store, table_name)
    if store.holds(index_name(table_name)):
        entries_df = store.matching(
            index_name(table_name), lookup_df.select(_id_hash(table_name))
        )
        months |= {
            row.stored_in for row in entries_df.select("stored_in").distinct().collect()
        }
    return _read_months(store, table_name, months).select(*key_columns)


def _unindexed_months(store: Store, table_name: str) -> set[str]:
    """Return the months whose IDs may be missing from the index.

    If there are more than ``_MAX_UNINDEXED_MONTHS``, index them and return an empty set.
    """
    index_table = index_name(table_name)
    state = store.state(table_name)
    index_metadata = store.notes.read(index_table)
    is_incremental = (
        bool(index_metadata)
        and state.rebuilt <= index_metadata["version"]
        and store.holds(index_table)
    )
    if is_incremental:
        months = set(state.changed_since(index_metadata["version"]))
    else:
        partition_dirs = files.list_subfolders(store.spark, store.path(table_name))
        months = {
            partition_dir.removeprefix("month=") for partition_dir in partition_dirs
        }
    if len(months) <= _MAX_UNINDEXED_MONTHS:
        return months

    keyed_df = _read_months(store, table_name, months).dropna(
        subset=RECORD_KEYS[table_name]
    )
    entries_df = keyed_df.select(
        _id_hash(table_name), col("month").alias("stored_in")
    ).distinct()
    if is_incremental:
        new_entries_df = entries_df.subtract(
            store.read(index_table).filter(col("stored_in").isin(sorted(months)))
        )
        store.load(
            build_load_label("indexed", uuid4().hex),
            lambda: [Change(index_table, new_entries_df)],
        )
    else:
        store.rebuild(index_table, entries_df)
    store.notes.write(index_table, {"version": state.version})
    return set()


def _id_hash(table_name: str) -> Column:
    return xxhash64(*RECORD_KEYS[table_name]).alias("id_hash")


def _read_months(store: Store, table_name: str, months: set[str]) -> DataFrame:
    return store.partitioned(table_name).filter(col("month").isin(sorted(months)))
