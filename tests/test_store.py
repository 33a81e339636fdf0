"""A load is applied to all of its tables exactly once, regardless of where it is interrupted."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error

from tests.rows import append_rows, bill, payment, write_tables
from tests.support import SimulatedCrash, collect_sorted_rows
from tillgate.sources import files
from tillgate.sources.store import Change, Store
from tillgate.sources.tables import Tables, IncompleteWriteError


@contextmanager
def only_so_many_writes(allowed: int):
    """Raise ``SimulatedCrash`` on every Parquet or text write after the first ``allowed`` writes."""
    write_counter = count()

    def with_write_limit(write_fn):
        def wrapper(*args):
            if next(write_counter) >= allowed:
                raise SimulatedCrash
            write_fn(*args)

        return wrapper

    with (
        patch.object(
            DataFrameWriter, "parquet", with_write_limit(DataFrameWriter.parquet)
        ),
        patch.object(files, "write_text", with_write_limit(files.write_text)),
    ):
        yield


def test_load_is_applied_exactly_once_after_crash_at_any_write(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        bills=[bill("kept", "2025-01-05", 1), bill("amended", "2025-02-05", 2)],
    )
    updates = Tables(
        spark,
        write_tables(
            tmp_path / "news",
            bills=[bill("amended", "2025-03-05", 3)],
            payments=[payment("amended", "2025-03-05", 3)],
        ),
    )

    def build_changes():
        return [
            Change.upsert("bills", updates.read("bills"), ["sale_id"]),
            Change("payments", updates.read("payments")),
        ]

    for allowed in count():
        store_dir = tmp_path / f"store-{allowed}"
        crashed = False
        try:
            with only_so_many_writes(allowed):
                Store(spark, data_dir, store_dir).load("night", build_changes)
        except SimulatedCrash:
            crashed = True
        store = Store(spark, data_dir, store_dir)
        store.load("night", build_changes)
        assert collect_sorted_rows(store.read("bills"), "total_payment_amount") == [
            (1,),
            (3,),
        ]
        assert collect_sorted_rows(store.read("payments"), "payment_amount") == [(3,)]
        if not crashed:
            break
    assert allowed > 8


def test_load_rejects_unpartitioned_or_partially_rebuilt_table(spark, tmp_path):
    append_rows(tmp_path, "bills", [bill("s", "2025-06-01 10:00", 1)])
    store = Store(spark, [], tmp_path)
    changes = [Change("bills", store.read("bills"))]
    with pytest.raises(ValueError, match="not split"):
        store.load("first", lambda: changes)

    failing_df = store.read("bills").withColumn(
        "sale_id", raise_error("failed on purpose")
    )
    store = Store(spark, [], tmp_path / "new")
    with pytest.raises(Exception, match="failed on purpose"):
        store.rebuild("bills", failing_df)
    (tmp_path / "new" / "bills.parquet").mkdir(exist_ok=True)
    with pytest.raises(IncompleteWriteError, match="half written"):
        store.load("second", lambda: changes)


def test_rebuild_is_atomic_when_interrupted_at_any_write(spark, tmp_path):
    old_df, new_df = (
        Tables(spark, write_tables(tmp_path / name, bills=[bill(name, None, 1)])).read(
            "bills"
        )
        for name in ("old", "new")
    )
    recovered_rows = []
    for allowed in range(5):
        store = Store(spark, [], tmp_path / f"store-{allowed}")
        store.rebuild("bills", old_df)
        with pytest.raises(SimulatedCrash), only_so_many_writes(allowed):
            store.rebuild("bills", new_df)
        recovered_rows += collect_sorted_rows(
            Store(spark, [], store.root).read("bills"), "sale_id"
        )
    assert recovered_rows == [("old",)] * 2 + [("new",)] * 3
