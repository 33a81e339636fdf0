"""Batch jobs and queries.

Each takes a SparkSession and ``data_dir`` (one or more directories of tables) and returns a
DataFrame. Jobs that write also take ``store_dir``; see ``sources.store.Store``. The accompanying
``.sql`` files are independent reference implementations used by the tests.
"""
