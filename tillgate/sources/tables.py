"""Locate and read tables by name."""

import hashlib
from collections.abc import Sequence
from datetime import date
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillgate.functions.dates import truncate_to_date
from tillgate.schemas import TABLES
from tillgate.sources import files
from tillgate.sources.csv_files import read_csv
from tillgate.sources.notes import PENDING, MetadataFiles, TableState

Folder = str | PathLike
Folders = Folder | Sequence[Folder]

FORMATS = ("parquet", "csv")


class IncompleteWriteError(RuntimeError):
    """Raised when a store has an incomplete write, so its tables may be inconsistent."""


class Tables:
    """Reader for tables stored as ``NAME.parquet`` or ``NAME.csv`` files or directories.

    The data directories are searched in order and the first match is used. A store with an
    incomplete write raises ``IncompleteWriteError``.
    """

    def __init__(self, spark: SparkSession, data_dir: Folders):
        self.spark = spark
        self.folders = as_folders(data_dir)
        self._club_ids: dict[str, str] = {}
        self._last_days: dict[str, dict[str, str]] = {}
        for folder in self.folders:
            if self.is_being_written(folder):
                raise IncompleteWriteError(
                    f"A write to {folder} has not ended; any job with it as its store finishes it"
                )

    def is_being_written(self, folder: str) -> bool:
        return any(
            marker["staged"]
            for marker in MetadataFiles(self.spark, folder).pending().values()
        )

    def locate(self, name: str, formats: Sequence[str] = FORMATS) -> str | None:
        """Return the table's path, or None if it does not exist.

        A copy whose initial write was interrupted is skipped. If there is no other copy, raise
        ``IncompleteWriteError``.
        """
        incomplete_path = None
        for path in (
            f"{folder}/{name}.{file_format}"
            for folder in self.folders
            for file_format in formats
        ):
            if files.exists(self.spark, path):
                if not self._is_half_written(path):
                    return path
                incomplete_path = path
        if incomplete_path:
            raise IncompleteWriteError(
                f"{incomplete_path} is half written; run its job again"
            )
        return None

    def require(self, name: str, formats: Sequence[str] = FORMATS) -> str:
        path = self.locate(name, formats)
        if path is None:
            raise FileNotFoundError(
                f"No {' or '.join(formats)} table {name} in {', '.join(self.folders)}"
            )
        return path

    def read(
        self, name: str, club: str | None = None, since: date | None = None
    ) -> DataFrame:
        """Read a table with its declared schema.

        ``club`` filters to one club by ID or name. ``since`` filters to rows on or after that date
        and prunes the partitions of earlier months.
        """
        table, path = TABLES[name], self.require(name)
        if path.endswith(".csv"):
            df = read_csv(self.spark, path, table)
        else:
            df = self.spark.read.schema(table.ddl).parquet(path)
        if since is not None:
            start = lit(since).cast(table.fields[table.time_column])
            df = df.filter(col(table.time_column) >= start)
            if "month" in df.columns:
                df = df.filter(col("month").cast("string") >= since.isoformat()[:7])
        if club is not None and table.club_column is not None:
            df = df.filter(col(table.club_column) == self.club_id(club))
        return df.select(*table.columns)

    def read_distinct(self, name: str, club: str | None = None) -> DataFrame:
        """Read and deduplicate a table, scaling the partition count with the table's size."""
        df = self.read(name, club)
        return df.repartition(self.tasks_to_hold(name), *df.columns).distinct()

    def tasks_to_hold(self, *names: str) -> int:
        """Estimate the partition count needed to aggregate the largest given table in memory."""
        return max(
            files.tasks_to_hold(self.spark, self.require(name)) for name in names
        )

    def read_or_empty(self, name: str, since: date | None = None) -> DataFrame:
        """Read a table, or return an empty DataFrame if it is missing, as on a first run.

        A table that exists but is corrupt still fails.
        """
        return (
            self.read(name, since=since)
            if self.locate(name)
            else TABLES[name].empty(self.spark)
        )

    def stream(self, name: str, max_files_per_trigger: int) -> DataFrame:
        """Read a Parquet table as a stream that picks up new files as they arrive."""
        table = TABLES[name]
        path = self.require(name, ["parquet"])
        # The file source requires a directory or a glob, and a glob also matches single-file tables.
        glob_pattern = path.removesuffix("parquet") + "{parquet}"
        options = {
            "maxFilesPerTrigger": max_files_per_trigger,
            "recursiveFileLookup": True,
        }
        return (
            self.spark.readStream.schema(table.ddl)
            .options(**options)
            .parquet(glob_pattern)
        )

    def state(self, name: str) -> TableState:
        """Return the table's state from store metadata; version 0 if no load has written to it."""
        path = self.locate(name)
        return (
            MetadataFiles(self.spark, path.rpartition("/")[0]).state(name)
            if path
            else TableState()
        )

    def last_days(self, name: str) -> dict[str, str]:
        """Return each club's latest date in the table as an ISO string.

        Store metadata is used when available to avoid a scan.
        """
        if name not in self._last_days:
            recorded_days = self.state(name).last_days
            self._last_days[name] = (
                get_last_days_by_club(name, self.read_or_empty(name))
                if recorded_days is None
                else recorded_days
            )
        return self._last_days[name]

    def digest(self, name: str) -> str:
        """Return a SHA-256 hash of the contents of a small table, such as the registry."""
        rows = sorted(map(repr, self.read(name).collect()))
        return hashlib.sha256("\n".join(rows).encode()).hexdigest()

    def club_id(self, club: str) -> str:
        """Resolve a club ID or name to its ID. Exactly one club must match."""
        if club not in self._club_ids:
            matches_club = (col("club_id") == club) | (col("club_name") == club)
            matched_rows = self.read("clubs").filter(matches_club).take(2)
            if len(matched_rows) != 1:
                raise ValueError(f"{club!r} is not the id or name of exactly one club")
            self._club_ids[club] = matched_rows[0].club_id
        return self._club_ids[club]

    def _is_table(self, path: str) -> bool:
        return files.exists(self.spark, path) and not self._is_half_written(path)

    def _is_half_written(self, path: str) -> bool:
        folder, _, target = path.rpartition("/")
        return bool(MetadataFiles(self.spark, folder).read(f"{PENDING}/{target}"))


def as_folders(data_dir: Folders) -> list[str]:
    folders = [data_dir] if isinstance(data_dir, str | PathLike) else data_dir
    return [str(folder).rstrip("/") for folder in folders]


def get_last_days_by_club(name: str, df: DataFrame) -> dict[str, str]:
    """Return each club's latest date in ``df``, which holds rows of the named table."""
    table = TABLES[name]
    latest_df = df.groupBy(table.club_column).agg(
        truncate_to_date(F.max(table.time_column)).cast("string")
    )
    return {club: day for club, day in latest_df.collect() if None not in (club, day)}
