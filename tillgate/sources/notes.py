"""JSON metadata files that track a store's write progress and table state."""

import json
from collections.abc import Iterable
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import SparkSession

from tillgate.sources import files

# Directory with a marker for each write that has started but not completed.
PENDING = "pending"


@dataclass(frozen=True)
class TableState:
    """Version metadata for a stored table, so that jobs can detect changes without a scan.

    ``version`` increments on every load and rebuild. ``rebuilt``, ``corrected`` and ``rewritten``
    are the versions of the last full overwrite, row deletion and file rewrite, respectively.
    ``sections`` maps each month or bucket to the version at which its rows last changed, and
    ``last_days`` maps each club to its latest date, if known.
    """

    version: int = 0
    rebuilt: int = 0
    corrected: int = 0
    rewritten: int = 0
    sections: dict[str, int] = field(default_factory=dict)
    last_days: dict[str, str] | None = None

    def changed_since(self, version: int) -> list[str]:
        return sorted(
            partition
            for partition, modified_version in self.sections.items()
            if modified_version > version
        )

    def after_rebuild(self) -> "TableState":
        return TableState(*[self.version + 1] * 4)

    def after_append(
        self, partition_values: Iterable[str], last_days: dict | None
    ) -> "TableState":
        partition_versions = self.sections | dict.fromkeys(
            partition_values, self.version + 1
        )
        return replace(
            self,
            version=self.version + 1,
            sections=partition_versions,
            last_days=last_days,
        )

    def after_correction(self, partition_values: Iterable[str]) -> "TableState":
        next_state = self.after_append(partition_values, None)
        return replace(
            next_state, corrected=next_state.version, rewritten=next_state.version
        )

    def after_rewrite(self) -> "TableState":
        return replace(self, version=self.version + 1, rewritten=self.version + 1)


class MetadataFiles:
    """Reader and writer for the metadata files of one root directory.

    A file without a trailing newline was truncated and is treated as missing.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._folder = spark, f"{root}/notes"

    def read(self, name: str) -> Any:
        text = files.read_text(self._spark, f"{self._folder}/{name}.json")
        return json.loads(text) if text.endswith("\n") else None

    def write(self, name: str, content: Any) -> None:
        text = "" if content is None else json.dumps(content) + "\n"
        files.write_text(self._spark, f"{self._folder}/{name}.json", text)

    def state(self, table_name: str) -> TableState:
        return TableState(**self.read(f"tables/{table_name}") or {})

    def pending(self) -> dict[str, Any]:
        file_names = files.list_non_empty_files(
            self._spark, f"{self._folder}/{PENDING}"
        )
        targets = (file_name.removesuffix(".json") for file_name in file_names)
        return {
            target: marker
            for target in targets
            if (marker := self.read(f"{PENDING}/{target}"))
        }
