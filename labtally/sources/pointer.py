"""The manifest that tracks a store's published Parquet directories.

The current manifest is the highest-numbered JSON file under ``ROOT/published`` and is the only way to locate
a table. It maps each table name to its ``folders``, relative to the root, and its job metadata (``notes``).
Each commit writes the next version atomically, so readers never see a partial change.
"""

import json
import threading
from collections.abc import Mapping

from pyspark.sql import SparkSession

from labtally.sources import files

FOLDER = "published"

Entries = Mapping[str, dict]

_COMMIT_LOCK = threading.RLock()


class ConcurrentModificationError(RuntimeError):
    """Another run changed a table while this one was working on it."""


class Manifest:
    """Versioned manifest of the tables published in the store at ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = f"{root}/{FOLDER}"
        self._number, self._entries = 0, {}

    def entries(self) -> Entries:
        """Return the published entries. The directory is listed only if the cached version is stale or missing."""
        with _COMMIT_LOCK:
            current_exists, next_exists = (
                files.exists(self._spark, self._path(self._number + offset))
                for offset in (0, 1)
            )
            if next_exists or not current_exists:
                file_names = [
                    name
                    for name in files.list_directory(self._spark, self._folder)
                    if name.endswith(".json")
                ]
                self._number = (
                    int(file_names[-1].removesuffix(".json")) if file_names else 0
                )
                self._entries = (
                    json.loads(files.read_text(self._spark, self._path(self._number)))
                    if file_names
                    else {}
                )
            return self._entries

    def switch(self, updates: Entries, base_entries: Entries) -> None:
        """Commit ``updates``, failing if any of those tables has changed since ``base_entries`` was read."""
        with _COMMIT_LOCK:
            while updates:
                entries = _merge_entries(self.entries(), updates, base_entries)
                if files.write_text_if_absent(
                    self._spark,
                    self._path(self._number + 1),
                    json.dumps(entries, indent=1),
                ):
                    self._number, self._entries = self._number + 1, entries
                    return

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010}.json"


class StagedManifest:
    """In-memory manifest whose entries are private to one run until they are committed together."""

    def __init__(self, entries: Entries):
        self._entries = entries

    def entries(self) -> Entries:
        """Return the entries, including staged changes."""
        return self._entries

    def switch(self, updates: Entries, base_entries: Entries) -> None:
        """Stage ``updates`` with the same conflict check as :meth:`Manifest.switch`."""
        with _COMMIT_LOCK:
            self._entries = _merge_entries(self._entries, updates, base_entries)


def _merge_entries(
    current_entries: Entries, updates: Entries, base_entries: Entries
) -> Entries:
    if conflicts := [
        name for name in updates if current_entries.get(name) != base_entries.get(name)
    ]:
        raise ConcurrentModificationError(
            f"another run has changed {', '.join(conflicts)} meanwhile; run this one again"
        )
    return {**current_entries, **updates}
