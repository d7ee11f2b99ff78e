"""Track the rules and source files that each stored table was built from.

An incremental update ingests exactly the files not yet recorded, regardless of their rows' load timestamps. If
a recorded file was deleted or rewritten, the changes can't be determined and the update does a full recompute.
"""

import hashlib
import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from labtally.rules import Rules
from labtally.sources import files
from labtally.sources.schema import Table
from labtally.sources.store import Store
from labtally.sources.warehouse import Warehouse


class RulesMismatch(ValueError):
    """The rules requested for an update differ from those the table was built with."""


@dataclass(frozen=True)
class SourceFileDiff:
    """A source's files, split into those already processed for a set of tables and those that are new."""

    warehouse: Warehouse
    source: Table
    covered_files: Collection[str]
    new_files: Collection[str]

    @property
    def covered(self) -> DataFrame:
        """The rows that the tables were built from."""
        return self.warehouse.read_files(self.source, self.covered_files)

    @property
    def new(self) -> DataFrame:
        """The rows added since the tables were built."""
        return self.warehouse.read_files(self.source, self.new_files)


def publish(
    store: Store,
    dfs_by_table: Mapping[Table, DataFrame],
    warehouse: Warehouse,
    rules: Rules,
) -> None:
    """Publish tables and their provenance metadata in a single commit."""
    with store.change() as staged_store:
        staged_store.write_all(dfs_by_table)
        record_provenance(staged_store, dfs_by_table, warehouse, rules)


def record_provenance(
    store: Store, tables: Collection[Table], warehouse: Warehouse, rules: Rules
) -> None:
    """Record that the tables were built with ``rules`` from all of their source files visible to ``warehouse``."""
    sources = {source for table in tables for source in table.sources}
    list_names = {
        source: _save_input_list(store, warehouse.files(source)) for source in sources
    }
    for table in tables:
        inputs = {source.name: list_names[source] for source in table.sources}
        store.note(table, rules=rules.settings(table.rules), inputs=inputs)


def remap_source_files(
    store: Store,
    source: Table,
    old_files: Mapping[str, str],
    new_files: Mapping[str, str],
) -> None:
    """Remap the provenance of tables built from exactly ``old_files`` to ``new_files``, which must hold the same rows."""
    old_list_name = _save_input_list(store, old_files)
    new_list_name = _save_input_list(store, new_files)
    for table in (Table(name, {}) for name in store.table_names()):
        if get_input_list_name(store, table, source) == old_list_name:
            store.note(
                table,
                inputs={**store.notes(table)["inputs"], source.name: new_list_name},
            )


def require_matching_rules(
    store: Store, tables: Collection[Table], rules: Rules
) -> None:
    """Raise if any table to be updated is withdrawn or was built with different rules."""
    for table in tables:
        store.refuse_if_withdrawn(table)
        requested_settings = rules.settings(table.rules)
        if (
            stored_settings := store.notes(table).get("rules", requested_settings)
        ) != requested_settings:
            raise RulesMismatch(
                f"{table.name} was built with {stored_settings}, not {requested_settings}; publish it in full to change that"
            )


def diff_source_files(
    store: Store, tables: Collection[Table], warehouse: Warehouse, source: Table
) -> SourceFileDiff | None:
    """Diff the files of ``source`` against those the tables were built from.

    Return ``None`` if the change is not append-only, or if the tables don't share a recorded input list.
    """
    list_name, *other_list_names = {
        get_input_list_name(store, table, source) for table in tables
    }
    if other_list_names or not list_name:
        return None
    processed_files = json.loads(
        files.read_text(store.spark, _input_list_path(store, list_name))
    )
    current_files = warehouse.files(source)
    if not processed_files.items() <= current_files.items():
        return None
    return SourceFileDiff(
        warehouse,
        source,
        processed_files.keys(),
        current_files.keys() - processed_files.keys(),
    )


def get_input_list_name(store: Store, table: Table, source: Table) -> str | None:
    """Return the name of the table's input file list for ``source``. Names are content hashes, so equal lists share one."""
    return store.notes(table).get("inputs", {}).get(source.name)


def _save_input_list(store: Store, fingerprints: Mapping[str, str]) -> str:
    payload = json.dumps(fingerprints, indent=0, sort_keys=True)
    list_name = hashlib.sha256(payload.encode()).hexdigest()[:32]
    files.write_text_if_absent(store.spark, _input_list_path(store, list_name), payload)
    return list_name


def _input_list_path(store: Store, list_name: str) -> str:
    return f"{store.root}/inputs/{list_name}.json"
