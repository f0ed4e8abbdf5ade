"""A Parquet table that supports upserts and deletes by key.

A merge writes only the changed rows to a new folder, followed by a small commit file that lists
the table's folders. Readers see the previous version until that file exists, after which retrying
the same merge is a no-op. Changes are periodically compacted into a new snapshot.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from reelgate.operators.extremes import last_per_group
from reelgate.storage import Folder, OwnFolder, table_writer

DELETED_COLUMN = "is_deleted"


class KeyedTable:
    """A merge-on-read table with one row per non-null key. Requires a single writer with increasing versions."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        keys: Sequence[str],
        max_changes: int = 16,
    ):
        """:param max_changes: maximum number of merges to accumulate on a snapshot before compaction."""
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._max_changes = max_changes
        commit = _read_last_commit(folder) or {
            "version": -1,
            "snapshot": [],
            "changes": [],
        }
        self.version: int = commit["version"]
        self._snapshot: list[str] = commit["snapshot"]
        self._changes: list[str] = commit["changes"]
        self._written: list[OwnFolder] = []
        self._superseded: list[OwnFolder] = []

    def read(self) -> DataFrame:
        return (
            self._merged(self._load_changes())
            if self._changes
            else self._load(self._snapshot, self._schema)
        )

    def replace(self, version: int, rows: DataFrame) -> bool:
        """Overwrite the table with ``rows``. Return False without writing if the version is already committed."""
        if version <= self.version:
            return False
        superseded, self._written = self._written, []
        self._commit(version, [self._write(rows.select(*self._schema.names))], [])
        # Readers may still be using the snapshot just replaced, so delete only the one before it.
        for folder in self._superseded:
            folder.remove()
        self._superseded = superseded
        return True

    def merge(self, version: int, changes: DataFrame) -> bool:
        """Upsert ``changes`` (one row per key), deleting the keys flagged in the optional ``is_deleted`` column.

        Return False without writing if the version is already committed.
        """
        if version <= self.version:
            return False
        is_deleted = (
            col(DELETED_COLUMN) if DELETED_COLUMN in changes.columns else lit(False)
        )
        delta_df = changes.select(
            *self._schema.names,
            is_deleted.alias(DELETED_COLUMN),
            lit(version).cast("long").alias("merged_in"),
        )
        if len(self._changes) >= self._max_changes:
            return self.replace(
                version, self._merged(self._load_changes().unionByName(delta_df))
            )
        self._commit(version, self._snapshot, [*self._changes, self._write(delta_df)])
        return True

    def _merged(self, changes: DataFrame) -> DataFrame:
        upserts = (
            last_per_group(changes, self._keys, ["merged_in"])
            .filter(~col(DELETED_COLUMN))
            .select(*self._schema.names)
        )
        if not self._snapshot:
            return upserts
        return upserts.unionByName(
            self._load(self._snapshot, self._schema).join(
                changes, self._keys, "left_anti"
            )
        )

    def _load_changes(self) -> DataFrame:
        schema = (
            StructType(list(self._schema))
            .add(DELETED_COLUMN, "boolean")
            .add("merged_in", "long")
        )
        return self._load(self._changes, schema)

    def _load(self, folder_names: Sequence[str], schema: StructType) -> DataFrame:
        return self._folder.spark.read.schema(schema).parquet(
            *((self._folder / name).path for name in folder_names)
        )

    def _write(self, rows: DataFrame) -> str:
        folder = self._folder.new_child("rows")
        table_writer(rows).save(folder.path)
        self._written.append(folder)
        return folder.name

    def _commit(self, version: int, snapshot: list[str], changes: list[str]) -> None:
        metadata = {"keys": self._keys, "schema": self._schema.jsonValue()}
        commit = {
            "version": version,
            "snapshot": snapshot,
            "changes": changes,
            **metadata,
        }
        self._written.append(
            (self._folder / "commits").write_text(
                f"{version:020d}.json", json.dumps(commit)
            )
        )
        self.version, self._snapshot, self._changes = version, snapshot, changes


def open_table(folder: Folder) -> DataFrame:
    """Read the current version of a job's output table, whether keyed or plain Parquet."""
    commit = _read_last_commit(folder)
    if commit is None:
        return folder.spark.read.parquet(folder.path)
    return KeyedTable(
        folder, StructType.fromJson(commit["schema"]), commit["keys"]
    ).read()


def _read_last_commit(table_folder: Folder) -> dict | None:
    commits_folder = table_folder / "commits"
    file_names = commits_folder.names()
    return json.loads(commits_folder.read_text(file_names[-1])) if file_names else None
