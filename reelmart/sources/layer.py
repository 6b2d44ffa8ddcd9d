"""Layers: sets of Parquet tables that are committed atomically.

Data is only ever written to new folders, ``<layer>/<table>/v<version>-<random>``. A versioned manifest in
``<layer>/_manifests`` lists the folders that make up each table, and creating the next manifest is
the atomic commit that makes a job's writes visible. A job that fails before committing has no effect,
and readers keep a consistent snapshot while the next version is being written.

Updates are copy-on-write and replace only the affected files, so reading a table is always a plain scan.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from reelmart.operators.joins import prefilter_by_keys, spread_join
from reelmart.operators.keys import with_unique_ids
from reelmart.runtime import files
from reelmart.runtime.frames import create_empty_df, union_all
from reelmart.runtime.parallel import run_in_parallel
from reelmart.runtime.scratch import materialize, scratch_path
from reelmart.sources.tables import Table

# Each append adds a folder. At this limit the smaller half is compacted into one to keep streaming reads fast.
MAX_FOLDERS = 32

_DATA_FOLDER_PATTERN = re.compile(r"[^/]+/v(?P<state>\d+)-[0-9a-f]{32}$")


def file_path_sql(depth: int) -> str:
    """Return SQL for the last ``depth`` segments of a row's file path. It runs per row, so it must be cheap."""
    return f"substring_index(_metadata.file_path, '/', {-depth})"


def exclude_files_sql(paths: Sequence[str]) -> str:
    """Return a SQL predicate that excludes rows from the given files. Paths are relative to the table's folder."""
    return f"{file_path_sql(paths[0].count('/') + 1)} NOT IN ({', '.join(map(repr, paths))})"


@dataclass(frozen=True)
class ManifestEntry:
    """A table's manifest entry: its data ``folders``, relative to the layer, and the ``retired`` files to exclude.

    ``id_floor`` is the starting id of the last append.
    """

    schema: str
    format: str
    partitioned: bool
    folders: list[str] = field(default_factory=list)
    retired: list[str] = field(default_factory=list)
    id_floor: int = 1

    @classmethod
    def of(cls, table: Table) -> ManifestEntry:
        return cls(table.schema, table.format, bool(table.partition_by))


class Snapshot:
    """A layer's tables at a fixed version. ``notes`` holds metadata recorded by the jobs that wrote them."""

    def __init__(
        self, layer: Layer, number: int, entries: dict[str, ManifestEntry], notes: dict
    ):
        self.spark = layer.spark
        self.path = layer.path
        self.number = number
        self.notes = notes
        self._entries = entries
        self._opened: dict[str, DataFrame] = {}

    @property
    def table_names(self) -> list[str]:
        return sorted(self._entries)

    @property
    def origin(self) -> int:
        """The latest version that was built from scratch, or 0 if there is none."""
        return self.notes.get("origin", 0)

    def is_written(self, table: Table) -> bool:
        """Return whether the table has been written to rather than only declared."""
        return bool(self.entry(table).folders)

    def read(self, table: Table | str) -> DataFrame:
        """Read a table. A ``Table`` that is not in the layer yet reads as an empty DataFrame."""
        name = table if isinstance(table, str) else table.name
        if name not in self._opened:
            self._opened[name] = self._scan(self.entry(table))
        return self._opened[name]

    def row_counts(self, names: Iterable[str] | None = None) -> DataFrame:
        """Return ``table_name`` and ``row_count`` for the named tables, or for all tables by default."""
        return union_all(
            self.read(name).select(
                lit(name).alias("table_name"), expr("count(*) AS row_count")
            )
            for name in names or self.table_names
        )

    def entry(self, table: Table | str) -> ManifestEntry:
        if isinstance(table, Table):
            return self._entries.get(table.name) or ManifestEntry.of(table)
        if table not in self._entries:
            raise LookupError(f"no table {table} is published in {self.path}")
        return self._entries[table]

    def _scan(self, entry: ManifestEntry, *, file_depth: int = 0) -> DataFrame:
        """Read the entry's active files. ``file_depth`` adds that many trailing path segments as ``_file``."""
        if not entry.folders:
            return create_empty_df(self.spark, entry.schema)

        def read_folders(folders: list[str]) -> DataFrame:
            paths = [f"{self.path}/{folder}" for folder in folders]
            df = self.spark.read.load(paths, entry.format, entry.schema, lineSep="\n")
            df = df.filter(exclude_files_sql(entry.retired)) if entry.retired else df
            return (
                df.withColumn("_file", expr(file_path_sql(file_depth)))
                if file_depth
                else df
            )

        if not entry.partitioned:
            return read_folders(entry.folders)
        # Partition discovery supports only one root path, and moves partition columns to the end of the schema.
        df = union_all(read_folders([folder]) for folder in entry.folders)
        return df.select(
            *StructType.fromDDL(entry.schema).names, *["_file"] * bool(file_depth)
        )


class Release(Snapshot):
    """A transaction for a layer's next version. It reads its own writes and commits when its ``with`` block exits.

    An exception inside the block rolls back the writes instead.
    """

    def __init__(
        self, layer: Layer, number: int, entries: dict[str, ManifestEntry], notes: dict
    ):
        super().__init__(layer, number, entries, notes)
        self._folders: dict[str, files.ManagedFolder] = {}

    def __enter__(self) -> Release:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None:
            tables = {name: asdict(entry) for name, entry in self._entries.items()}
            manifest = {"number": self.number, "notes": self.notes, "tables": tables}
            path = f"{self.path}/_manifests/{self.number:012d}.json"
            files.create_text_file(self.spark, path, json.dumps(manifest, indent=1))
        else:
            for folder in self._folders.values():
                folder.remove()

    def declare(self, table: Table) -> None:
        self._record(table, self.entry(table))

    def first_free_id(self, table: Table) -> int:
        """Return a positive id above every existing key. Parquet statistics skip data older than the last call.

        The result never decreases, so calling this before deleting rows prevents their ids from being reused.
        """
        entry, (id_column,) = self.entry(table), table.key
        if not entry.folders:
            return entry.id_floor
        max_id = (
            self.read(table)
            .filter(col(id_column) >= entry.id_floor)
            .agg(F.max(id_column))
            .first()[0]
        )
        next_id = entry.id_floor if max_id is None else max_id + 1
        self._entries[table.name] = replace(entry, id_floor=next_id)
        return next_id

    def replace(self, table: Table, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as stored."""
        folder = self._write(table, table.arrange(rows))
        self._record(
            table,
            replace(
                ManifestEntry.of(table),
                folders=[folder],
                id_floor=self.entry(table).id_floor,
            ),
        )
        return self.read(table)

    def replace_all(self, replacements: Iterable[tuple[Table, DataFrame]]) -> None:
        """Overwrite several independent tables concurrently."""
        run_in_parallel(
            self.spark, [partial(self.replace, table, df) for table, df in replacements]
        )

    def append(
        self, table: Table, rows: DataFrame, *, numbered: bool = False
    ) -> DataFrame:
        """Append ``rows`` and return them as stored, with new ids if ``numbered``. Existing rows are unchanged."""
        rows = table.arrange(rows)
        if numbered:
            rows = with_unique_ids(rows, *table.key, self.first_free_id(table))
        entry = self.entry(table)
        folder = self._write(table, rows)
        appended_df = self._scan(replace(entry, folders=[folder], retired=[]))
        if entry.folders and appended_df.isEmpty():
            self._folders.pop(folder).remove()
            return create_empty_df(self.spark, entry.schema)
        self._record(table, replace(entry, folders=[*self._few_folders(table), folder]))
        if not entry.folders:
            # These rows are the whole table, so reuse the DataFrame to avoid listing its files again.
            self._opened[table.name] = appended_df
        return appended_df

    def update(
        self,
        table: Table,
        delete_keys: DataFrame,
        rows: DataFrame,
        on: Sequence[str] = (),
    ) -> None:
        """Delete rows matching ``delete_keys`` on the ``on`` columns (default: the primary key), then insert ``rows``.

        Only files with a matching row are rewritten. Any partition or sort columns in ``delete_keys`` are used for
        pruning, so they must match the stored values. Materialize ``delete_keys`` first, as it is read several times.
        """
        entry = self.entry(table)
        on = list(on or table.key)
        if entry.folders:
            # A file's relative path is its data folder, one folder per partition column and the file name.
            existing_df = self._scan(entry, file_depth=len(table.partition_by) + 2)
            candidates_df = prefilter_by_keys(
                existing_df,
                delete_keys,
                [name for name in table.order if name in delete_keys.columns] or on,
            )
            join_delete_keys = partial(
                spread_join, lookup=delete_keys.select(on), on=on, by_hash=True
            )
            matched_df = join_delete_keys(
                candidates_df.select(*on, "_file"), how="left_semi"
            )
            if affected_files := [
                path for (path,) in matched_df.select("_file").distinct().collect()
            ]:
                retained_df = join_delete_keys(
                    self._rows_in(table, affected_files), how="left_anti"
                )
                rows = table.conform(retained_df).union(table.conform(rows))
                self._retire(table, affected_files)
        self.append(table, rows)

    def merge(
        self, table: Table, rows: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes``, then upsert ``rows`` by primary key.

        The table's partition and sort columns must not change for a key; if they can, use ``update``.
        """
        rows = materialize(table.conform(rows))
        lookup_columns = list(dict.fromkeys([*table.key, *table.order]))
        delete_keys = (
            rows
            if deletes is None
            else materialize(
                deletes.select(lookup_columns).union(rows.select(lookup_columns))
            )
        )
        self.update(table, delete_keys, rows)

    def delete(
        self, table: Table, delete_keys: DataFrame, on: Sequence[str] = ()
    ) -> None:
        self.update(table, delete_keys, create_empty_df(self.spark, table.schema), on)

    def compact(self, table: Table) -> None:
        """Compact a table's data folders into one."""
        self.replace(table, self.read(table))

    def written(self, table: Table) -> DataFrame:
        """Return the table's rows from files written by this release."""
        entry = self.entry(table)
        return self._scan(
            replace(
                entry,
                folders=[folder for folder in entry.folders if folder in self._folders],
            )
        )

    def _few_folders(self, table: Table) -> list[str]:
        """Return the table's folders, compacting the smaller half (never the first folder) at ``MAX_FOLDERS``."""
        entry = self.entry(table)
        if len(entry.folders) < MAX_FOLDERS:
            return entry.folders
        folders_by_size = sorted(
            entry.folders[1:],
            key=lambda folder: files.size(self.spark, f"{self.path}/{folder}"),
        )
        small_folders = folders_by_size[: MAX_FOLDERS // 2]
        compacted_folder = self._write(
            table,
            table.arrange(
                self._scan(replace(entry, folders=small_folders)).hint("rebalance")
            ),
        )
        return [
            *(folder for folder in entry.folders if folder not in small_folders),
            compacted_folder,
        ]

    def _rows_in(self, table: Table, paths: list[str]) -> DataFrame:
        """Read only the given files of a table, which avoids a per-row filter on the file path."""
        entry = self.entry(table)
        paths_by_folder = defaultdict(list)
        for path in paths:
            paths_by_folder[path.partition("/")[0]].append(
                f"{self.path}/{table.name}/{unquote(path)}"
            )
        load = partial(
            self.spark.read.load, format=entry.format, schema=entry.schema, lineSep="\n"
        )
        return union_all(
            load(file_paths, basePath=f"{self.path}/{table.name}/{folder}")
            for folder, file_paths in paths_by_folder.items()
        )

    def _retire(self, table: Table, paths: list[str]) -> None:
        entry = self.entry(table)
        retired = [*entry.retired, *paths]
        retired_counts = Counter(
            f"{table.name}/{path.partition('/')[0]}" for path in retired
        )

        def is_fully_retired(folder: str) -> bool:
            return folder in retired_counts and retired_counts[folder] == len(
                self._scan(replace(entry, folders=[folder])).inputFiles()
            )

        folders = [folder for folder in entry.folders if not is_fully_retired(folder)]
        self._record(table, replace(entry, folders=folders, retired=retired))

    def _write(self, table: Table, rows: DataFrame) -> str:
        folder = files.ManagedFolder(
            self.spark, f"{self.path}/{table.name}", f"v{self.number}"
        )
        relative_path = folder.path.removeprefix(f"{self.path}/")
        self._folders[relative_path] = folder
        writer = rows.write.option("maxRecordsPerFile", table.file_rows)
        writer.save(
            folder.path, table.format, partitionBy=list(table.partition_by) or None
        )
        return relative_path

    def _record(self, table: Table, entry: ManifestEntry) -> None:
        retired = [
            path
            for path in entry.retired
            if f"{table.name}/{path.partition('/')[0]}" in entry.folders
        ]
        self._entries[table.name] = replace(entry, retired=retired)
        self._opened.pop(table.name, None)


class Layer:
    """A folder of published tables, stored in scratch space if no ``path`` is given.

    A layer supports one writer at a time: if two releases overlap, the second to commit fails.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = files.qualify_path(spark, path or scratch_path(spark, "layer"))

    def current(self) -> Snapshot:
        return Snapshot(self, *self._latest_manifest())

    def release(self, *, empty: bool = False) -> Release:
        """Begin a transaction for the next version, starting from the current tables, or from scratch if ``empty``."""
        version, entries, notes = self._latest_manifest()
        return Release(
            self,
            version + 1,
            *(({}, {"origin": version + 1}) if empty else (entries, notes)),
        )

    def declare(self, tables: Iterable[Table]) -> None:
        """Create any missing tables as empty tables with their declared schemas."""
        existing_names = self.current().table_names
        missing_tables = [table for table in tables if table.name not in existing_names]
        if missing_tables:
            with self.release() as release:
                for table in missing_tables:
                    release.declare(table)

    def stale_folders(self) -> list[str]:
        """Return data folders the current version no longer references. Only readers of older snapshots need them."""
        version, entries, _ = self._latest_manifest()
        active_folders = {
            folder for entry in entries.values() for folder in entry.folders
        }
        matches = filter(
            None,
            map(
                _DATA_FOLDER_PATTERN.search,
                files.glob_paths(self.spark, f"{self.path}/*/v*"),
            ),
        )
        # A folder with a later version may belong to a job that is still running.
        return [
            match.string
            for match in matches
            if match[0] not in active_folders and int(match["state"]) <= version
        ]

    def _latest_manifest(self) -> tuple[int, dict[str, ManifestEntry], dict]:
        path = next(
            files.glob_paths(self.spark, f"{self.path}/_manifests/*.json"), None
        )
        if path is None:
            return 0, {}, {}
        manifest = json.loads(files.read_text(self.spark, path))
        entries = {
            name: ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        return manifest["number"], entries, manifest["notes"]
