"""The ledger: versioned Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory. A small JSON manifest per version then lists the directories that make up
each table. Readers see only directories listed in a manifest, so a job that fails midway has no visible effect, and
earlier versions remain readable. Nothing is overwritten or deleted. Any number of jobs and streams may write to a ledger,
each through its own ``Ledger`` instance. If two modify the same table concurrently, the later one must retry.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Collection
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import partial, reduce, wraps
from posixpath import basename
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scenelake.concurrency import run_concurrently
from scenelake.functions.times import day_of
from scenelake.operators.joins import Batch, anti_join_null_safe
from scenelake.operators.patches import GIVEN_COLUMNS, merge_patches, apply_patch
from scenelake.schemas import Table
from scenelake.sources.filesystem import SharedPath
from scenelake.sources.literals import create_local_df


@dataclass(frozen=True)
class _Write:
    table: Table
    rows: DataFrame


class Replace(_Write):
    """Overwrite the entire table."""


class OverwriteDayPartitions(_Write):
    """Partition the table by day and overwrite only the partitions present in the rows."""


class Append(_Write):
    """Append rows with new keys."""


class Upsert(_Write):
    """Insert or replace rows by key, one row per key. Only these rows are written, as a merge-on-read patch."""


class Update(_Write):
    """Patch the columns listed in each row's ``GIVEN_COLUMNS`` without reading the table. Unknown keys are ignored."""


@dataclass(frozen=True)
class Attach:
    """Initialize a table from existing Parquet files without moving or modifying them."""

    table: Table
    path: str


@dataclass(frozen=True)
class DropTable:
    """Drop a table from this and later versions."""

    table: Table


@dataclass(frozen=True)
class Note:
    """Store a small JSON value, such as the schema version or the last micro-batch applied.

    A property named ``table.something`` is cleared when a commit changes that table without setting the property again.
    """

    name: str
    value: object


Change = (
    Replace
    | OverwriteDayPartitions
    | Append
    | Upsert
    | Update
    | Attach
    | DropTable
    | Note
)

# Once a table has this many appended parts, or patches, the next write compacts the newest and smallest of them.
MAX_PARTS = 16
MAX_TRIES = 20


class CommitConflictError(Exception):
    """A concurrent writer modified a table or property in this commit. No changes were committed."""


class DayFilter(NamedTuple):
    """A filter for rows whose ``column`` falls on one of the given ``dates``."""

    column: str
    dates: Collection[date]

    def select(self, rows: DataFrame) -> DataFrame:
        """Return the matching rows. The range predicate is added because Spark can push only that down to the scan."""
        day = day_of(F.col(self.column))
        return rows.where(
            day.between(min(self.dates), max(self.dates)) & day.isin(*self.dates)
        )


def retry_on_conflict(job: Callable) -> Callable:
    """Wrap a job that reads a ledger and commits once to retry on the latest version after a ``CommitConflictError``."""

    @wraps(job)
    def wrapper(*args, **kwargs):
        for _ in range(MAX_TRIES - 1):
            with suppress(CommitConflictError):
                return job(*args, **kwargs)
        return job(*args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class _TableEntry:
    """A table's manifest entry. ``folders`` and ``patches`` are relative to the table directory, oldest first."""

    columns: dict[str, str]
    key_size: int
    day_of: str | None
    attached: str | None = None
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    has_updates: bool = False


class Ledger:
    """A snapshot of the tables under ``root`` at a given version, the latest by default."""

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self.root = str(SharedPath(spark, root))
        self._open(self._latest_version(0) if version is None else version)

    def __contains__(self, table: Table) -> bool:
        return table.name in self._entries

    @property
    def tables(self) -> list[Table]:
        """The table definitions stored in this version."""
        return [self._stored(name) for name in self._entries]

    def refresh(self) -> None:
        """Load the latest version to pick up commits from other writers."""
        self._open(self._latest_version(self.version))

    def read(
        self, table: Table, days: DayFilter | None = None, near: Batch | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by ``days``. Return an empty DataFrame if it does not exist yet.

        If the table is partitioned by the filter column, only the matching partitions are scanned.

        ``near`` is a batch with some or all of the key columns. Most rows without a matching key are filtered out
        right after the scan, which reduces the shuffle when the batch is joined with the result.
        """
        if table not in self:
            return create_local_df(self.spark, table)
        table, entry = self._stored(table.name), self._entries[table.name]

        def prefilter(rows: DataFrame) -> DataFrame:
            return (
                rows
                if near is None
                else near.narrow(
                    rows, [key for key in table.key if key in near.rows.columns]
                )
            )

        folders = entry.folders
        if days and days.column == table.day_of:
            folders = [
                folder
                for folder in folders
                if basename(folder) in {f"day={day}" for day in days.dates}
            ]
        parts = (
            [self.spark.read.schema(table.ddl).parquet(entry.attached)]
            if entry.attached
            else []
        )
        parts += [self._scan(table, folders).select(table.columns)] if folders else []
        rows = (
            prefilter(reduce(DataFrame.unionByName, parts))
            if parts
            else create_local_df(self.spark, table)
        )
        if entry.patches:
            patches = prefilter(self._scan(table, entry.patches))
            patch = (
                patches
                if len(entry.patches) == 1
                else merge_patches(patches, table, "part")
            )
            rows = apply_patch(rows, patch, table, all_whole=not entry.has_updates)
        return days.select(rows) if days else rows

    def unrecorded(self, rows: DataFrame | Batch, *tables: Table) -> DataFrame:
        """Return the rows whose keys are not in any of the tables, so reruns do not insert duplicates."""
        rows, near = (rows.rows, rows) if isinstance(rows, Batch) else (rows, None)
        for table in tables:
            if table in self:
                rows = anti_join_null_safe(
                    rows, self.read(table, near=near).select(table.key)
                )
        return rows

    def commit(self, *changes: Change) -> None:
        """Atomically commit the changes, at most one per table, as a new version. Tables are written concurrently.

        The changes are rebased onto any concurrent commits, unless those modified the same tables or properties.
        In that case ``CommitConflictError`` is raised and this instance is left at the latest version.
        """
        table_changes = [change for change in changes if not isinstance(change, Note)]
        updated_properties = {
            change.name: change.value for change in changes if isinstance(change, Note)
        }
        table_names = [change.table.name for change in table_changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"a commit can change each table once, not {table_names}")

        def get_current_state() -> list[object]:
            return [
                *map(self._entries.get, table_names),
                *map(self.notes.get, updated_properties),
            ]

        expected_state = get_current_state()
        updated_entries = dict(
            zip(
                table_names,
                run_concurrently(
                    self.spark,
                    [partial(self._prepare, change) for change in table_changes],
                ),
            )
        )
        while get_current_state() == expected_state:
            with suppress(FileExistsError):
                return self._publish(updated_entries, updated_properties)
            self.refresh()
        raise CommitConflictError(
            f"another writer has changed one of {[*table_names, *updated_properties]}; run the job again"
        )

    def compact(self, table: Table) -> None:
        """Rewrite a table as a single part, so reads open few files and apply no patches."""
        self.commit(Replace(self._stored(table.name), self.read(table)))

    def unused_folders(self, retained_versions: int = 1) -> list[str]:
        """List directories that are safe to delete because none of the last ``retained_versions`` versions uses them.

        Directories created since the oldest retained version are excluded, as a job may still be writing to them.
        """
        if retained_versions < 1:
            raise ValueError(
                f"at least the latest version must be kept, not {retained_versions}"
            )
        oldest_version = max(1, self.version - retained_versions + 1)
        referenced_parts = {
            f"{name}/{_get_part_name(folder)}"
            for version in range(oldest_version, self.version + 1)
            for name, entry in Ledger(self.spark, self.root, version)._entries.items()
            for folder in entry.folders + entry.patches
        }
        table_dirs = [
            name
            for name in SharedPath(self.spark, self.root).names()
            if not name.startswith(("_", "."))
        ]
        candidate_parts = {
            f"{name}/{part}"
            for name in table_dirs
            for part in SharedPath(self.spark, f"{self.root}/{name}").names()
            if _part_prefix(0) < part < _part_prefix(oldest_version + 1)
        }
        return [
            f"{self.root}/{folder}"
            for folder in sorted(candidate_parts - referenced_parts)
        ]

    def _open(self, version: int) -> None:
        manifest = (
            json.loads(self._version_file(version).read_text()) if version else {}
        )
        self.version = version
        self.notes: dict[str, object] = manifest.get("notes", {})
        self._entries = {
            name: _TableEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }

    def _publish(
        self,
        updated_entries: dict[str, _TableEntry | None],
        updated_properties: dict[str, object],
    ) -> None:
        """Write the next version's manifest. Raises ``FileExistsError`` if another writer committed it first."""
        entries = {
            name: entry
            for name, entry in (self._entries | updated_entries).items()
            if entry is not None
        }
        properties = {
            name: value
            for name, value in self.notes.items()
            if name.partition(".")[0] not in updated_entries
        } | updated_properties
        manifest = {
            "tables": {name: asdict(entry) for name, entry in entries.items()},
            "notes": properties,
        }
        self._version_file(self.version + 1).publish_text(json.dumps(manifest))
        self.version, self._entries, self.notes = self.version + 1, entries, properties

    def _prepare(self, change: Change) -> _TableEntry | None:
        """Write the data files for a change and return the table's manifest entry for the next version."""
        table = self._laid_out(change.table)
        empty_entry = _TableEntry(
            {column.name: column.type for column in table.fields},
            table.key_size,
            table.day_of,
        )
        entry = self._entries.get(table.name, empty_entry)
        match change:
            case DropTable():
                return None
            case Attach(path=path):
                return replace(empty_entry, attached=str(SharedPath(self.spark, path)))
            case Replace(rows=rows):
                return replace(empty_entry, folders=self._write(table, rows))
            case _ if entry.columns != empty_entry.columns:
                raise ValueError(
                    f"{table.name} is stored in another shape; migrate the ledger first"
                )
            case OverwriteDayPartitions(rows=rows):
                return replace(
                    empty_entry, folders=self._with_days_replaced(table, entry, rows)
                )
            case _ if entry.day_of != empty_entry.day_of:
                raise ValueError(
                    f"{table.name} is stored in another layout; migrate the ledger first"
                )
            # An update must not apply to rows inserted later, so appends after an update are also written as patches.
            case Append(rows=rows) if not entry.has_updates:
                return replace(
                    entry,
                    folders=self._with_part(table, entry.folders, rows, is_patch=False),
                )
            case Upsert(rows=rows) if table not in self:
                return replace(entry, folders=self._write(table, rows))
            case _:
                patches = self._with_part(
                    table, entry.patches, change.rows, is_patch=True
                )
                return replace(
                    entry,
                    patches=patches,
                    has_updates=entry.has_updates or isinstance(change, Update),
                )

    def _with_days_replaced(
        self, table: Table, entry: _TableEntry, rows: DataFrame
    ) -> list[str]:
        """Overwrite the day partitions in ``rows`` and return all partition paths, first rewriting the table by day if needed."""
        if not table.day_of:
            raise ValueError(f"{table.name} has no column to name its day folders by")
        is_fully_partitioned = (
            entry.day_of == table.day_of and not entry.attached and not entry.patches
        )
        old_partitions = (
            entry.folders
            if is_fully_partitioned
            else self._write(table, self.read(table))
        )
        new_partitions = {
            basename(folder): folder for folder in self._write(table, rows)
        }
        return [
            *(
                folder
                for folder in old_partitions
                if basename(folder) not in new_partitions
            ),
            *new_partitions.values(),
        ]

    def _with_part(
        self, table: Table, folders: list[str], rows: DataFrame, is_patch: bool
    ) -> list[str]:
        """Write ``rows`` as a new part and return the updated directory list.

        To keep the list short, recent parts may be compacted into the new one, working backwards while each is no larger
        than the later parts combined. A row is therefore rewritten only when its part roughly doubles in size.
        """
        parts = list(dict.fromkeys(map(_get_part_name, folders)))
        parts_to_compact = set()
        bytes_to_compact = 0
        for part in reversed(parts if len(parts) >= MAX_PARTS else []):
            _, part_bytes = SharedPath(
                self.spark, f"{self.root}/{table.name}/{part}"
            ).usage()
            if len(parts_to_compact) >= 2 and part_bytes > bytes_to_compact:
                break
            parts_to_compact.add(part)
            bytes_to_compact += part_bytes
        if parts_to_compact:
            existing_df = self._scan(
                table,
                [
                    folder
                    for folder in folders
                    if _get_part_name(folder) in parts_to_compact
                ],
            )
            new_df = _cast_to_schema(rows, table).withColumn(
                "part", F.lit(f"v{self.version + 1:010d}")
            )
            combined_df = existing_df.unionByName(new_df, allowMissingColumns=True)
            rows = (
                merge_patches(combined_df, table, "part")
                if is_patch
                else combined_df.select(table.columns)
            )
        return [
            folder
            for folder in folders
            if _get_part_name(folder) not in parts_to_compact
        ] + self._write(table, rows)

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        """Write rows to a new part of the table and return its directories."""
        part = f"{_part_prefix(self.version + 1)}-{uuid4().hex[:12]}"
        path = f"{self.root}/{table.name}/{part}"
        typed_df = _cast_to_schema(rows, table)
        if not table.day_of:
            (typed_df.coalesce(1) if rows.isLocal() else typed_df).write.parquet(path)
            return [part]
        dated_df = typed_df.withColumn("day", day_of(F.col(table.day_of)))
        # Rebalancing coalesces a small day partition into one file and splits a skewed one across tasks as needed.
        (
            dated_df.coalesce(1)
            if rows.isLocal()
            else dated_df.hint("rebalance", "day")
        ).write.parquet(path, partitionBy="day")
        return [
            f"{part}/{name}"
            for name in SharedPath(self.spark, path).names()
            if name.startswith("day=")
        ]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        base_path = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(
            f"{table.ddl}, {GIVEN_COLUMNS} array<string>, part string"
        ).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *table.columns, GIVEN_COLUMNS, "part"
        )

    def _laid_out(self, table: Table) -> Table:
        """Inherit the stored day partitioning if ``table`` specifies none, so that every writer preserves it."""
        partition_column = self._entries[table.name].day_of if table in self else None
        return (
            replace(table, day_of=partition_column)
            if partition_column in table.columns and not table.day_of
            else table
        )

    def _stored(self, name: str) -> Table:
        entry = self._entries[name]
        return Table.of(name, entry.key_size, entry.day_of, **entry.columns)

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def _latest_version(self, known_version: int) -> int:
        """Binary search for the latest version from ``known_version``. Versions are contiguous, so no listing is needed."""

        def is_missing(offset: int) -> bool:
            return not self._version_file(known_version + offset).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return known_version + bisect_left(range(1, upper_bound), True, key=is_missing)


def _part_prefix(version: int) -> str:
    """Return the name prefix of the parts written for a version. Prefixes sort in version order."""
    return f"part=v{version:010d}"


def _get_part_name(folder: str) -> str:
    return folder.partition("/")[0]


def _cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns cast to their declared types, keeping ``GIVEN_COLUMNS`` if present."""
    columns = (
        f"CAST({column.name} AS {column.type}) AS {column.name}"
        for column in table.fields
    )
    return rows.selectExpr(*columns, *({GIVEN_COLUMNS} & set(rows.columns)))
