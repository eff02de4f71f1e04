"""Atomic commits across multiple Parquet tables.

A job writes its tables to its own folder, then commits a small JSON manifest to ``_versions`` that lists the paths
of every table. Readers use the latest manifest, so they see all of a job's changes or none, and a job that fails
midway has no visible effect. Committed files are never rewritten or deleted.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct

from quaymark.model.tables import ALL_TABLES, to_ddl_schema
from quaymark.operators.frames import create_empty_df, union_all
from quaymark.operators.skew import estimate_size_bytes
from quaymark.session import run_in_parallel
from quaymark.sources.files import SUPERSEDED_FOLDER, Location, OwnedFolder

VERSIONS_FOLDER = "_versions"
DATA_FOLDER = "data"

# Upserted tables are merged on read, so cap their number of parts to bound the read cost.
MAX_UPSERT_PARTS = 8


class ConcurrentWriteError(RuntimeError):
    """Raised when another job committed first. None of this job's changes are visible, so it is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """A table's schema and Parquet paths, oldest first. With an ``upsert_key``, reads return the latest row per key."""

    types: Mapping[str, str]
    paths: Sequence[str]
    upsert_key: Sequence[str] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return create_empty_df(spark, self.types)
        reader = spark.read.schema(to_ddl_schema(self.types))
        if self.upsert_key and len(self.paths) > 1:
            base_df, *updates = (reader.parquet(path) for path in self.paths)
            df = _apply_updates(base_df, updates, list(self.upsert_key))
        else:
            # Parts may be partitioned differently, so partition discovery only applies to single-part tables.
            df = reader.option("recursiveFileLookup", len(self.paths) > 1).parquet(
                *self.paths
            )
        return df if df.columns == list(self.types) else df.select(*self.types)


@dataclass(frozen=True)
class Snapshot:
    """One version of a set of tables, with writer-supplied metadata in ``notes``."""

    spark: SparkSession
    version: int = 0
    tables: Mapping[str, StoredTable] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise LookupError(
                f"there is no table {name}; found: {', '.join(sorted(self.tables)) or 'none'}"
            )
        return self.tables[name].read(self.spark)

    def read_or_empty(self, name: str, template_df: DataFrame) -> DataFrame:
        """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it doesn't exist yet."""
        return self.read(name) if name in self else template_df.limit(0)


class Transaction:
    """A set of changes to a snapshot that are committed atomically."""

    def __init__(self, base_snapshot: Snapshot, folder: Location) -> None:
        self.before = base_snapshot
        self.tables = dict(base_snapshot.tables)
        self.notes = dict(base_snapshot.notes)
        self._folder = folder

    @property
    def after(self) -> Snapshot:
        """The snapshot that committing this transaction will produce."""
        return Snapshot(
            self.before.spark,
            self.before.version + 1,
            dict(self.tables),
            dict(self.notes),
        )

    @property
    def changed_tables(self) -> list[str]:
        return [
            name
            for name, table in self.tables.items()
            if table != self.before.tables.get(name)
        ]

    def new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex[:12]}"

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> StoredTable:
        """Write ``df`` to a new path without registering it under a table name."""
        path = self.new_path()
        df.write.partitionBy(*partition_by).parquet(path)
        return StoredTable(dict(df.dtypes), [path])

    def write_split(
        self, df: DataFrame, condition: str, sort_by: Sequence[str] = ()
    ) -> tuple[StoredTable, StoredTable]:
        """Write the rows matching ``condition`` and the rest as two parts in one pass. An empty part has no paths."""
        flagged_df = df.selectExpr(
            "*", f"({condition}) IS TRUE AS passed"
        ).sortWithinPartitions("passed", *sort_by)
        (folder,) = self.write(flagged_df, ["passed"]).paths
        written_partitions = Location(self.before.spark, folder).names()
        matched, unmatched = (
            StoredTable(
                dict(df.dtypes),
                [f"{folder}/{partition}"] if partition in written_partitions else [],
            )
            for partition in ("passed=true", "passed=false")
        )
        return matched, unmatched

    def replace(self, name: str, part: StoredTable) -> None:
        self.tables[name] = part

    def replace_all(
        self, tables: Mapping[str, DataFrame], partition_by: Sequence[str] = ()
    ) -> None:
        """Write several tables in parallel, replacing any existing tables with the same names."""
        self.tables.update(
            run_in_parallel(
                self.before.spark, lambda df: self.write(df, partition_by), tables
            )
        )

    def append(self, name: str, part: StoredTable) -> None:
        """Append an unpartitioned part. An existing table keeps its schema, so extra columns are ignored."""
        table = self.tables.get(name, StoredTable(part.types, []))
        self.tables[name] = replace(table, paths=[*table.paths, *part.paths])

    def append_split(
        self, df: DataFrame, condition: str, matched_table: str, unmatched_table: str
    ) -> DataFrame:
        """Append the rows matching ``condition`` to one table and the rest to another. Return the matching rows."""
        matched, unmatched = self.write_split(df, condition)
        self.append(matched_table, matched)
        self.append(unmatched_table, unmatched)
        return matched.read(self.before.spark)

    def upsert(self, name: str, part: StoredTable, key: Sequence[str]) -> None:
        """Upsert ``part`` into the table on ``key``, which must be unique and non-null within ``part``."""
        self.append(name, part)
        self.tables[name] = replace(self.tables[name], upsert_key=list(key))
        self.limit_parts(name, MAX_UPSERT_PARTS)

    def limit_parts(self, name: str, max_parts: int) -> None:
        """Compact a table's newest parts into one if it has more than ``max_parts``.

        An older part is only included once the later parts together reach its size, so small changes don't trigger a
        rewrite of a large table.
        """
        table = self.tables[name]
        spark = self.before.spark
        if len(table.paths) <= max_parts:
            return
        sizes = [
            estimate_size_bytes(replace(table, paths=[path]).read(spark))
            for path in table.paths
        ]
        compact_from = next(
            (i for i in range(max_parts) if sizes[i] <= sum(sizes[i + 1 :])),
            max_parts - 1,
        )
        compacted = self.write(
            replace(table, paths=table.paths[compact_from:]).read(spark)
        )
        self.tables[name] = replace(
            table, paths=[*table.paths[:compact_from], *compacted.paths]
        )

    def compact(self, name: str) -> None:
        """Compact all of a table's parts into one."""
        self.replace(name, self.write(self.after.read(name)))

    def forget(self, *names: str) -> None:
        """Drop tables from the next version without deleting their files."""
        for name in names:
            self.tables.pop(name, None)


class TableStore:
    """A store of versioned tables under ``root``.

    A new store starts as a shallow clone of ``origin``. It also exposes any ``<table>.parquet`` files and folders in
    ``root``. Manifests reference both in place instead of copying them.
    """

    def __init__(
        self, spark: SparkSession, root: str, origin: str | None = None
    ) -> None:
        self.spark = spark
        self.root = Location(spark, root)
        self._origin = origin

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        version = self._newest_version()
        tables, metadata = {}, {}
        if version:
            manifest = json.loads(self._version_file(version).read_text())
            tables = {
                name: StoredTable(**table) for name, table in manifest["tables"].items()
            }
            metadata = manifest["notes"]
        elif self._origin is not None:
            origin_snapshot = TableStore(self.spark, self._origin).snapshot()
            tables = origin_snapshot.tables
            metadata = origin_snapshot.notes
        return Snapshot(
            self.spark, version, {**self._plain_tables(), **tables}, metadata
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.snapshot().read(name)

    def unused_folders(self) -> list[str]:
        """List store-managed folders unreferenced by the latest version. Readers of older versions may need them."""
        snapshot = self.snapshot()
        data_dir = self.root / DATA_FOLDER
        paths = [path for table in snapshot.tables.values() for path in table.paths]
        referenced = {
            tuple(path.removeprefix(f"{data_dir}/").split("/")[:2]) for path in paths
        }
        finished_jobs = [
            job
            for job in data_dir.names()
            if int(job[1:].partition("-")[0]) <= snapshot.version
        ]
        unused = sorted(
            {(job, part) for job in finished_jobs for part in (data_dir / job).names()}
            - referenced
        )
        archive = self.root / SUPERSEDED_FOLDER
        return [f"{data_dir}/{job}/{part}" for job, part in unused] + [
            f"{archive}/{name}" for name in archive.names()
        ]

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit the block's changes as the next version, unless it raises or changes nothing."""
        base_snapshot = self.snapshot()
        folder = OwnedFolder(
            self.spark, f"{self.root}/{DATA_FOLDER}", f"v{base_snapshot.version + 1}"
        )
        txn = Transaction(base_snapshot, folder)
        try:
            yield txn
        except Exception:
            folder.remove()
            raise
        if (txn.tables, txn.notes) == (base_snapshot.tables, base_snapshot.notes):
            folder.remove()
            return
        try:
            self._publish(txn.after)
        except FileExistsError as error:
            folder.remove()
            raise ConcurrentWriteError(
                f"{self.root} was changed by another job"
            ) from error

    def _publish(self, snapshot: Snapshot) -> None:
        tables = {name: asdict(table) for name, table in snapshot.tables.items()}
        manifest = json.dumps({"tables": tables, "notes": snapshot.notes}, indent=1)
        self._version_file(snapshot.version).create_text(manifest)

    def _version_file(self, version: int) -> Location:
        return self.root / f"{VERSIONS_FOLDER}/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing the many manifests a stream writes.

        This relies on versions being consecutive from 1.
        """
        upper = 1
        while self._version_file(upper).exists():
            upper *= 2
        candidates = range(upper // 2 + 1, upper)
        return upper // 2 + bisect_left(
            candidates,
            True,
            key=lambda version: not self._version_file(version).exists(),
        )

    def _plain_tables(self) -> dict[str, StoredTable]:
        entries = set(self.root.names())
        return {
            table.name: StoredTable(table.types, [f"{self.root}/{table.name}.parquet"])
            for table in ALL_TABLES
            if f"{table.name}.parquet" in entries
        }


def _apply_updates(
    base_df: DataFrame, updates: Sequence[DataFrame], key: list[str]
) -> DataFrame:
    """Upsert ``updates`` into ``base_df``. The small updates are merged first, so the base needs only one anti join."""
    latest_df = updates[0]
    if len(updates) > 1:
        all_df = union_all(
            update.withColumn("_age", lit(age))
            for age, update in enumerate(reversed(updates))
        )
        latest_df = (
            all_df.groupBy(*key)
            .agg(min_by(struct(*base_df.columns), "_age").alias("_row"))
            .select("_row.*")
        )
    return latest_df.unionByName(base_df.join(latest_df.select(*key), key, "left_anti"))
