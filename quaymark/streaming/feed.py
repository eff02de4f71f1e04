"""Sources, sinks and exactly-once micro-batch processing for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quaymark.model.tables import Table, to_ddl_schema
from quaymark.operators.frames import widen_smallints
from quaymark.operators.skew import find_hot_keys
from quaymark.session import default_settings, get_single_machine_settings
from quaymark.sources.files import Location
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import TableStore, Transaction
from quaymark.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, Transaction], None]
BatchHandler = Callable[[DataFrame, Transaction, Scratch], None]

# Each batch adds a part to every table it appends to. Parts are compacted once they exceed this limit.
MAX_APPENDED_PARTS = 32

# Column that identifies the input file split a row was read from.
SPLIT = "_split"

_CHECKPOINTS_FOLDER = "_checkpoints"

# Deduplication state never expires, so keep it on disk rather than on the heap and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """A streaming job's file source, ``<source_dir>/<table>.<file_format>``, and its output ``target``.

    Static tables are read from ``tables_dir``, which defaults to ``source_dir``. With a trigger ``interval`` such as
    '1 minute' the job runs until stopped; without one it processes the available files and terminates.
    """

    spark: SparkSession
    source_dir: str
    target: str
    tables_dir: str | None = None
    interval: str | None = None
    files_per_batch: int | None = None
    file_format: Literal["parquet", "json"] = "parquet"

    def __post_init__(self) -> None:
        if str(Location(self.spark, self.target)) == str(
            Location(self.spark, self.tables_dir or self.source_dir)
        ):
            raise ValueError(
                f"a stream needs a target of its own, since the tables in {self.target} must stand still"
            )

    @property
    def store(self) -> TableStore:
        """The table store that overlays the job's output on the static tables."""
        return TableStore(
            self.spark, self.target, origin=self.tables_dir or self.source_dir
        )

    def still_tables(self) -> Warehouse:
        return Warehouse.open(self.spark, self.tables_dir or self.source_dir)

    def read(self, table: Table, *columns: str, where: str = "true") -> DataFrame:
        """Stream the rows matching ``where``, selecting the ID and ``columns`` (all columns by default).

        The result includes the ``SPLIT`` column and may contain duplicates.
        """
        source = self._source(table)
        if not source.exists():
            raise FileNotFoundError(f"there is no {source} to follow")
        # The streaming file source only accepts a single file if its path is a glob pattern.
        path = (
            str(source)
            if source.is_folder()
            else f"{self.source_dir}/{{{table.name}.{self.file_format}}}"
        )
        read_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        stream_df = self.spark.readStream.load(
            path,
            self.file_format,
            to_ddl_schema(table.types),
            mode="FAILFAST",
            **read_options,
        )
        with_split_id = stream_df.selectExpr(
            "*", f"xxhash64(_metadata.file_path, _metadata.file_block_start) AS {SPLIT}"
        )
        return (
            widen_smallints(with_split_id)
            .filter(where)
            .select(table.id_column, *(columns or table.columns[1:]), SPLIT)
        )

    def distinct(self, table: Table, *columns: str, where: str = "true") -> DataFrame:
        """Return the stream from ``read``, deduplicated to the first occurrence of each key."""
        return self.first_arrivals(table, self.read(table, *columns, where=where))

    def first_arrivals(
        self, table: Table, df: DataFrame, *extra_keys: str
    ) -> DataFrame:
        """Deduplicate ``df`` by table key and ``extra_keys``. A watermarked extra key lets Spark evict old state.

        All duplicates of a row are shuffled to one task. If that may cause skew, each split is deduplicated first.
        """
        dedup_keys = [*table.key, *extra_keys]
        pre_deduplicated = (
            df.dropDuplicates([*dedup_keys, SPLIT]) if self._may_flood(table) else df
        )
        return pre_deduplicated.drop(SPLIT).dropDuplicates(dedup_keys)

    def start(self, name: str, df: DataFrame, handler: BatchHandler) -> StreamingQuery:
        """Run ``handler`` on each micro-batch of ``df``, passing a reusable materialised copy and a scratch folder."""

        def materialise_and_handle(batch_df: DataFrame, txn: Transaction) -> None:
            with Scratch(self.spark) as scratch:
                handler(scratch.keep(batch_df), txn, scratch)

        return self._start(
            name,
            df.writeStream.foreachBatch(
                self._exactly_once(name, materialise_and_handle)
            ),
        )

    def start_upserting(
        self, name: str, aggregate_df: DataFrame, key_columns: Sequence[str]
    ) -> StreamingQuery:
        """Keep table ``name`` in sync with the streaming ``aggregate_df`` by upserting each batch's changed rows."""

        def upsert_batch(batch_df: DataFrame, txn: Transaction) -> None:
            txn.upsert(name, txn.write(batch_df), key_columns)

        writer = aggregate_df.writeStream.outputMode("update")
        return self._start(
            name, writer.foreachBatch(self._exactly_once(name, upsert_batch))
        )

    def start_landing(self, name: str, df: DataFrame) -> StreamingQuery:
        """Append ``df`` to ``<target>/<name>`` using Spark's built-in exactly-once file sink."""
        return self._start(
            name,
            df.writeStream.format("parquet").option("path", f"{self.target}/{name}"),
        )

    def landed(self, name: str, column_types: Mapping[str, str]) -> DataFrame:
        """Read the output of ``start_landing`` for ``name``, using ``column_types`` as the schema."""
        return self.spark.read.schema(to_ddl_schema(column_types)).parquet(
            f"{self.target}/{name}"
        )

    def _source(self, table: Table) -> Location:
        return (
            Location(self.spark, self.source_dir) / f"{table.name}.{self.file_format}"
        )

    def _may_flood(self, table: Table) -> bool:
        """Return whether duplicates may cause skew: always for a live feed, otherwise if the files have hot keys.

        The decision is persisted because it must not change across restarts.
        """
        marker_dir = (
            Location(self.spark, self.target)
            / f"{_CHECKPOINTS_FOLDER}/_floods/{table.name}"
        )
        if not marker_dir.names():
            source_df = self.spark.read.load(
                str(self._source(table)), self.file_format, to_ddl_schema(table.types)
            )
            (
                marker_dir
                / (
                    "likely"
                    if self.interval or find_hot_keys(source_df, table.key)
                    else "unlikely"
                )
            ).make_folder()
        return "likely" in marker_dir.names()

    def _exactly_once(
        self, name: str, write_batch: BatchWriter
    ) -> Callable[[DataFrame, int], None]:
        """Make ``write_batch`` idempotent: commit the batch ID with its changes to detect replays after a restart."""
        progress_key = f"last_batch_of_{name}"

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with self.store.transaction() as txn:
                if txn.notes.get(progress_key) == [query_id, batch_id]:
                    # A replayed batch must still be computed for the streaming state to advance.
                    batch_df.write.format("noop").mode("append").save()
                else:
                    write_batch(batch_df, txn)
                    for table in txn.changed_tables:
                        txn.limit_parts(table, MAX_APPENDED_PARTS)
                    txn.notes[progress_key] = [query_id, batch_id]

        return run_batch

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        triggered_writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        with default_settings(
            self.spark, {**_STATE_SETTINGS, **get_single_machine_settings(self.spark)}
        ):
            return triggered_writer.option(
                "checkpointLocation", f"{self.target}/{_CHECKPOINTS_FOLDER}/{name}"
            ).start()
