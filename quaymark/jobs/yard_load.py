"""Load the yard tables and their dimensions with all constraints enforced, in a layout optimised for data skipping."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quaymark.functions.dates import utc_date
from quaymark.jobs.load import rejected_table_name
from quaymark.model.tables import (
    CONTAINERS,
    EVENTS,
    PORTS,
    RESERVATIONS,
    TERMINALS,
    VESSELS,
    YARD_BLOCKS,
    Table,
)
from quaymark.operators.frames import create_empty_df, deduplicate_by_sort, union_all
from quaymark.operators.skew import repartition_by_range, repartition_by_keys
from quaymark.plans.quality.screening import validate_table_records
from quaymark.session import run_in_parallel
from quaymark.sources.files import Location, OwnedFolder, replacing
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import StoredTable
from quaymark.sources.warehouse import Warehouse

# Each stage references only tables from earlier stages, plus the lookup and calls tables.
YARD_STAGES = (
    (PORTS, VESSELS),
    (TERMINALS,),
    (YARD_BLOCKS, CONTAINERS, RESERVATIONS),
    (EVENTS,),
)
YARD_FOLDER = "yard"

# Spark's names for the null ``flaw`` partition directory and for the marker file of a successful write.
_VALID_PARTITION = "flaw=__HIVE_DEFAULT_PARTITION__"
_SUCCESS_MARKER = "_SUCCESS"


def load_yard(source: Warehouse, target: str) -> DataFrame:
    """Validate the seven tables from ``source``, write them to ``<target>/yard``, and return each record's outcome.

    The directory is fully overwritten. It contains ``<table>.parquet`` and ``rejected_<table>.parquet``, readable by
    both yard queries and external tools. Rejections cascade from parent to child records.

    The container master is sorted by container number. The event log is partitioned by ``event_date`` and sorted by
    container number within each partition, so queries for one container or one day skip most of the data.
    """
    spark, snapshot = source.spark, source.snapshot
    with replacing(spark, target) as staging_dir, Scratch(spark) as scratch:
        output_dir = staging_dir / YARD_FOLDER
        temp_dir = OwnedFolder(spark, str(staging_dir), "by-flaw")
        output_dir.make_folder()

        def load_table(table: Table) -> StoredTable:
            warehouse = Warehouse(snapshot)
            partitioned_dir = temp_dir / table.name
            validated = validate_table_records(
                warehouse, table, scratch, few_copies=True
            )
            typed = validated.selectExpr(
                *(f"cast({name} AS {dtype})" for name, dtype in table.types.items()),
                "flaw",
            )
            _write_sorted(
                typed,
                table,
                str(partitioned_dir),
                may_repeat=warehouse.may_repeat(table),
            )
            return _split_valid_and_rejected(spark, table, partitioned_dir, output_dir)

        for stage in YARD_STAGES:
            loaded_tables = run_in_parallel(
                spark, load_table, {table.name: table for table in stage}
            )
            snapshot = replace(snapshot, tables={**snapshot.tables, **loaded_tables})
        temp_dir.remove()

    def read_outcomes(table: Table, name: str) -> DataFrame:
        stored_table = StoredTable(
            {**table.types, "flaw": "string"},
            [f"{target}/{YARD_FOLDER}/{name}.parquet"],
        )
        return stored_table.read(spark).selectExpr(
            f"'{table.name}' AS table_name",
            f"string({table.id_column}) AS record_key",
            "coalesce(substring_index(flaw, ':', 1), 'loaded') AS outcome",
        )

    tables = (table for stage in YARD_STAGES for table in stage)
    return union_all(
        read_outcomes(table, name)
        for table in tables
        for name in (table.name, rejected_table_name(table))
    )


def _write_sorted(df: DataFrame, table: Table, path: str, *, may_repeat: bool) -> None:
    """Write sorted records partitioned by ``flaw``. If ``may_repeat``, the same sort is used to deduplicate them."""
    date_columns = ["event_date"] if table == EVENTS else []
    event_date_expr = f"if(flaw IS NULL, {utc_date('event_timestamp')}, NULL)"
    df = df.selectExpr("*", *(f"{event_date_expr} AS {name}" for name in date_columns))
    sort_columns = ["flaw", *date_columns, *table.file_order]
    if table.file_order:
        df = repartition_by_range(df, sort_columns)
    elif may_repeat:
        df = repartition_by_keys(df, table.columns)
    deduplicated = (
        deduplicate_by_sort(df, [*sort_columns, *table.columns]) if may_repeat else df
    )
    deduplicated.sortWithinPartitions(*sort_columns).write.partitionBy(
        "flaw", *date_columns
    ).parquet(path)


def _split_valid_and_rejected(
    spark: SparkSession, table: Table, partitioned_dir: Location, output_dir: Location
) -> StoredTable:
    """Split records into valid and rejected tables in ``output_dir``. Return the valid one, moved without a rewrite."""
    valid_dir = output_dir / f"{table.name}.parquet"
    if (partitioned_dir / _VALID_PARTITION).exists():
        (partitioned_dir / _VALID_PARTITION).move_to(valid_dir)
        if (partitioned_dir / _SUCCESS_MARKER).exists():
            (partitioned_dir / _SUCCESS_MARKER).move_to(valid_dir / _SUCCESS_MARKER)
    else:
        # An empty partition produces no files, so write an empty table to preserve the schema.
        create_empty_df(spark, table.types).write.parquet(str(valid_dir))
    rejected = StoredTable({**table.types, "flaw": "string"}, [str(partitioned_dir)])
    rejected.read(spark).write.parquet(
        f"{output_dir}/{rejected_table_name(table)}.parquet"
    )
    return StoredTable(table.types, [str(valid_dir)])
