"""Export tables as CSV files that the loader can read back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quaymark.model.tables import DIMENSIONS, FACTS, Table
from quaymark.operators.frames import union_all
from quaymark.session import run_in_parallel
from quaymark.sources.csv_files import format_csv_record, write_csv
from quaymark.sources.files import replacing
from quaymark.sources.warehouse import Warehouse

EXPORTED_TABLES = (*DIMENSIONS, *FACTS)


def export_csv(
    warehouse: Warehouse, output_dir: str, tables: Sequence[Table] = EXPORTED_TABLES
) -> DataFrame:
    """Export the distinct rows of ``tables``, including invalid ones, and return each record with its table and ID.

    Each table is written to ``<output_dir>/<table>``. The previous export is replaced only after this one completes.
    """
    with replacing(
        warehouse.spark, output_dir, retired=[table.name for table in EXPORTED_TABLES]
    ) as staging_dir:

        def export_table(table: Table) -> None:
            write_csv(warehouse.distinct(table), table, str(staging_dir))

        run_in_parallel(
            warehouse.spark, export_table, {table: table for table in tables}
        )
    return union_all(
        _get_exported_records(warehouse, table, output_dir) for table in tables
    )


def _get_exported_records(
    warehouse: Warehouse, table: Table, output_dir: str
) -> DataFrame:
    """Read back the exported records, or rebuild them if the table has text columns, which may contain newlines."""
    if table.text_columns:
        records_df = warehouse.distinct(table).select(
            format_csv_record(table).alias("value")
        )
    else:
        records_df = warehouse.spark.read.text(f"{output_dir}/{table.name}").filter(
            f"value != '{','.join(table.columns)}'"
        )
    id_expr = f"bigint(substring_index(substring_index(value, ',', {table.key_length}), ',', -1))"
    return records_df.selectExpr(
        f"'{table.name}' AS table_name",
        f"{id_expr} AS record_id",
        "value AS csv_record",
    )
