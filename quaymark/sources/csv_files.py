"""Read and write tables as UTF-8 CSV with a header. Quotes are escaped by doubling, and empty fields are null."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, expr, struct, to_csv, when

from quaymark.functions.conditions import sql_in
from quaymark.model.tables import Table, to_ddl_schema
from quaymark.operators.frames import (
    create_literal_df,
    alias_columns,
    create_empty_df,
    summarise,
    union_all,
)
from quaymark.sources.files import Location, read_first_lines
from quaymark.sources.spelling import spelling

# Corrupt record column: holds the raw text of records that don't match the schema, and is null for valid records.
RAW_RECORD = "raw_record"

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": RAW_RECORD,
}

# monotonically_increasing_id() stores the row number within a partition in its lower 33 bits.
_IS_FIRST_IN_PARTITION = f"monotonically_increasing_id() & {(1 << 33) - 1} = 0"


class HeaderError(ValueError):
    """Raised when a file's header is missing or contains duplicate or unknown columns."""


def format_csv_record(table: Table, *, whole_seconds: bool = True) -> Column:
    """Format a row as a CSV record without a line terminator. Strings are quoted only when necessary."""
    fields = []
    for column, data_type in table.types.items():
        field_sql = f"string({column})"
        if data_type == "string":
            field_sql = f"""if({column} RLIKE r'[,"\\r\\n]', concat('"', replace({column}, '"', '""'), '"'), {column})"""
        elif data_type == "timestamp_ntz" and whole_seconds:
            field_sql = f"substring_index({field_sql}, '.', 1)"
        fields.append(f"coalesce({field_sql}, '')")
    return expr(f"concat_ws(',', {', '.join(fields)})")


def write_csv(
    df: DataFrame, table: Table, folder: str, *, whole_seconds: bool = True
) -> None:
    """Write ``df`` to the new folder ``<folder>/<table>``, as one file per task, each with a header.

    Each row is written exactly as ``format_csv_record`` formats it, so an export can be verified record by record.
    """
    header = ",".join(table.columns)
    if df.isEmpty():
        text_df = create_literal_df(df.sparkSession, ["text"], [[header]])
    else:
        header_prefix = expr(f"if({_IS_FIRST_IN_PARTITION}, '{header}\\n', '')")
        text_df = df.select(
            concat(header_prefix, format_csv_record(table, whole_seconds=whole_seconds))
        )
    text_df.write.option("maxRecordsPerFile", 0).text(f"{folder}/{table.name}")


def read_csv(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<table>.csv`` or the files in ``<table>`` as typed rows with a ``RAW_RECORD`` column.

    Columns are mapped by each file's header, ignoring order, case and surrounding whitespace. Measures missing from
    the header default to 0, and other missing columns to null. Values must match their type's ``spelling`` pattern and
    be castable to the column type. Returns an empty DataFrame if there are no files.
    """
    dfs = [create_empty_df(spark, {**table.types, RAW_RECORD: "string"})]
    for path in (f"{folder}/{table.name}.csv", f"{folder}/{table.name}"):
        if not Location(spark, path).exists():
            continue
        files_by_header = defaultdict(list)
        for file, header in _read_file_headers(spark, path).items():
            files_by_header[header].append(file)
        for header, files in files_by_header.items():
            columns = [
                name.strip().strip('"').lower() for name in (header or "").split(",")
            ]
            if len(table.types.keys() & columns) < len(columns):
                raise HeaderError(
                    f"{min(files)} doesn't start with a header of distinct {table.name} columns"
                )
            raw_df = _read_fields(spark, path, table, columns)
            if len(files_by_header) > 1:
                raw_df = raw_df.filter(sql_in("_metadata.file_path", files))
            dfs.append(_cast_fields(raw_df, table, columns))
    return union_all(dfs)


def _read_file_headers(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Return each file's header: the first line without digits, since every data record has a numeric key.

    Falls back to a full scan only if a file doesn't start with such a line.
    """
    first_lines = read_first_lines(spark, path)
    if all(
        line is not None and not re.search("[0-9]", line)
        for line in first_lines.values()
    ):
        return first_lines
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file",
        "if(_metadata.file_block_start > 0 OR value RLIKE '[0-9]', NULL, value) AS line",
        "if(line IS NULL, NULL, monotonically_increasing_id()) AS place",
    )
    return dict(
        summarise(lines_df.distinct(), ["file"], header="min_by(line, place)").collect()
    )


def _read_fields(
    spark: SparkSession, path: str, table: Table, columns: list[str]
) -> DataFrame:
    """Read all fields as strings. Only tables with text columns need ``multiLine``, so other files stay splittable."""
    string_schema = to_ddl_schema(dict.fromkeys([*columns, RAW_RECORD], "string"))
    return (
        spark.read.schema(string_schema)
        .options(multiLine=bool(table.text_columns), **_READ_OPTIONS)
        .csv(path)
    )


def _cast_fields(raw_df: DataFrame, table: Table, columns: list[str]) -> DataFrame:
    non_text = [name for name in columns if name not in table.text_columns]
    pattern = "".join(
        f"(?:{spelling(table.types[name], whole_seconds=False)})?," for name in non_text
    )
    concatenated = concat(*(expr(f"coalesce({name}, '') || ','") for name in non_text))
    exprs = {**dict.fromkeys(table.measures, "0"), **{name: name for name in columns}}
    casts = (
        f"try_cast({exprs.get(name, 'NULL')} AS {dtype}) AS typed_{name}"
        for name, dtype in table.types.items()
    )
    castable = expr(
        " AND ".join(
            [
                "true",
                *(f"({name} IS NULL OR typed_{name} IS NOT NULL)" for name in non_text),
            ]
        )
    )
    is_valid = concatenated.rlike(rf"\A{pattern}\z") & castable
    raw_record = coalesce(
        RAW_RECORD, when(~is_valid, to_csv(struct(*columns), {"escape": '"'}))
    )
    output_columns = alias_columns(
        {**{name: f"typed_{name}" for name in table.columns}, RAW_RECORD: raw_record}
    )
    return raw_df.selectExpr("*", *casts).select(output_columns)
