"""Read deliveries (folders of incremental fact CSVs) as one row per line, so one job can parse any number of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_csv, when

from quaymark.functions.conditions import literal
from quaymark.model.tables import DELIVERY_LINES, FACTS, Table, to_ddl_schema
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join
from quaymark.operators.ordered import OrderedGroups
from quaymark.sources.scratch import Scratch
from quaymark.sources.spelling import spelling

_HEADER_NAMES = "transform(split(lower(line_text), ','), name -> trim(name))"


def read_delivery_folders(
    spark: SparkSession, root: str, scratch: Scratch
) -> DataFrame:
    """Read the lines of all ``<root>/<delivery id>/<table>.csv`` files, numbered within each file."""
    lines_df = spark.read.text(f"{root}/*/*.csv").selectExpr(
        "bigint(substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)) AS delivery_id",
        "left(_metadata.file_name, length(_metadata.file_name) - length('.csv')) AS file_stem",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    lines_by_file = OrderedGroups.of(
        scratch.keep(lines_df), ["delivery_id", "file_stem"], ["block", "place"]
    )
    numbered_df = lines_by_file.with_sum_before("earlier", "1").rows.selectExpr(
        "*", "earlier + 1 AS line_no"
    )
    return numbered_df.select(*DELIVERY_LINES.columns)


def parse_lines(lines_df: DataFrame, table: Table) -> DataFrame:
    """Parse the data lines of ``table``'s files into typed rows, mapping columns by each file's header.

    A line is ``malformed`` if its file has no valid header, its field count is wrong, or a value is invalid for its
    column. Malformed lines get null values and keep their ``line_text``. Measures missing from the header default
    to 0. Splitting on every comma is safe: fact tables have no text columns, so a quoted comma is invalid anyway.
    """
    table_df = lines_df.filter(f"file_stem = '{table.name}'")
    positions_sql = ", ".join(
        f"tinyint(array_position(names, '{column}'))" for column in table.columns
    )
    headers_df = (
        table_df.filter("line_no = 1")
        .selectExpr("delivery_id", f"{_HEADER_NAMES} AS names")
        .filter(
            f"size(array_intersect(names, {_build_column_names_sql(table)})) = size(names)"
        )
        .selectExpr(
            "delivery_id", "size(names) AS width", f"array({positions_sql}) AS places"
        )
    )
    joined_df = lookup_join(
        table_df.filter("line_no != 1"),
        headers_df,
        "delivery_id",
        "left",
        row_id="line_no",
    )
    ordered_fields = ", ".join(
        f"coalesce(get(fields, places[{index}] - 1), '{'0' if column in table.measures else ''}')"
        for index, column in enumerate(table.columns)
    )
    is_well_formed = expr("size(fields) = width") & col("record").rlike(
        _build_record_pattern(table)
    )
    schema = to_ddl_schema({**table.types, "unreadable": "string"})
    parsed = from_csv(
        when(is_well_formed, col("record")),
        schema,
        {"columnNameOfCorruptRecord": "unreadable"},
    )
    return (
        joined_df.selectExpr(
            "*",
            "split(line_text, ',') AS fields",
            f"concat_ws(',', {ordered_fields}) AS record",
        )
        .withColumn("typed", parsed)
        .selectExpr(
            "delivery_id",
            "line_no",
            "typed IS NULL OR typed.unreadable IS NOT NULL AS malformed",
            *(
                f"if(malformed, NULL, typed.{column}) AS {column}"
                for column in table.columns
            ),
            "if(malformed, line_text, NULL) AS line_text",
        )
    )


def describe_files(lines_df: DataFrame) -> DataFrame:
    """Report file presence, data line counts and missing or unknown header columns per delivery and fact table."""
    file_structs = []
    for table in FACTS:
        file_filter = f"file_stem = '{table.name}'"
        file_structs.append(
            f"""struct('{table.name}' AS file_stem, count_if({file_filter}) > 0 AS is_present,
            count_if({file_filter} AND line_no != 1) AS data_lines,
            max(line_text) FILTER (WHERE {file_filter} AND line_no = 1) AS line_text, {_build_column_names_sql(table)} AS expected)"""
        )
    # Keep the text of header lines only, to reduce the data sorted and shuffled.
    pruned_df = lines_df.selectExpr(
        *DELIVERY_LINES.key, "if(line_no = 1, line_text, NULL) AS line_text"
    )
    return (
        summarise(pruned_df, ["delivery_id"], files=f"array({', '.join(file_structs)})")
        .selectExpr(
            "*",
            "aggregate(files.data_lines, 0L, (a, b) -> a + b) AS delivery_lines",
            "inline(files)",
        )
        .selectExpr("*", f"{_HEADER_NAMES} AS names")
        .selectExpr(
            "delivery_id",
            "file_stem",
            "is_present",
            "data_lines",
            "delivery_lines",
            "array_join(sort_array(array_except(expected, names)), ',') AS missing_columns",
            "array_join(sort_array(array_except(names, array_append(expected, ''))), ',') AS unknown_columns",
        )
    )


def _build_record_pattern(table: Table) -> str:
    """Build a regex matching a full record in the table's column order. Any field may be quoted or empty."""
    field_patterns = (
        f'({pattern}|"({pattern})?")?'
        for pattern in map(spelling, table.types.values())
    )
    return r"\A" + ",".join(field_patterns) + r"\z"


def _build_column_names_sql(table: Table) -> str:
    return f"array({', '.join(map(literal, table.columns))})"
