"""Small dimensions that come in a CSV file each, such as ``dim_carrier.csv``, instead of in the lookup table's."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymark.model.tables import LOOKUP, LOOKUP_ATTRIBUTES, LOOKUP_DETAILS, Table
from quaymark.sources.csv_files import RAW_RECORD, read_csv
from quaymark.sources.files import Location


def read_dimension_files(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read each dimension that has a file in ``folder``, keeping the source column names."""
    present = {name.removesuffix(".csv") for name in Location(spark, folder).names()}
    tables = {
        dimension: _build_dimension_table(dimension) for dimension in LOOKUP_ATTRIBUTES
    }
    return {
        dimension: read_csv(spark, folder, table)
        for dimension, table in tables.items()
        if table.name in present
    }


def to_lookup_members(dimension: str, dimension_df: DataFrame) -> DataFrame:
    """Map a dimension's records to the lookup table's columns."""
    aliases = (
        f"{source} AS {target}"
        for target, source in _get_column_mapping(dimension).items()
    )
    return dimension_df.selectExpr(f"'{dimension}' AS dimension", *aliases, RAW_RECORD)


def extract_detail_columns(
    dimension: str, dimension_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Select the columns outside the lookup schema, with one row per key that also exists in ``members_df``."""
    key = f"{dimension}_key"
    keys_df = members_df.filter(f"dimension = '{dimension}'").selectExpr(
        f"member_key AS {key}"
    )
    return (
        dimension_df.select(key, *LOOKUP_DETAILS[dimension])
        .join(keys_df, key, "left_semi")
        .dropDuplicates([key])
    )


def details_table(dimension: str) -> str:
    return f"dim_{dimension}_details"


def _build_dimension_table(dimension: str) -> Table:
    types = {
        source: LOOKUP.types[target]
        for target, source in _get_column_mapping(dimension).items()
    }
    return Table(f"dim_{dimension}", {**types, **LOOKUP_DETAILS.get(dimension, {})})


def _get_column_mapping(dimension: str) -> dict[str, str]:
    """Map lookup table columns to their names in the dimension's file. Size classes have a name but no code."""
    mapping = {
        f"member_{suffix}": f"{dimension}_{suffix}"
        for suffix in ("key", "code", "name")
    }
    if dimension == "ship_size_class":
        mapping.update(member_code="class_name", member_name="class_name")
    return {**mapping, **{name: name for name in LOOKUP_ATTRIBUTES[dimension]}}
