"""Input contract and column passthrough helpers shared by all corpus operators.

A document is a row with an integer ``doc_id`` and a ``text``. Both may be null or duplicated: null text is treated as
empty, and null ids sort last. Other columns pass through unchanged unless an output column has the same name.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    split,
    transform,
    xxhash64,
)

from quaymark.operators.frames import alias_columns
from quaymark.session import default_settings, set_defaults
from quaymark.sources.scratch import Scratch

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Key columns for joining results back to their document; see ``build_doc_key``.
DOC_KEY_COLUMNS = ["doc", "variant"]
DOC_KEY_SCHEMA = "doc bigint, variant bigint"

_MAX_ID = 2**63 - 1

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def build_doc_key(*extra_cols: Column) -> dict[str, Column]:
    """Build a composite key that sorts by id and disambiguates duplicate ids by a hash of text and ``extra_cols``."""
    return {
        "doc": coalesce(col("doc_id").cast("bigint"), lit(_MAX_ID)),
        "variant": xxhash64(text_or_empty(), col("doc_id").isNull(), *extra_cols),
    }


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"\s"), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once even if it is referenced repeatedly or in a loop."""
    return transform(array(value), body)[0]


def stored(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Materialize ``rows`` in the shared scratch folder and clean up the shuffle files that are no longer needed."""
    with default_settings(rows.sparkSession, _MATERIALIZE_CONF):
        return scratch.keep(rows)


def limit_arrow_batches(rows: DataFrame) -> None:
    """Cap Arrow batches at 4 MB unless the session sets its own limit, since each batch is copied several times."""
    set_defaults(
        rows.sparkSession, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
    )


class PassthroughColumns:
    """Passes a table's columns through an operator under temporary aliases to avoid name collisions.

    ``rows`` holds the aliased passthrough columns and the operator's named ``inputs``.
    """

    def __init__(self, table: DataFrame, /, **inputs: Column | str) -> None:
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(table.columns)
        }
        self.rows = table.select("*", *alias_columns(inputs)).toDF(
            *self._names, *inputs
        )

    def leave_out(self, column_name: str) -> None:
        aliases = [
            alias for alias, name in self._names.items() if name.lower() == column_name
        ]
        self._names = {
            alias: name for alias, name in self._names.items() if alias not in aliases
        }
        self.rows = self.rows.drop(*aliases)

    def result(self, rows: DataFrame, /, **outputs: Column | str) -> DataFrame:
        """Restore the original columns and append ``outputs``. An output replaces a same-named column in place."""
        output_cols = dict(zip(outputs, alias_columns(outputs), strict=True))
        restored_cols = [
            output_cols.pop(name.lower(), col(alias).alias(name))
            for alias, name in self._names.items()
        ]
        return rows.select(*restored_cols, *output_cols.values())
