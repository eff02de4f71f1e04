"""Filter out input that a job has already processed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaymark.operators.frames import union_all
from quaymark.operators.joins import lookup_join
from quaymark.sources.store import Snapshot


def filter_unprocessed(
    df: DataFrame, id_column: str, snapshot: Snapshot, *ledger_tables: str
) -> DataFrame:
    """Return the rows of ``df`` whose ID does not appear in any of ``ledger_tables``."""
    processed_dfs = [
        snapshot.read(name).select(id_column)
        for name in ledger_tables
        if name in snapshot
    ]
    return (
        lookup_join(df, union_all(processed_dfs).distinct(), id_column, "left_anti")
        if processed_dfs
        else df
    )
