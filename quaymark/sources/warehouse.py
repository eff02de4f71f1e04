"""Read access to the tables of a warehouse snapshot, used by the query plans."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from copy import copy
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from quaymark.functions.conditions import sql_in
from quaymark.functions.dates import date_key_periods, is_calendar_day, quarter_of
from quaymark.model.period import DEFAULT_PERIOD, Period
from quaymark.model.tables import (
    CALLS,
    DIMENSIONS,
    FACTS,
    LOOKUP,
    LOOKUP_ATTRIBUTES,
    MOVEMENTS,
    PORTS,
    TABLES_WITH_DUPLICATES,
    TERMINALS,
    Table,
)
from quaymark.operators.frames import (
    deduplicate_by_sort,
    union_all,
    widen_smallints,
    without_copies,
)
from quaymark.operators.joins import lookup_join, lookup_join_with_dedup
from quaymark.operators.skew import (
    HotKeys,
    find_hot_keys,
    repartition_by_keys,
    needs_more_tasks,
)
from quaymark.sources.files import fingerprint_files
from quaymark.sources.store import Snapshot, TableStore

# Snapshot metadata keys written by the loader: the calendar's year range, and the tables known to be deduplicated.
PERIOD_NOTE = "period"
UNIQUE_TABLES_NOTE = "unique_tables"

# Spark config key that overrides the calendar's year range, e.g. 2022-2026.
YEARS_SETTING = "spark.quaymark.years"

_MAX_COLLECTED_KEYS = 1000


class Warehouse:
    """A snapshot of the dimension, fact and yard tables.

    Raw tables may contain duplicate rows, and deduplicating them requires a shuffle. Tables committed by the loader
    are already deduplicated, so the same plans run on them without that shuffle.
    """

    def __init__(self, snapshot: Snapshot, period: Period | None = None) -> None:
        self.snapshot = snapshot
        self.spark = snapshot.spark
        configured_years = self.spark.conf.get(YEARS_SETTING, None)
        years = (
            configured_years.split("-")
            if configured_years
            else snapshot.notes.get(PERIOD_NOTE)
        )
        self.period = period or (
            Period(int(years[0]), int(years[-1])) if years else DEFAULT_PERIOD
        )
        self.chosen_years: Collection[int] | None = None
        self.cargo_totals: Mapping[tuple[str, ...], DataFrame] = {}
        self._unique = set(snapshot.notes.get(UNIQUE_TABLES_NOTE, ()))
        self._opened: dict[Table, DataFrame] = {}
        self._floods: dict[Table, HotKeys | None] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, period: Period | None = None
    ) -> Warehouse:
        """Open the warehouse in ``folder``, which contains either ``<table>.parquet`` files or a job's output."""
        return cls(TableStore(spark, folder).snapshot(), period)

    def during(self, years: Collection[int] | None) -> Warehouse:
        """Return a view for plans that only report on ``years``, so that they skip facts from other years."""
        if not years:
            return self
        filtered = copy(self)
        years_in_period = [year for year in years if year in self.period.years]
        filtered.chosen_years = years
        filtered.period = (
            Period(min(years_in_period), max(years_in_period))
            if years_in_period
            else self.period
        )
        return filtered

    @cached_property
    def state(self) -> str:
        """A fingerprint of the inputs: the dimension and fact files, and the calendar's year range."""
        stored = self.snapshot.tables
        paths = [
            path
            for table in (*DIMENSIONS, *FACTS)
            if table.name in stored
            for path in stored[table.name].paths
        ]
        return f"files {fingerprint_files(self.spark, paths)}, {self.period.first_year} to {self.period.last_year}"

    def table(self, table: Table) -> DataFrame:
        """Return all stored rows, including duplicates. Smallints are widened to ints to avoid arithmetic overflow."""
        if table not in self._opened:
            self._opened[table] = widen_smallints(self.snapshot.read(table.name))
        return self._opened[table]

    def may_repeat(self, table: Table) -> bool:
        return table in TABLES_WITH_DUPLICATES and table.name not in self._unique

    def with_few_copies(self, table: Table) -> DataFrame:
        """Return the input for a plan that deduplicates as part of a shuffle it already needs.

        Rows are returned as stored, unless a hot key would skew that shuffle, in which case they are deduplicated.
        """
        return self.distinct(table) if self._flooding_ids(table) else self.table(table)

    def distinct(self, table: Table, *columns: str, where: str = "true") -> DataFrame:
        """Return deduplicated rows matching ``where``, with the id and ``columns``, or all columns if none are given.

        Hash aggregation holds all of a task's rows in a hash table, both before and after the shuffle, so it is only
        used for small tables. Large tables use sort-based deduplication on partitions of bounded size.
        """
        df = self._chosen(table, columns, where)
        if not self.may_repeat(table):
            return df
        if not needs_more_tasks(self.table(table)):
            return without_copies(df, table.key)
        return deduplicate_by_sort(
            repartition_by_keys(self._without_floods(table, df), table.key), table.key
        )

    def distinct_joined(
        self,
        table: Table,
        *columns: str,
        to: DataFrame,
        how: str = "inner",
        where: str = "true",
    ) -> DataFrame:
        """Join the ``distinct`` rows to the parent table ``to`` on its first column, in one shuffle if possible."""
        join_key, row_id = to.columns[0], table.id_column
        df = self._chosen(table, columns, where)
        if self.may_repeat(table):
            return lookup_join_with_dedup(
                self._without_floods(table, df), to, join_key, how, row_id=row_id
            )
        return lookup_join(df, to, join_key, how, row_id=row_id)

    def calls(self, where: str = "true") -> DataFrame:
        """Return deduplicated port calls with the ``quarter`` of their booking month."""
        year_filter = sql_in("year", self.chosen_years) if self.chosen_years else "true"
        return self.distinct(CALLS, where=f"{year_filter} AND ({where})").withColumn(
            "quarter", quarter_of("month")
        )

    def dated_calls(self, where: str = "true") -> DataFrame:
        """Return deduplicated port calls dated within the calendar.

        Year, quarter and month are derived from the date key instead of the booking period.
        """
        return self._dated(CALLS, where)

    def dated_movements(self, where: str = "true") -> DataFrame:
        """Return deduplicated cargo movements dated within the calendar, with the date's year, quarter and month."""
        return self._dated(MOVEMENTS, where)

    def members(self, dimension: str) -> DataFrame:
        """Extract a dimension from the lookup table: ``<dimension>_key``, ``_code``, ``_name`` and its attributes."""
        aliases = (
            f"member_{suffix} AS {dimension}_{suffix}"
            for suffix in ("key", "code", "name")
        )
        members_df = self.table(LOOKUP).filter(f"dimension = '{dimension}'")
        return members_df.selectExpr(*aliases, *LOOKUP_ATTRIBUTES[dimension])

    @cached_property
    def few_keys(self) -> dict[str, list[int]]:
        """The stored lookup, port and terminal keys by column name. Empty if there are too many to collect."""
        members_df = self.table(LOOKUP).filter(sql_in("dimension", LOOKUP_ATTRIBUTES))
        dfs = [
            members_df.selectExpr(
                "concat(dimension, '_key') AS name", "member_key AS key"
            )
        ]
        for table in (PORTS, TERMINALS):
            if table.name in self.snapshot:
                dfs.append(
                    self.table(table).selectExpr(
                        f"'{table.id_column}' AS name", f"{table.id_column} AS key"
                    )
                )
        key_rows = sorted(union_all(dfs).take(_MAX_COLLECTED_KEYS + 1))
        if len(key_rows) > _MAX_COLLECTED_KEYS:
            return {}
        return {
            name: [row.key for row in rows]
            for name, rows in groupby(key_rows, key=lambda row: row.name)
        }

    def with_prepared(
        self,
        unique: Mapping[Table, DataFrame],
        cargo_totals: Mapping[tuple[str, ...], DataFrame],
    ) -> Warehouse:
        """Return a copy with precomputed inputs shared across plans: deduplicated tables and cargo totals by grain."""
        prepared = copy(self)
        prepared.cargo_totals = cargo_totals
        prepared._opened = {**self._opened, **unique}
        prepared._unique = self._unique | {table.name for table in unique}
        prepared._floods = {}
        return prepared

    def _chosen(self, table: Table, columns: Sequence[str], where: str) -> DataFrame:
        df = self.table(table).filter(where)
        return df.selectExpr(table.id_column, *columns) if columns else df

    def _flooding_ids(self, table: Table) -> HotKeys | None:
        if table not in self._floods:
            self._floods[table] = (
                find_hot_keys(self.table(table), table.key)
                if self.may_repeat(table)
                else None
            )
        return self._floods[table]

    def _without_floods(self, table: Table, df: DataFrame) -> DataFrame:
        """Deduplicate only the rows with one of ``table``'s hot keys, to avoid skew. Other duplicates are kept."""
        hot_ids = self._flooding_ids(table)
        if hot_ids is None:
            return df
        return df.filter(f"NOT ({hot_ids.condition})").unionByName(
            without_copies(df.filter(hot_ids.condition), table.key)
        )

    def _dated(self, table: Table, where: str) -> DataFrame:
        df = self.distinct(table, where=f"{is_calendar_day(self.period)} AND ({where})")
        return df.withColumns(date_key_periods())
