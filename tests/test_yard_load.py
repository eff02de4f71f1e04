"""Tests for the output files and query plans of the validated yard load."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from quaymark.jobs.load import rejected_table_name
from quaymark.jobs.queries import yard_tables_load
from quaymark.jobs.yard_load import YARD_FOLDER, YARD_STAGES
from quaymark.model.tables import CONTAINERS, EVENTS, RESERVATIONS
from quaymark.operators.skew import HOT_KEY_ROWS, TASK_BYTES
from quaymark.plans.quality.screening import validate_table_records
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse
from tests.building import BOX, OTHER_BOX, yard_timestamp, container, event, reservation
from tests.comparing import collect_sorted_tuples
from tests.test_plans import get_query_plan

# Synthetic rows with deliberate data quality issues.
EDGE_CASE_EVENTS = [
    event(1, "shift"),
    event(1, "shift", operator="another"),
    event(1, "no such type"),
    {**event(2, "shift"), "event_id": None},
    event(3, "shift", container_number=None),
    event(4, "shift", event_timestamp=None),
    event(5, "shift", container_number=OTHER_BOX),
]
EDGE_CASE_YARD_TABLES = {
    CONTAINERS: [container(BOX), container(BOX), container(OTHER_BOX, size_feet=7)],
    EVENTS: EDGE_CASE_EVENTS * 30,
    RESERVATIONS: [
        reservation(1),
        reservation(1, reason=""),
        reservation(2, reason=None),
    ]
    * 2,
}


def table_path(output_dir: Path, table_name: str) -> Path:
    return output_dir / YARD_FOLDER / f"{table_name}.parquet"


def list_part_files(directory: str | Path) -> list[Path]:
    return list(Path(str(directory).removeprefix("file:")).rglob("part-*"))


def test_event_log_is_shuffled_sorted_and_written_once(
    spark, folder_of, tmp_path, monkeypatch
):
    writes = []

    def spy_parquet_write(
        writer: DataFrameWriter, path: str, original_write=DataFrameWriter.parquet
    ) -> None:
        original_write(writer, path)
        if "event_id" in writer._df.columns:
            writes.append(
                (
                    sum(
                        pq.read_metadata(file).num_rows
                        for file in list_part_files(path)
                    ),
                    get_query_plan(writer._df),
                )
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet_write)
    events = [
        event(event_id, "shift" if event_id else "no such type")
        for event_id in range(50)
    ]
    yard_tables_load(
        spark,
        folder_of({CONTAINERS: [container(BOX)], EVENTS: events * 2}),
        str(tmp_path),
    )
    assert [row_count for row_count, _ in writes] == [50, 1]
    plan_operators = [
        re.findall(r"\) (Exchange|Sort|\w+Aggregate)\nInput.*event_id", plan)
        for _, plan in writes
    ]
    assert plan_operators == [["Exchange", "Sort"], []]


def test_heavily_duplicated_source_is_not_rescanned_after_deduplication(
    spark_at_scale, folder_of
):
    warehouse = Warehouse.open(
        spark_at_scale,
        folder_of({EVENTS: [event(1, "shift")] * 500 + [event(2, "shift")]}),
    )
    with Scratch(spark_at_scale) as scratch:
        validated_df = validate_table_records(warehouse, EVENTS, scratch)
        assert collect_sorted_tuples(validated_df, "event_id") == [(1,), (2,)]
        assert not any(EVENTS.name in file for file in validated_df.inputFiles())


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_drops_only_exact_duplicate_events_and_reservations(
    request, session, folder_of, tmp_path
):
    spark = request.getfixturevalue(session)
    outcomes = collect_sorted_tuples(
        yard_tables_load(spark, folder_of(EDGE_CASE_YARD_TABLES), str(tmp_path))
    )
    outcomes_by_table = {
        table: [row[1:] for row in outcomes if row[0] == table.name]
        for table in EDGE_CASE_YARD_TABLES
    }
    assert outcomes_by_table[CONTAINERS] == [
        (BOX, "loaded"),
        (BOX, "loaded"),
        (OTHER_BOX, "failed_check"),
    ]
    assert outcomes_by_table[RESERVATIONS] == [
        ("1", "loaded"),
        ("1", "loaded"),
        ("2", "null_value"),
    ]
    assert outcomes_by_table[EVENTS] == [
        *[("1", "failed_check"), ("1", "loaded"), ("1", "loaded")],
        *[("3", "loaded"), ("4", "loaded"), ("5", "missing_parent"), (None, "loaded")],
    ]
    rejected_df = spark.read.parquet(
        str(table_path(tmp_path, rejected_table_name(EVENTS)))
    )
    assert collect_sorted_tuples(rejected_df, "flaw") == [
        ("failed_check:event_type",),
        ("missing_parent:container_number",),
    ]


@pytest.mark.parametrize(
    "yard",
    [EDGE_CASE_YARD_TABLES, {EVENTS: [event(1, "shift")]}, {}],
    ids=["mixed", "rejected", "empty"],
)
def test_every_table_has_part_files_with_expected_columns(
    spark, folder_of, tmp_path, yard
):
    yard_tables_load(spark, folder_of(yard), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == [YARD_FOLDER]
    for table in (table for stage in YARD_STAGES for table in stage):
        for name, columns in (
            (table.name, table.columns),
            (rejected_table_name(table), [*table.columns, "flaw"]),
        ):
            path = table_path(tmp_path, name)
            assert {
                tuple(pq.read_schema(file).names) for file in list_part_files(path)
            } == {tuple(columns)}
            assert (path / "_SUCCESS").exists()


def test_events_skewed_on_container_and_day_are_split_across_sorted_files(
    spark, folder_of, tmp_path
):
    session = spark.newSession()
    for key, value in {
        "spark.sql.shuffle.partitions": "2",
        TASK_BYTES: "5000",
        HOT_KEY_ROWS: "50",
    }.items():
        session.conf.set(key, value)
    events = [
        event(
            event_id,
            "shift",
            container_number=BOX if event_id % 10 else OTHER_BOX,
            event_timestamp=yard_timestamp(0),
        )
        for event_id in reversed(range(2000))
    ]
    tables = {
        CONTAINERS: [container(OTHER_BOX), container(BOX)],
        EVENTS: events + events[:1] * 500,
    }
    yard_tables_load(session, folder_of(tables), str(tmp_path))
    rows_per_file = [
        pq.read_table(file).to_pylist()
        for file in list_part_files(table_path(tmp_path, EVENTS.name))
    ]
    keys_per_file = sorted(
        [(row["container_number"], row["event_id"]) for row in rows]
        for rows in rows_per_file
    )
    assert sum(keys_per_file, []) == sorted(
        (row["container_number"], row["event_id"]) for row in events
    )
    assert max(map(len, keys_per_file)) < 500
