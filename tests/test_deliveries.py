"""Tests for parsing, appending and merging deliveries. The malformed lines are synthetic test data."""

from __future__ import annotations

from decimal import Decimal

from quaymark.jobs.append import ROLLED_BACK_LINES
from quaymark.jobs.monthly_totals import MONTHLY_TOTALS, refresh_monthly_totals
from quaymark.jobs.queries import (
    csv_load_report,
    mart_refresh_after_append,
    warehouse_append_deliveries,
)
from quaymark.model.tables import CALLS, DELIVERY_LINES, MOVEMENTS
from quaymark.sources.deliveries import parse_lines, read_delivery_folders
from quaymark.sources.scratch import Scratch
from quaymark.sources.store import TableStore
from quaymark.sources.warehouse import Warehouse
from tests.building import call, to_csv_lines, make_delivery_lines, movement
from tests.comparing import collect_as_dict, collect_sorted_tuples
from tests.stopping import stopped


def delivery(delivery_id: int, calls: list[dict], movements: list[dict]) -> list[dict]:
    files = ((CALLS, calls), (MOVEMENTS, movements))
    return [
        line
        for table, rows in files
        if rows
        for line in make_delivery_lines(delivery_id, table, to_csv_lines(rows))
    ]


def test_parse_lines_enforces_value_format_and_type_range(spark, folder_of):
    valid_lines = ['"007",1.005,2024-02-29 23:59:59', '-32768,-1.005,""', ",,"]
    malformed_lines = [
        " 1,1,",
        "32768,1,",
        "1,999999.995,",
        "1,1e2,",
        '1,"1,5",',
        "1,1,2023-02-29 00:00:00",
        "1,1",
        "",
    ]
    lines = make_delivery_lines(
        1, CALLS, [" Year,delay_hours ,BERTH_DATETIME", *valid_lines, *malformed_lines]
    )
    parsed_df = parse_lines(
        Warehouse.open(spark, folder_of({DELIVERY_LINES: lines})).table(DELIVERY_LINES),
        CALLS,
    )
    assert collect_sorted_tuples(
        parsed_df.filter("NOT malformed"),
        "line_no",
        "year",
        "delay_hours",
        "is_delayed",
        "port_key",
    ) == [
        (2, 7, Decimal("1.01"), 0, None),
        (3, -32768, Decimal("-1.01"), 0, None),
        (4, None, None, 0, None),
    ]
    assert (
        list(
            collect_as_dict(
                parsed_df.filter("malformed AND year IS NULL"), "line_no", "line_text"
            ).values()
        )
        == malformed_lines
    )


def test_load_report_shows_missing_files_and_header_errors(spark, folder_of):
    header = ",".join([*CALLS.columns[:-2], "Zeta", "", "alpha"])
    report_df = csv_load_report(
        spark,
        folder_of({DELIVERY_LINES: make_delivery_lines(1, CALLS, [header, "", ""])}),
    )
    assert collect_sorted_tuples(report_df) == [
        (1, MOVEMENTS.name, False, 0, 2, None, None),
        (1, CALLS.name, True, 2, 2, "month,year", "alpha,zeta"),
    ]


def test_delivery_append_is_atomic_and_idempotent(spark, folder_of, tmp_path):
    lines = [
        *delivery(1, [call(10)], [movement(10, port_call_id=10), movement(11)]),
        *delivery(
            2, [call(20)], [movement(20, teu_count="n/a"), movement(21, teu_count=-1)]
        ),
        *delivery(3, [call(30, route_key=None)], []),
        *delivery(4, [call(40, is_delayed=2)], []),
        *delivery(5, [call(1)], []),
        *delivery(6, [], [movement(60, port_call_id=10)]),
    ]
    source_dir = folder_of({CALLS: [call(1)], DELIVERY_LINES: lines})
    store = TableStore(spark, str(tmp_path))
    with stopped():
        warehouse_append_deliveries(spark, source_dir, str(tmp_path))
    for _ in range(2):
        assert collect_sorted_tuples(
            warehouse_append_deliveries(spark, source_dir, str(tmp_path))
        ) == [
            (1, "committed", 1, 2),
            (2, "malformed", 0, 0),
            (3, "null_value", 0, 0),
            (4, "failed_check", 0, 0),
            (5, "duplicate_key", 0, 0),
            (6, "missing_parent", 0, 0),
        ]
    assert store.snapshot().version == 1
    assert collect_sorted_tuples(store.read(CALLS.name), "port_call_id") == [
        (1,),
        (10,),
    ]
    assert collect_sorted_tuples(store.read(MOVEMENTS.name), "cargo_movement_id") == [
        (10,),
        (11,),
    ]
    assert store.read(ROLLED_BACK_LINES).count() == sum(
        line["delivery_id"] > 1 for line in lines
    )


def test_monthly_totals_change_only_where_facts_were_added(spark, folder_of, tmp_path):
    existing_tables = {
        CALLS: [call(1), call(1), call(2, month=4)],
        MOVEMENTS: [movement(1)],
    }
    lines = delivery(1, [call(10)], [movement(10, date_key=20220105, teu_count=7)])
    source_dir = folder_of({**existing_tables, DELIVERY_LINES: lines})
    store = TableStore(spark, str(tmp_path))
    changed_df = mart_refresh_after_append(spark, source_dir, str(tmp_path))
    assert collect_sorted_tuples(changed_df) == [
        (1, 2022, 1, 0, 7, 0, 7),
        (1, 2023, 3, 1, 0, 2, 10),
    ]
    version = store.snapshot().version
    mart_refresh_after_append(spark, source_dir, str(tmp_path))
    assert store.snapshot().version == version
    expected = [(1, 2022, 1, 0, 7), (1, 2023, 3, 2, 10), (1, 2023, 4, 1, 0)]
    assert collect_sorted_tuples(store.read(MONTHLY_TOTALS)) == expected

    with store.transaction() as txn:
        txn.compact(CALLS.name)
    refresh_monthly_totals(store)
    assert collect_sorted_tuples(store.read(MONTHLY_TOTALS)) == expected


def test_line_numbers_are_preserved_across_file_splits(spark_at_scale, tmp_path):
    session = spark_at_scale.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    files = {7: [f"line {i}" for i in range(200)], 8: ["header", "", "last"]}
    for delivery_id, lines in files.items():
        (tmp_path / str(delivery_id)).mkdir()
        (tmp_path / str(delivery_id) / f"{CALLS.name}.csv").write_text(
            "\r\n".join(lines)
        )
    with Scratch(session) as scratch:
        actual = collect_sorted_tuples(
            read_delivery_folders(session, str(tmp_path), scratch)
        )
    assert actual == [
        tuple(line.values())
        for delivery_id, lines in files.items()
        for line in make_delivery_lines(delivery_id, CALLS, lines)
    ]
