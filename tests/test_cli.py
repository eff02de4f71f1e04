"""End-to-end CLI tests, from CSV ingestion to query results."""

from __future__ import annotations

import json

import pytest

from quaymark.cli import main
from quaymark.jobs.yard_service import CHECKED_MOVES
from quaymark.model.tables import (
    CALL_UPDATES,
    CALLS,
    CONTAINERS,
    MOVEMENTS,
    REQUESTS,
    RESERVATION_CHANGES,
    RESERVATIONS,
    YARD_BLOCKS,
)
from quaymark.queries import QUERIES
from quaymark.sources.store import TableStore
from tests.building import (
    BOX,
    yard_timestamp,
    block,
    call,
    call_update,
    container,
    to_csv_lines,
    movement,
    request,
    reservation,
    reservation_change,
    write_parquet,
)
from tests.comparing import collect_sorted_tuples


def test_lists_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


def test_export_load_append_and_query(spark, folder_of, tmp_path):
    export_dir, warehouse_dir, output_dir = (
        str(tmp_path / name) for name in ("files", "warehouse", "answer")
    )
    batch_dir = tmp_path / "inbox" / "1"
    batch_dir.mkdir(parents=True)
    (batch_dir / f"{CALLS.name}.csv").write_text("\n".join(to_csv_lines([call(2)])))
    main(
        [
            "export",
            export_dir,
            "--data",
            folder_of({CALLS: [call(1)], MOVEMENTS: [movement(1)]}),
        ]
    )
    main(["load", export_dir, "--data", warehouse_dir, "--strict"])
    main(["append", str(batch_dir.parent), "--data", warehouse_dir])
    statement = "SELECT total_calls, total_teu FROM mart_port_comparison_annual"
    main(
        [
            "sql",
            statement,
            "--data",
            warehouse_dir,
            "--output",
            output_dir,
            "--format",
            "csv",
        ]
    )
    assert collect_sorted_tuples(spark.read.text(output_dir)) == [
        ("2,10",),
        ("total_calls,total_teu",),
    ]


def test_populates_yard_in_new_warehouse_from_blocks_requests_and_reservations(
    spark, folder_of, tmp_path
):
    export_dir, warehouse_dir, blocks_path, requests_path, reservations_path = (
        tmp_path / name for name in "abcde"
    )
    main(["export", str(export_dir), "--data", folder_of({})])
    main(["load", str(export_dir), "--data", str(warehouse_dir)])
    write_parquet(blocks_path, YARD_BLOCKS, [block(1), block(2)])
    write_parquet(
        requests_path,
        REQUESTS,
        [request(1, "container"), request(2, "position", to_block="A2")] * 2,
    )
    reservations_path.write_text(
        "\n".join(
            json.dumps(reservation(n, reason="x" * n), default=str) for n in range(2)
        )
    )
    main(["import", YARD_BLOCKS.name, str(blocks_path), "--data", str(warehouse_dir)])
    main(["serve", str(requests_path), "--data", str(warehouse_dir)])
    for _ in range(2):
        main(
            [
                "reserve",
                str(reservations_path),
                "--feed-format",
                "json",
                "--data",
                str(warehouse_dir),
            ]
        )
    capacity_df = QUERIES["yard_usable_capacity"](
        spark, str(warehouse_dir), moment=yard_timestamp(5)
    )
    assert collect_sorted_tuples(
        capacity_df, "occupied", "closed_slots", "free_slots"
    ) == [(1, 8, 7)]
    main(
        ["audit", "--data", str(warehouse_dir), "--output", str(tmp_path / "findings")]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "findings")), "sum(finding_count)"
    ) == [(0,)]


def test_applies_corrections_and_cancellations_from_files(
    spark, folder_of, tmp_path, capsys
):
    warehouse_dir = folder_of(
        {CALLS: [call(1)], CONTAINERS: [container(BOX)], RESERVATIONS: [reservation(1)]}
    )
    steps = [
        ("correct", CALL_UPDATES, call_update(1, crane_moves_total=7)),
        ("serve --guard-blocks", REQUESTS, request(1, "position")),
        ("reschedule", RESERVATION_CHANGES, reservation_change(2, "cancel")),
        ("serve --guard-blocks", REQUESTS, request(3, "position")),
    ]
    for i, (command, table, row) in enumerate(steps):
        write_parquet(tmp_path / str(i), table, [row])
        main([*command.split(), str(tmp_path / str(i)), "--data", warehouse_dir])
    store = TableStore(spark, warehouse_dir)
    assert collect_sorted_tuples(store.read(CALLS.name), "crane_moves_total") == [(7,)]
    assert collect_sorted_tuples(
        store.read(CHECKED_MOVES), "request_id", "outcome"
    ) == [(1, "under_maintenance"), (3, "applied")]
    capsys.readouterr()
    main(["unused", "--data", warehouse_dir])
    assert capsys.readouterr().out.split() == store.unused_folders()


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["sql", "SELECT nope FROM dim_port"], "`nope` cannot be resolved"),
        (
            ["run", "delay_alerts", "--set", "threshold_hours=many"],
            "threshold_hours can't be 'many'",
        ),
        (["serve", "{}/dim_port.parquet"], "rows without a request_id"),
    ],
)
def test_invalid_input_reports_single_line_error(
    spark, folder_of, capsys, arguments, complaint
):
    data_dir = folder_of({})
    with pytest.raises(SystemExit):
        main(
            [*(argument.format(data_dir) for argument in arguments), "--data", data_dir]
        )
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_passes_options_to_query_and_rejects_unknown_options(
    spark, folder_of, tmp_path, capsys
):
    data_dir = folder_of(
        {
            RESERVATIONS: [
                reservation(1, end_time=yard_timestamp(1_000_000)),
                reservation(2, terminal_key=2),
            ]
        }
    )
    base_args = ["run", "active_maintenance", "--data", data_dir]
    output_dir = str(tmp_path / "output")
    main(
        [
            *base_args,
            "--set",
            "moment=2024-10-01T05:00",
            "--set",
            "terminal_key=2",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_tuples(spark.read.parquet(output_dir), "maintenance_id") == [
        (2,)
    ]
    for name, moment_args in {"now": ["--set", "moment=now"], "default": []}.items():
        main([*base_args, *moment_args, "--output", f"{output_dir}-{name}"])
        assert collect_sorted_tuples(
            spark.read.parquet(f"{output_dir}-{name}"), "maintenance_id"
        ) == [(1,)]
    with pytest.raises(SystemExit):
        main([*base_args, "--set", "colour=red"])
    assert "colour" in capsys.readouterr().err
