"""Tests for CSV ingestion, CSV export and the full warehouse load."""

from __future__ import annotations

import csv
import gzip
from codecs import BOM_UTF8
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from quaymark.jobs.export import export_csv
from quaymark.jobs.load import (
    LoadOptions,
    RejectedRowsError,
    extend_warehouse,
    full_refresh,
    rejected_table_name,
)
from quaymark.jobs.scorecard import STAGED_CALLS, STAGED_MOVEMENTS, load_to_scorecard
from quaymark.model.period import Period
from quaymark.model.tables import CALLS, LOOKUP, MOVEMENTS, PORTS, TERMINALS, VESSELS
from quaymark.plans.staging.calendar import date_dimension
from quaymark.session import create_observation_session
from quaymark.sources.csv_files import RAW_RECORD, HeaderError, read_csv
from quaymark.sources.store import TableStore
from quaymark.sources.warehouse import Warehouse
from quaymark.views import register_views
from tests.awkward import EDGE_CASE_NAMES
from tests.building import (
    call,
    quay_local_time,
    to_csv_lines,
    movement,
    make_default_dimensions,
    make_terminal,
    make_vessel,
)
from tests.comparing import assert_same_rows, collect_as_dict, collect_sorted_tuples
from tests.stopping import run_with_shuffle_loss, stopped

# Synthetic test data with intentionally invalid rows.
INVALID_TABLES = {
    TERMINALS: [make_terminal(1), make_terminal(2, port_key=9)],
    CALLS: [
        call(1),
        call(1),
        call(2, is_delayed=1, turnaround_hours="13.01"),
        call(3, carrier_key=None),
        call(4, berth_datetime=quay_local_time(-1)),
        call(5, terminal_key=2),
        call(6, date_key=20230229),
        call(7),
        call(7, crane_moves_total=1),
        call(8, crane_moves_total="many"),
    ],
    MOVEMENTS: [
        movement(1),
        movement(2, cargo_value_usd="0.5"),
        movement(3, port_call_id=3),
        movement(4, teu_count=-1),
    ],
}


def write_csv_tables(csv_dir: Path, rows_by_table: dict) -> str:
    csv_dir.mkdir()
    for table, rows in {**make_default_dimensions(), **rows_by_table}.items():
        if rows:
            (csv_dir / f"{table.name}.csv").write_text(
                "\n".join(to_csv_lines(rows)) + "\n"
            )
    return str(csv_dir)


def test_export_round_trips(spark_at_scale, awkward_dir, tmp_path):
    tables = (VESSELS, CALLS, MOVEMENTS)
    export_csv(Warehouse.open(spark_at_scale, awkward_dir), str(tmp_path), tables)
    for table in tables:
        reloaded_df = read_csv(spark_at_scale, str(tmp_path), table).drop(RAW_RECORD)
        assert_same_rows(
            reloaded_df.fillna(""),
            TableStore(spark_at_scale, awkward_dir).read(table.name).distinct(),
        )


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, folder_of, tmp_path
):
    export_csv(Warehouse.open(spark, folder_of({})), str(tmp_path), [VESSELS, PORTS])
    vessels = [
        make_vessel(key, vessel_name=name) for key, name in enumerate(EDGE_CASE_NAMES)
    ]
    export_csv(
        Warehouse.open(spark, folder_of({VESSELS: vessels})),
        str(tmp_path),
        [VESSELS, CALLS],
    )
    assert {path.name for path in tmp_path.glob("[!_]*")} == {VESSELS.name, CALLS.name}
    (part_file,) = (tmp_path / VESSELS.name).glob("part-*")
    with part_file.open(newline="", encoding="utf-8") as csv_file:
        assert [
            row["vessel_name"] for row in csv.DictReader(csv_file)
        ] == EDGE_CASE_NAMES
    (header_only_file,) = (tmp_path / CALLS.name).glob("part-*")
    assert header_only_file.read_text() == ",".join(CALLS.columns) + "\n"


def test_read_csv_maps_columns_by_header_per_file(spark, tmp_path):
    table_dir = tmp_path / CALLS.name
    table_dir.mkdir()
    (table_dir / "a.csv").write_text("port_call_id,port_key,delay_hours\n1,10,0.5\n")
    (table_dir / "b.csv").write_text(" PORT_KEY , port_call_id\r\n20,2\r\n")
    actual = collect_sorted_tuples(
        read_csv(spark, str(tmp_path), CALLS),
        "port_call_id",
        "port_key",
        "delay_hours",
        "route_key",
    )
    assert actual == [(1, 10, Decimal("0.5"), None), (2, 20, 0, None)]


@pytest.mark.parametrize(
    "other_header", ["port_call_id,port_key", "port_key,port_call_id"]
)
def test_read_csv_scans_each_file_once(spark, tmp_path, other_header):
    table_dir = tmp_path / CALLS.name
    records = "".join(f"{i},{i}\n" for i in range(100_000))
    table_dir.mkdir()
    (table_dir / "a.csv").write_text(f"port_call_id,port_key\n{records}")
    (table_dir / "b.csv").write_text(f"{other_header}\n{records}")

    def get_bytes_read() -> int:
        return sum(
            stats.getBytesRead()
            for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        )

    bytes_before = get_bytes_read()
    assert read_csv(spark, str(tmp_path), CALLS).toArrow().num_rows == 200_000
    assert get_bytes_read() - bytes_before == pytest.approx(2 * len(records), rel=0.1)


# Synthetic edge-case files: file name -> (content, expected calls).
EDGE_CASE_FILES = {
    "empty.csv": (b"", []),
    "empty.csv.gz": (b"", []),
    "only_mark.csv": (BOM_UTF8, []),
    "only_header.csv": (b"port_key,port_call_id", []),
    "marked.csv": (BOM_UTF8 + b"port_key,port_call_id\n20,2\n", [(2, 20)]),
    "returns.csv": (b"port_key,port_call_id\r20,2\r", [(2, 20)]),
    "packed.csv.gz": (gzip.compress(b"port_key,port_call_id\n20,2\n"), [(2, 20)]),
    "it's 100%25 [new]+{a,b}#?.csv": (b"port_key,port_call_id\n20,2\n", [(2, 20)]),
    "padded.csv": (b"port_key" + b" " * 5000 + b",port_call_id\n20,2\n", [(2, 20)]),
    "titled.csv": (
        b"Calls of 2023\nport_key,port_call_id\n20,2\n",
        [(2, 20), (None, None)],
    ),
    "gaps.csv": (
        b"port_key,port_call_id\n20,2\n\n20,2\n30,\n",
        [(2, 20), (2, 20), (None, 30)],
    ),
}


@pytest.mark.parametrize("name", EDGE_CASE_FILES)
def test_read_csv_maps_columns_by_header_in_edge_case_files(spark, tmp_path, name):
    table_dir, (content, expected_calls) = tmp_path / CALLS.name, EDGE_CASE_FILES[name]
    table_dir.mkdir()
    (table_dir / "plain.csv").write_text("port_call_id,port_key\n1,10\n")
    (table_dir / name).write_bytes(content)
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path), CALLS), "port_call_id", "port_key"
    ) == [(1, 10), *expected_calls]


@pytest.mark.parametrize(
    "text",
    [
        "port_key,colour\n1,red\n",
        "port_key,port_key\n1,1\n",
        "1,P1\n",
        "\nport_key\n1\n",
    ],
)
def test_read_csv_raises_on_invalid_header(spark, tmp_path, text):
    (tmp_path / f"{PORTS.name}.csv").write_text(text)
    with pytest.raises(HeaderError, match=f"{PORTS.name}.csv"):
        read_csv(spark, str(tmp_path), PORTS)


def test_read_csv_enforces_value_format_and_type_range(spark, tmp_path):
    weights = ['"12,5"', " 12", "1e2", "+1", "99999999999", "12.5", '"12.505"']
    rows_by_table = {
        CALLS: [call(1)],
        MOVEMENTS: [
            movement(i, weight_tonnes=weight) for i, weight in enumerate(weights)
        ],
    }
    csv_dir = write_csv_tables(tmp_path / "csv", rows_by_table)
    movements_df = read_csv(spark, csv_dir, MOVEMENTS)
    assert collect_sorted_tuples(
        movements_df.filter(f"{RAW_RECORD} IS NULL"), "weight_tonnes"
    ) == [(Decimal("12.5"),), (Decimal("12.51"),)]
    assert '"12,5"' in collect_as_dict(movements_df, "cargo_movement_id", RAW_RECORD)[0]
    with pytest.raises(RejectedRowsError, match="malformed"):
        full_refresh(
            spark, csv_dir, str(tmp_path / "warehouse"), LoadOptions(strict=True)
        )


def test_thorough_load_validates_string_lengths_and_unique_codes(spark, tmp_path):
    vessels = [
        make_vessel(1, vessel_name="x" * 101),
        make_vessel(2, imo_number=1),
        make_vessel(3, imo_number=1),
    ]
    target_dir = str(tmp_path / "warehouse")
    options = LoadOptions(thorough=True)
    full_refresh(
        spark,
        write_csv_tables(tmp_path / "csv", {VESSELS: vessels}),
        target_dir,
        options,
    )
    rejected_df = TableStore(spark, target_dir).read(rejected_table_name(VESSELS))
    assert collect_as_dict(rejected_df, "vessel_key", "reason") == {
        1: "too_long:vessel_name",
        3: "duplicate_code:imo_number",
    }


def test_invalid_rows_are_quarantined_with_rejection_reason(spark_at_scale, tmp_path):
    target_dir = str(tmp_path / "warehouse")
    counts_df = full_refresh(
        spark_at_scale, write_csv_tables(tmp_path / "csv", INVALID_TABLES), target_dir
    )
    assert collect_sorted_tuples(counts_df) == [
        (LOOKUP.name, 7, 0, 0, 7),
        (PORTS.name, 1, 0, 0, 1),
        (TERMINALS.name, 2, 0, 1, 1),
        (VESSELS.name, 1, 0, 0, 1),
        (MOVEMENTS.name, 4, 0, 2, 2),
        (CALLS.name, 10, 1, 7, 2),
    ]
    store = TableStore(spark_at_scale, target_dir)
    assert collect_sorted_tuples(
        store.read(rejected_table_name(CALLS)), "port_call_id", "reason"
    ) == [
        (3, "null_value:carrier_key"),
        (4, "failed_check:berth_datetime"),
        (5, "missing_parent:terminal_key"),
        (6, "missing_parent:date_key"),
        (7, "duplicate_key"),
        (7, "duplicate_key"),
        (8, "malformed"),
    ]
    assert collect_as_dict(
        store.read(rejected_table_name(MOVEMENTS)), "cargo_movement_id", "reason"
    ) == {
        3: "missing_parent:port_call_id",
        4: "failed_check:teu_count",
    }
    assert store.read(CALLS.name).columns == CALLS.columns


@pytest.mark.parametrize("load", [full_refresh, extend_warehouse])
def test_load_counts_do_not_rescan_tables(spark, tmp_path, load):
    counts_df = load(
        spark,
        write_csv_tables(tmp_path / "csv", INVALID_TABLES),
        str(tmp_path / "warehouse"),
    )
    assert (CALLS.name, 10, 1, 7, 2) in collect_sorted_tuples(counts_df)
    assert [dtype for _, dtype in counts_df.dtypes] == ["string", *["bigint"] * 4]
    assert counts_df.inputFiles() == []


def test_load_counts_include_null_ids_duplicates_and_empty_tables(spark, tmp_path):
    calls = [
        call(None),
        call(None),
        call(None, port_key=None),
        *[call(1)] * 3,
        call(2),
        *[call(2, month=4)] * 2,
    ]
    csv_dir = write_csv_tables(tmp_path / "csv", {CALLS: calls})
    Path(csv_dir, f"{MOVEMENTS.name}.csv").write_text("cargo_movement_id\n")
    counts = collect_sorted_tuples(
        full_refresh(spark, csv_dir, str(tmp_path / "warehouse"))
    )
    assert {(CALLS.name, 9, 4, 4, 1), (MOVEMENTS.name, 0, 0, 0, 0)} <= set(counts)


def test_task_retries_do_not_change_load_counts(spark_at_scale, tmp_path):
    jobs = {
        "load": lambda session, csv_dir: full_refresh(
            session, csv_dir, str(tmp_path / "warehouse")
        )
    }
    counts = run_with_shuffle_loss(
        spark_at_scale, jobs, write_csv_tables(tmp_path / "csv", INVALID_TABLES)
    )["load"].result()
    actual = {tuple(row.values()) for row in counts.to_pylist()}
    assert {
        (CALLS.name, 10, 1, 7, 2),
        (MOVEMENTS.name, 4, 0, 2, 2),
        (TERMINALS.name, 2, 0, 1, 1),
    } <= actual


def test_ml_model_predicts_in_same_session_after_load(spark, tmp_path):
    session = spark.newSession()
    full_refresh(
        session,
        write_csv_tables(tmp_path / "csv", {}),
        str(tmp_path / "warehouse"),
        LoadOptions(thorough=True),
    )
    labeled_df = session.range(4).selectExpr("id", "double(id > 1) AS label")
    train_df = VectorAssembler(inputCols=["id"], outputCol="features").transform(
        labeled_df
    )
    assert (
        len(
            collect_sorted_tuples(
                LogisticRegression(maxIter=1).fit(train_df).transform(train_df),
                "prediction",
            )
        )
        == 4
    )


def test_observation_session_inherits_parent_config(spark_at_scale):
    assert (
        create_observation_session(spark_at_scale).conf.getAll
        == spark_at_scale.conf.getAll
    )


def test_failed_or_interrupted_load_leaves_warehouse_unchanged(spark, tmp_path):
    target_dir = str(tmp_path / "warehouse")
    invalid_dir = write_csv_tables(tmp_path / "flawed", INVALID_TABLES)
    counts_df = full_refresh(
        spark,
        write_csv_tables(tmp_path / "sound", {CALLS: [call(9)]}),
        target_dir,
        LoadOptions(strict=True),
    )
    assert collect_as_dict(counts_df, "table_name", "rows_read")[MOVEMENTS.name] == 0
    store = TableStore(spark, target_dir)
    with pytest.raises(RejectedRowsError, match=TERMINALS.name):
        full_refresh(spark, invalid_dir, target_dir, LoadOptions(strict=True))
    with pytest.raises(FileNotFoundError):
        full_refresh(spark, str(tmp_path / "misspelt"), target_dir)
    with stopped():
        load_to_scorecard(spark, invalid_dir, target_dir)
    assert collect_sorted_tuples(store.read(CALLS.name), "port_call_id") == [(9,)]

    assert collect_sorted_tuples(load_to_scorecard(spark, invalid_dir, target_dir)) == [
        (1, "Port 1", 2023, 2, 50.0, 12.51, 2, 20, 5001, 2.0)
    ]
    assert [
        store.read(name).count()
        for name in (CALLS.name, STAGED_CALLS, STAGED_MOVEMENTS)
    ] == [2, 2, 2]


def test_lookup_dimensions_load_from_separate_files(spark, tmp_path):
    csv_dir = write_csv_tables(tmp_path / "csv", {LOOKUP: []})
    target_dir = str(tmp_path / "warehouse")
    Path(csv_dir, "dim_carrier.csv").write_text(
        'carrier_key,carrier_code,carrier_name,alliance\n4,TL,"Tern, Ltd",North\n'
    )
    Path(csv_dir, "dim_ship_size_class.csv").write_text(
        "ship_size_class_key,class_name,min_teu\n1,Small,0\n"
    )
    full_refresh(
        spark,
        csv_dir,
        target_dir,
        LoadOptions(
            strict=True, period=Period(2024, 2025), holidays=["US", "ES", "IT"]
        ),
    )
    warehouse = Warehouse.open(spark, target_dir)
    assert collect_sorted_tuples(warehouse.members("carrier")) == [
        (4, "TL", "Tern, Ltd", "North", None)
    ]
    assert collect_sorted_tuples(warehouse.members("ship_size_class")) == [
        (1, "Small", "Small")
    ]
    register_views(warehouse)
    assert collect_sorted_tuples(
        spark.table("dim_ship_size_class"), "class_name", "min_teu", "max_teu"
    ) == [("Small", 0, None)]
    holidays = collect_as_dict(date_dimension(warehouse), "date_key", "holiday_name")
    assert len(holidays) == 731
    assert [
        holidays[date_key]
        for date_key in (20240101, 20240115, 20240527, 20241128, 20241129)
    ] == [
        "New Year's Day | Año Nuevo | Capodanno",
        "Martin Luther King Jr. Day",
        "Memorial Day",
        "Thanksgiving Day",
        "",
    ]


def test_facts_load_in_date_order_and_incremental_load_appends(spark, tmp_path):
    date_keys = [20230301 + i * 11 % 28 for i in range(28)]
    csv_dir = write_csv_tables(
        tmp_path / "csv",
        {CALLS: [call(i, date_key=date_key) for i, date_key in enumerate(date_keys)]},
    )
    target_dir = str(tmp_path / "warehouse")
    full_refresh(spark, csv_dir, target_dir, LoadOptions(period=Period(2023, 2025)))
    assert [
        row.date_key for row in TableStore(spark, target_dir).read(CALLS.name).collect()
    ] == sorted(date_keys)

    next_batch = {
        VESSELS: [make_vessel(1), make_vessel(2)],
        CALLS: [call(0), call(99, vessel_key=2, date_key=20250101)],
    }
    counts = collect_sorted_tuples(
        extend_warehouse(
            spark, write_csv_tables(tmp_path / "further", next_batch), target_dir
        )
    )
    assert {
        (LOOKUP.name, 7, 0, 7, 0),
        (VESSELS.name, 2, 0, 1, 1),
        (CALLS.name, 2, 0, 1, 1),
    } <= set(counts)
    calls = collect_as_dict(
        TableStore(spark, target_dir).read(CALLS.name), "port_call_id", "date_key"
    )
    assert calls == {**dict(enumerate(date_keys)), 99: 20250101}
