"""Generate small random tables full of edge cases: nulls, ties, duplicates, boundary values, hot keys and unusual text.

All data is synthetic, and the invalid values are intentional.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from random import Random

from quaymark.model import tables
from quaymark.model.vocabulary import (
    BLOCK_TYPES,
    CONTAINER_STATUSES,
    ENDPOINTS,
    EVENT_TYPES,
)
from tests import building
from tests.building import yard_timestamp

Choices = Mapping[str, Sequence]

EDGE_CASE_NAMES = [
    *("Tern", "tern", " Tern ", "Tern, ex Gull", 'The "Tern"'),
    *("Two\nlines", "Two\r\nlines", "#1", "夜鷺😀", "back\\", ""),
]

_CONTAINER_NUMBERS = [
    *(f"TESU{serial:07d}" for serial in range(90)),
    "ÉÉSU0000001",
    "SHORT1",
]
_BLOCK_CODES = ["A1", "A1", "A1", "A2", "A3", "a1", "A1 "]
_POSITIONS = ["A1:1:1:1", "A1:1:1:1", "A1:2:1:1", "A2:1:2:1", "a1:1:1:1", None]
_EDGE_CASE_POSITIONS = [
    *(
        "",
        ":",
        "A1",
        "A1:",
        ":1:1:1",
        "A1:0:1:1",
        "A1:007:1:00001",
        "A1:32767:1:1",
        "A1:32768:1:1",
        "A1:000001:1:1",
    ),
    *(
        "A1:1:1:1\n",
        "A\n:1:1:1",
        "A1:1:1:1:1",
        "A1:١:1:1",
        "A1:-1:1:1",
        "😀" * 10 + ":1:1:1",
        "B" * 11 + ":1:1:1",
    ),
    *("é" * 50, "é" * 51),
]
_EDGE_CASE_OPERATORS = ["", " ", "😀" * 100, "x" * 101]
_EDGE_CASE_DATE_KEYS = [
    0,
    -20230101,
    20211231,
    20230229,
    20240229,
    20230431,
    20231301,
    20230100,
    20230001,
    20250101,
    99991231,
]
_EDGE_CASE_HOURS = [
    None,
    0,
    "-0.01",
    "-3.5",
    6,
    "6.01",
    "23.99",
    24,
    48,
    72,
    "72.01",
    "999999.99",
]
_ARRIVALS = [
    datetime(2021, 12, 31),
    datetime(2022, 3, 13),
    datetime(2023, 3, 31),
    datetime(2024, 2, 29),
]
_MASTER_SNAPSHOT_TIME = datetime(2024, 12, 1, tzinfo=UTC)
_EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30, tzinfo=UTC),
    datetime(2024, 6, 1, tzinfo=UTC),
    datetime(2024, 11, 3, 4, 15, 0, 1, tzinfo=UTC),
    _MASTER_SNAPSHOT_TIME - timedelta(microseconds=1),
    _MASTER_SNAPSHOT_TIME,
    datetime(2099, 12, 31, tzinfo=UTC),
]


def generate_edge_case_tables(seed: int) -> dict[tables.Table, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        **generator.dimensions(),
        tables.CALLS: generator.repeated(
            [generator.call(i, 0.06) for i in range(1, 301)]
        ),
        tables.MOVEMENTS: generator.repeated(
            [generator.movement(i, 0.06) for i in range(1, 601)]
        ),
        tables.DELIVERY_LINES: [
            line for i in range(1, 81) for line in generator.delivery(i)
        ],
        tables.YARD_BLOCKS: [generator.block(i) for i in range(1, 25)],
        tables.CONTAINERS: [
            generator.container(number) for number in _CONTAINER_NUMBERS[10:]
        ],
        tables.EVENTS: generator.repeated([generator.event(i) for i in range(1, 901)]),
        tables.RESERVATIONS: generator.repeated(
            [generator.reservation(i) for i in range(1, 151)]
        ),
        tables.REQUESTS: generator.repeated(
            [generator.request(i) for i in range(1, 701)]
        ),
        tables.CALL_UPDATES: generator.repeated(
            [generator.call_update(i) for i in range(1, 601)]
        ),
        tables.RESERVATION_CHANGES: generator.repeated(
            [generator.reservation_change(i) for i in range(1, 301)]
        ),
    }


class _EdgeCaseGenerator(Random):
    def draw(self, **choices: Sequence) -> dict:
        return {column: self.choice(values) for column, values in choices.items()}

    def spoil(self, row: dict, edge_case_rate: float, edge_cases: Choices) -> dict:
        return {
            **row,
            **{
                name: self.choice(values)
                for name, values in edge_cases.items()
                if self.random() < edge_case_rate
            },
        }

    def hot(self, hot_key: object, other_keys: Sequence) -> object:
        return hot_key if self.random() < 1 / 3 else self.choice(other_keys)

    def repeated(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows

    def dimensions(self) -> dict[tables.Table, list[dict]]:
        text_values = ["One", "One", "one", None]
        attributes = {
            "carrier": {"alliance": text_values, "hq_country": text_values},
            "route": {
                "trade_lane": text_values,
                "origin_region": text_values,
                "avg_transit_days": [None, 0, -2, 3, 7, 32767],
            },
            "cargo_type": {
                "cargo_category": ["Container", "container", "Bulk", "RoRo", None]
            },
            "country": {"region": text_values},
            "incoterm": {"freight_responsibility": ["Buyer", "Seller", None]},
            "ship_size_class": {},
            "direction": {},
            "holiday": {
                "holiday_month": [2, 2, 3, 3, 4, 13, None],
                "holiday_day": [None, None, None, 0, 13, 29, 31],
                "holiday_weekday": [1, 4, 5, 7, 8, None],
                "holiday_nth": [-2, -1, -1, 0, 2, 5, None],
            },
        }
        members = [
            building.make_member(
                dimension,
                key,
                **self.draw(
                    member_name=EDGE_CASE_NAMES, member_code="ABCDEFGH", **choices
                ),
            )
            for dimension, choices in attributes.items()
            for key in range(1, 41 if dimension == "holiday" else 10)
        ]
        port_choices = {
            "port_name": EDGE_CASE_NAMES[:4],
            "port_code": "ABC",
            "annual_capacity_teu": [0, -5, 8, 2_000_000_000],
        }
        terminal_choices = {
            "terminal_name": EDGE_CASE_NAMES,
            "port_key": [1, 2],
            "berths": [0, 1, 3],
            "crane_count": [0, -1, 3, 32767],
        }
        return {
            tables.PORTS: [
                building.make_port(key, **self.draw(**port_choices))
                for key in range(1, 6)
            ],
            tables.TERMINALS: [
                *(
                    building.make_terminal(key, **self.draw(**terminal_choices))
                    for key in range(1, 5)
                ),
                building.make_terminal(5, port_key=99),
            ],
            tables.LOOKUP: members,
            tables.VESSELS: [
                *(
                    building.make_vessel(key, vessel_name=name)
                    for key, name in enumerate(EDGE_CASE_NAMES, start=1)
                ),
                building.make_vessel(
                    12, imo_number=1, vessel_name="x" * 101, ship_size_class_key=99
                ),
            ],
        }

    def call(self, call_id: int, edge_case_rate: float) -> dict:
        arrival_time = self.choice(_ARRIVALS) + timedelta(hours=self.randrange(72))
        waiting_hours = self.randrange(8)
        berth_hours = self.randrange(1, 9)
        berth_time = arrival_time + timedelta(hours=waiting_hours)
        row = building.call(
            call_id,
            date_key=int(f"{arrival_time:%Y%m%d}"),
            **self._shared_keys(),
            arrival_datetime=arrival_time,
            berth_datetime=berth_time,
            departure_datetime=berth_time + timedelta(hours=berth_hours),
            berth_waiting_hours=waiting_hours,
            at_berth_hours=berth_hours,
            turnaround_hours=self.choice(
                [waiting_hours + berth_hours, self.randrange(9000) / 100]
            ),
            **self.draw(crane_moves_total=range(50), is_delayed=[0, 1]),
            year=arrival_time.year,
            month=arrival_time.month,
        )
        timestamps = [
            None,
            arrival_time,
            arrival_time - timedelta(seconds=18),
            berth_time + timedelta(seconds=90),
            datetime(2025, 6, 1),
        ]
        edge_cases = {
            **self._odd_keys(row),
            **dict.fromkeys(("berth_datetime", "departure_datetime"), timestamps),
            **dict.fromkeys(
                (
                    "berth_waiting_hours",
                    "at_berth_hours",
                    "turnaround_hours",
                    "delay_hours",
                ),
                _EDGE_CASE_HOURS,
            ),
            "crane_moves_total": [None, -7, 2_147_483_647],
            "is_delayed": [None, 2, -1],
            "year": [-1, 2021, 2024, 32767],
            "month": [-2, 0, 12, 13],
        }
        return self.spoil(row, edge_case_rate, edge_cases)

    def movement(self, movement_id: int, edge_case_rate: float) -> dict:
        row = building.movement(
            movement_id,
            port_call_id=self.hot(7, range(1, 250)),
            date_key=int(
                f"{self.choice(_ARRIVALS[1:]) + timedelta(days=self.randrange(3)):%Y%m%d}"
            ),
            **self._shared_keys(),
            **self.draw(cargo_type_key=range(1, 10), direction_key=range(1, 5)),
            **self.draw(country_key=[1, 2], incoterm_key=[1, 2, 3]),
            **self.draw(
                teu_count=[0, 1, 8, 200],
                unit_count=[0, 8],
                weight_tonnes=["7.99", "63.96", "200.04", "1599"],
            ),
            **self.draw(
                cargo_value_usd=["0.5", "99999.99", 100000, 1000000, 10000000],
                is_hazardous=[0, 1],
            ),
        )
        edge_cases = {
            **self._odd_keys(row),
            "port_call_id": [-1, 9999],
            "teu_count": [None, -300, 2_000_000],
            "weight_tonnes": [None, "-0.04", "9999999.99"],
            "unit_count": [None, -1],
            "cargo_value_usd": [None, "-10.50", "9999999999999.99"],
            "is_hazardous": [None, 2],
        }
        return self.spoil(row, edge_case_rate, edge_cases)

    def delivery(self, delivery_id: int) -> list[dict]:
        row_count = 40 if delivery_id == 1 else self.randrange(1, 3)
        row_ids = [
            (
                self.choice([1, 1000])
                if self.random() < 0.04
                else delivery_id * 1000 + offset
            )
            for offset in range(row_count)
        ]
        calls = [self.call(row_id, 0.004) for row_id in row_ids]
        movements = [
            self.spoil(
                self.movement(row_id, 0.004),
                0.5,
                {"port_call_id": [*row_ids * 5, 2000]},
            )
            for row_id in row_ids
        ]
        lines = [
            {
                "delivery_id": delivery_id,
                "file_stem": "notes",
                "line_no": 2,
                "line_text": "not a fact",
            }
        ]
        for table, rows in ((tables.CALLS, calls), (tables.MOVEMENTS, movements)):
            if self.random() < 0.9:
                lines += building.make_delivery_lines(
                    delivery_id,
                    table,
                    self._file(rows),
                    1 if self.random() < 0.97 else 2,
                )
        return lines

    def block(self, block_id: int) -> dict:
        base_values = self.draw(
            terminal_key=[1, 2, 3],
            block_code=_BLOCK_CODES,
            block_type=BLOCK_TYPES,
            tier_count=[1, 2, 3],
        )
        edge_cases = {
            "row_count": [0, -1, 200],
            "bay_count": [0, -1, 200],
            "block_type": ["Import"],
        }
        return self.spoil(
            building.block(block_id, **base_values),
            0.1,
            {**edge_cases, "is_active": [False], "terminal_key": [99]},
        )

    def container(self, container_number: str) -> dict:
        position = (
            (self.choice(_BLOCK_CODES), *self.choices([1, 2], k=3))
            if self.random() < 0.6
            else (None,) * 4
        )
        flag_values = [False, False, False, True]
        statuses = (
            CONTAINER_STATUSES if position[0] else ["on-terminal", "at-quay", "on-hold"]
        )
        base_values = self.draw(
            status=statuses,
            terminal_key=[1, 1, 2, 3],
            port_key=[1, 2],
            is_reefer=flag_values,
            is_hazardous=flag_values,
        )
        edge_cases = {
            **dict.fromkeys(
                ("current_row", "current_bay", "current_tier"), [None, 0, -1, 9]
            ),
            **dict.fromkeys(
                ("port_key", "terminal_key", "vessel_key", "carrier_key"), [99]
            ),
            "current_block": ["", "ELEVENCHARS"],
            "status": ["Lost"],
            "size_feet": [21],
            "cargo_value_usd": [-1],
        }
        return self.spoil(
            building.container(container_number, position, **base_values),
            0.05,
            edge_cases,
        )

    def event(self, event_id: int) -> dict:
        event_time = yard_timestamp(self.randrange(-60, 60))
        row = building.event(
            event_id,
            self.choice([*EVENT_TYPES, "discharge", "load", "shift"]),
            container_number=self.hot(_CONTAINER_NUMBERS[10], _CONTAINER_NUMBERS[:30]),
            **self.draw(
                port_call_id=[None, *range(200, 310)],
                from_position=_POSITIONS,
                to_position=_POSITIONS,
            ),
            event_timestamp=event_time,
            created_at=event_time
            + timedelta(seconds=self.choice([-5, 0, 61.5, 7200, 7200.000001, 900000])),
        )
        edge_cases = {
            **dict.fromkeys(("from_position", "to_position"), _EDGE_CASE_POSITIONS),
            **dict.fromkeys(("event_timestamp", "created_at"), _EDGE_CASE_TIMESTAMPS),
            "event_type": ["Load", "lift", ""],
            "container_number": [_CONTAINER_NUMBERS[10].lower(), ""],
            "operator": _EDGE_CASE_OPERATORS,
        }
        return self.spoil(row, 0.06, edge_cases)

    def reservation(self, reservation_id: int) -> dict:
        start_hour = self.randrange(-60, 60)
        base_values = self.draw(block_code=_BLOCK_CODES, terminal_key=[1, 1, 2])
        row = building.reservation(
            reservation_id,
            start_time=yard_timestamp(start_hour),
            end_time=yard_timestamp(start_hour + self.randrange(5)),
            **base_values,
        )
        edge_cases = {
            **dict.fromkeys(("start_time", "end_time"), [None, *_EDGE_CASE_TIMESTAMPS]),
            "block_code": [None, "", "ELEVENCHARS"],
            "terminal_key": [None, 99],
            "reason": [None, "", " ", "é" * 255, "é" * 256],
            "operator": [None, *_EDGE_CASE_OPERATORS],
            "is_active": [False],
        }
        return self.spoil(row, 0.06, edge_cases)

    def request(self, request_id: int) -> dict:
        convert_case = self.choice([str.upper, str.upper, str.lower])
        row = {
            **building.request(request_id, self.choice(ENDPOINTS)),
            **building.request(
                request_id,
                self.choice(ENDPOINTS),
                container_number=convert_case(
                    self.hot(_CONTAINER_NUMBERS[0], _CONTAINER_NUMBERS)
                ),
            ),
            **self.draw(terminal_key=[1, 2], size_feet=[20, 40]),
            **self.draw(is_reefer=[None, True], cargo_value_usd=[None, "9.99"]),
            **self.draw(
                to_block=_BLOCK_CODES,
                to_row=[1, 2],
                event_type=EVENT_TYPES,
                port_call_id=[None, None, 5],
            ),
        }
        edge_cases = {
            **dict.fromkeys(
                ("port_key", "terminal_key", "carrier_key"), [None, -1, 0, 99]
            ),
            **dict.fromkeys(("to_row", "to_bay", "to_tier"), [None, 0, 32767, 32768]),
            **dict.fromkeys(("from_position", "to_position"), _EDGE_CASE_POSITIONS),
            "endpoint": ["Event", ""],
            "container_number": [None, "", f" {_CONTAINER_NUMBERS[11]}", "SHORT1"],
            "operator": [None, *_EDGE_CASE_OPERATORS],
            "iso_type_code": [None, "22G", "😀😀😀😀"],
            "size_feet": [None, 19, 21, 48, 49],
            "cargo_value_usd": ["-0.01", 0],
            "to_block": [None, "", "A:1", "ELEVENCHARS"],
            "event_type": [None, "lift", " shift"],
            "event_timestamp": [None, *_EDGE_CASE_TIMESTAMPS],
            "port_call_id": [9999],
        }
        return self.spoil(row, 0.03, edge_cases)

    def call_update(self, update_id: int) -> dict:
        timestamps = [
            self.choice(_ARRIVALS) + timedelta(seconds=18 * self.randrange(20_000)),
            datetime(2204, 1, 1),
        ]
        update_choices = {
            **dict.fromkeys(
                ("berth_datetime", "departure_datetime"), [timestamps[0], *timestamps]
            ),
            "crane_moves_total": [-1, 0, 2_147_483_647],
            "is_delayed": [0, 1, 1, 2],
            "delay_hours": _EDGE_CASE_HOURS,
        }
        return self.spoil(
            building.call_update(update_id, port_call_id=self.hot(7, range(-5, 150))),
            0.3,
            update_choices,
        )

    def reservation_change(self, change_id: int) -> dict:
        change_type = self.choice(
            ["extend"] * 12 + ["cancel", "cancel", "Cancel", None]
        )
        received_hour = self.randrange(-60, 300)
        overrides = self.draw(
            new_end_time=[
                None,
                *(yard_timestamp(received_hour + hours) for hours in (-1, 0, 3, 20)),
            ]
        )
        maintenance_id = self.hot(self.choice([3, 4]), range(-5, 150))
        return building.reservation_change(
            change_id,
            change_type,
            maintenance_id=maintenance_id,
            received_at=yard_timestamp(received_hour),
            **overrides,
        )

    def _shared_keys(self) -> dict:
        keys = self.draw(
            port_key=[1, 1, 2, 3, 4],
            terminal_key=[1, 1, 1, 2, 3],
            ship_size_class_key=[1, 2, 3],
        )
        keys["vessel_key"] = self.hot(1, range(1, 13))
        return {**keys, **self.draw(carrier_key=range(1, 10), route_key=range(1, 7))}

    def _odd_keys(self, row: dict) -> Choices:
        nullable_keys = {name: [None, 99] for name in row if name.endswith("_key")}
        return {
            **nullable_keys,
            "port_key": [99],
            "terminal_key": [5, 99],
            "date_key": _EDGE_CASE_DATE_KEYS,
        }

    def _file(self, rows: list[dict]) -> list[str]:
        columns = self.sample(list(rows[0]), k=len(rows[0]) - (self.random() < 0.1))
        edge_case_fields = [
            *(
                '""',
                '"1"',
                '"1',
                '"1,5"',
                " 1",
                "+1",
                "1e0",
                "1.",
                ".5",
                "-0",
                "١",
                "0001",
            ),
            *("1.005", "999999.995", "32768", "9223372036854775808"),
            *(
                "2023-02-29 00:00:00",
                "2023-03-15 24:00:00",
                "2023-03-15T10:00:00",
                "2023-03-15",
            ),
        ]
        edge_case_rate = self.choice([0, 0, 0, 0.04])
        corrupted_rows = [
            self.spoil(
                {name: row[name] for name in columns},
                edge_case_rate,
                dict.fromkeys(columns, edge_case_fields),
            )
            for row in rows
        ]
        header, *lines = building.to_csv_lines(corrupted_rows)
        malformed_headers = [f"{header},", f"{header},Zeta,été", f"{header},year"]
        headers = [
            header,
            header.upper(),
            header.replace(",", " , "),
            *malformed_headers,
        ]
        return [
            *self.choices(headers, weights=[30, 5, 5, 1, 1, 1]),
            *lines,
            *([""] if self.random() < 0.02 else []),
        ]
