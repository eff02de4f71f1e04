"""Tests that the table comparison used by the parity tests detects data and schema mismatches."""

from __future__ import annotations

import pyarrow as pa
import pytest

from tests.comparing import assert_same_table

EXPECTED = pa.table({"id": [1, 2], "rate": [0.1, None]})


def test_ignores_row_order():
    assert_same_table(EXPECTED.take([1, 0]), EXPECTED)


@pytest.mark.parametrize(
    "columns",
    [
        {"id": [1, 2], "rate": [0.1000001, None]},
        {"id": [1, 2], "rate": [0.1, 0.0]},
        {"id": [1, 2], "rate": [None, 0.1]},
        {"id": [1, 2, 2], "rate": [0.1, None, None]},
        {"id": pa.array([1, 2], pa.int32()), "rate": [0.1, None]},
        {"key": [1, 2], "rate": [0.1, None]},
    ],
)
def test_fails_on_data_or_schema_mismatch(columns):
    with pytest.raises((AssertionError, pytest.fail.Exception)):
        assert_same_table(pa.table(columns), EXPECTED)
