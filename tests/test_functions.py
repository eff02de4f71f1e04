"""Tests that compare column expressions with plain Python reference results."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from random import Random

import pytest

from quaymark.functions.containers import encode_position, parse_position
from quaymark.functions.dates import (
    timestamp_literal,
    is_calendar_day,
    utc_date,
    utc_hour,
    wall_clock_micros,
)
from quaymark.functions.exact import mean, percent, ratio, row_ratio
from quaymark.model.period import Period
from quaymark.operators.frames import create_literal_df
from tests.comparing import collect_as_dict, collect_sorted_tuples


def divide_half_up(numerator: str, denominator: str, places: int) -> float | None:
    if Decimal(denominator) == 0:
        return None
    with localcontext(prec=80):
        return float(
            (Decimal(numerator) / Decimal(denominator)).quantize(
                Decimal(10) ** -places, ROUND_HALF_UP
            )
        )


@pytest.mark.parametrize("quotient", [ratio, row_ratio])
@pytest.mark.parametrize("places", [0, 1, 2])
def test_ratios_round_half_away_from_zero(spark, quotient, places):
    rng = Random(places)
    pairs = [
        (
            f"{rng.randrange(-5000, 5000) / 100:.2f}",
            rng.choice(["0", "2", "-8", "0.4", "3", "200", "-0.07"]),
        )
        for _ in range(300)
    ]
    df = create_literal_df(
        spark, ["id", "a", "b"], [(i, *pair) for i, pair in enumerate(pairs)]
    )
    decimal_df = df.selectExpr(
        "id", "cast(a AS decimal(12,2)) AS a", "cast(b AS decimal(8,2)) AS b"
    )
    actual = collect_as_dict(
        decimal_df.withColumn("quotient", quotient("a", "b", places)), "id", "quotient"
    )
    assert actual == {i: divide_half_up(*pair, places) for i, pair in enumerate(pairs)}


def test_ratio_just_below_half_rounds_down_for_large_totals(spark):
    just_below_half = ratio("1004999999999999999999.99", "1000000000000000000000", 2)
    assert collect_sorted_tuples(
        spark.range(1).select(just_below_half, percent("1", "16", 1))
    ) == [(1.0, 6.3)]


def test_mean_skips_nulls_and_is_null_without_values(spark):
    df = create_literal_df(
        spark, ["key", "value"], [(1, 1), (1, 2), (1, None), (2, None)]
    )
    assert collect_sorted_tuples(df.groupBy("key").agg(mean("value", 0))) == [
        (1, 2),
        (2, None),
    ]


def test_is_calendar_day_matches_exactly_the_valid_dates_in_period(spark):
    period = Period(2099, 2104)
    date_keys_df = (
        spark.range(20980000, 21060000)
        .selectExpr("int(id) AS date_key")
        .filter(is_calendar_day(period))
    )
    days = (
        period.first_day + timedelta(offset)
        for offset in range((period.last_day - period.first_day).days + 1)
    )
    assert collect_sorted_tuples(date_keys_df) == [
        (int(f"{day:%Y%m%d}"),) for day in days
    ]


def test_time_arithmetic_ignores_session_time_zone(spark_at_scale):
    before_epoch = timestamp_literal(datetime(1969, 12, 31, 23, 30))
    dst_gap_micros = wall_clock_micros("TIMESTAMP_NTZ '2022-03-13 02:30:00.000001'")
    assert collect_sorted_tuples(
        spark_at_scale.range(1),
        utc_date(before_epoch),
        utc_hour(before_epoch),
        dst_gap_micros,
    ) == [
        (
            date(1969, 12, 31),
            datetime(1969, 12, 31, 23, tzinfo=UTC),
            1_647_138_600_000_001,
        )
    ]


def test_positions_round_trip_to_canonical_form(spark):
    canonical = {"A01:3:12:2": "A01:3:12:2", "a :007:1:32767": "a :7:1:32767"}
    malformed = dict.fromkeys(
        [
            "",
            ":1:1:1",
            "A:1:1",
            "A:1:1:1:1",
            "A:0:1:1",
            "A:32768:1:1",
            "A:1:1:1\n",
            "A:1:x:1",
        ]
    )
    input_df = create_literal_df(
        spark, ["text"], [[text] for text in {**canonical, **malformed}]
    )
    parsed_df = input_df.select("text", parse_position("text").alias("parts")).select(
        "text", "parts.*"
    )
    encoded_df = parsed_df.withColumn("spelt", encode_position(*parsed_df.columns[1:]))
    assert collect_as_dict(encoded_df, "text", "spelt") == {**canonical, **malformed}


def test_period_cannot_end_before_it_starts():
    with pytest.raises(ValueError, match="before it starts"):
        Period(2024, 2023)
