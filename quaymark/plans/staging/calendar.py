"""The date dimension, built from the period and the holiday rules in the lookup table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quaymark.functions.dates import month_name, season_name
from quaymark.model.holidays import LAST, NATIONAL_HOLIDAYS
from quaymark.model.period import Period
from quaymark.model.tables import LOOKUP, LOOKUP_ATTRIBUTES
from quaymark.operators.frames import (
    create_literal_df,
    alias_columns,
    summarise,
    union_all,
)
from quaymark.sources.warehouse import Warehouse

FISCAL_YEAR_START_MONTH = 10


def date_dimension(warehouse: Warehouse) -> DataFrame:
    """Build one row per day of the period, with calendar and fiscal periods, season and holidays.

    Holidays on the same date are deduplicated by name and listed in key order.
    """
    period = warehouse.period
    day_offsets_df = warehouse.spark.range(
        (period.last_day - period.first_day).days + 1, numPartitions=1
    )
    dates_df = day_offsets_df.selectExpr(
        f"date_add(DATE '{period.first_day}', int(id)) AS full_date"
    )
    holidays_df = expand_holiday_rules(warehouse.members("holiday"), period)
    calendar_df = summarise(
        union_all(
            [
                dates_df,
                holidays_df.selectExpr(
                    "full_date", "struct(holiday_key, holiday_name) AS holiday"
                ),
            ]
        ),
        ["full_date"],
        holidays="array_distinct(sort_array(collect_list(holiday)).holiday_name)",
    )
    column_exprs = {
        "date_key": "year(full_date) * 10000 + month(full_date) * 100 + day(full_date)",
        "full_date": "full_date",
        "year": "year(full_date)",
        "quarter": "quarter(full_date)",
        "month": "month(full_date)",
        "month_name": month_name("month(full_date)"),
        "week_of_year": "weekofyear(full_date)",
        "day_of_month": "day(full_date)",
        "day_of_week": "weekday(full_date) + 1",
        "day_name": "date_format(full_date, 'EEEE')",
        "is_weekend": "int(weekday(full_date) >= 5)",
        "fiscal_year": f"year(full_date) + int(month(full_date) >= {FISCAL_YEAR_START_MONTH})",
        "fiscal_quarter": "quarter(full_date)",
        "is_public_holiday": "int(size(holidays) > 0)",
        "holiday_name": "array_join(holidays, ' | ')",
        "season_name": season_name("month(full_date)"),
    }
    return calendar_df.select(alias_columns(column_exprs))


def expand_holiday_rules(rules_df: DataFrame, period: Period) -> DataFrame:
    """Resolve each holiday rule to a date in each year, skipping incomplete rules and nonexistent dates."""
    matches_rule = f"""CASE
        WHEN holiday_day IS NOT NULL THEN day(full_date) = holiday_day
        WHEN weekday(full_date) + 1 = holiday_weekday THEN
            if(holiday_nth = {LAST}, full_date + 7 > last_day(full_date), (day(full_date) + 6) div 7 = holiday_nth)
    END"""
    return (
        expand_by_year(rules_df, period)
        .selectExpr(
            "*",
            "make_date(year, if(holiday_month BETWEEN 1 AND 12, holiday_month, NULL), 1) AS month_start",
        )
        .selectExpr(
            "*", "explode(sequence(month_start, last_day(month_start))) AS full_date"
        )
        .filter(matches_rule)
        .select("holiday_key", "holiday_name", "full_date")
    )


def build_national_holiday_members(
    spark: SparkSession, countries: Sequence[str], first_key: int = 1
) -> DataFrame:
    """Build lookup table rows for the predefined holidays of ``countries``, assigning keys in the order given."""
    rules = [
        (f"{country}-{number:02d}", *holiday)
        for country in countries
        for number, holiday in enumerate(NATIONAL_HOLIDAYS[country], start=1)
    ]
    columns = [
        "dimension",
        "member_key",
        "member_code",
        "member_name",
        *LOOKUP_ATTRIBUTES["holiday"],
    ]
    members_df = create_literal_df(
        spark,
        columns,
        [("holiday", key, *rule) for key, rule in enumerate(rules, first_key)],
    )
    return members_df.selectExpr(
        *(f"cast({name} AS {LOOKUP.types[name]}) AS {name}" for name in columns)
    )


def expand_by_year(df: DataFrame, period: Period) -> DataFrame:
    """Repeat each row for every ``year`` of the period."""
    return df.selectExpr(
        "*", f"explode(sequence({period.first_year}, {period.last_year})) AS year"
    )


def expand_by_month(df: DataFrame, period: Period) -> DataFrame:
    """Repeat each row for every ``year`` and ``month`` of the period, so reports include months with no activity."""
    return expand_by_year(df, period).selectExpr(
        "*", "explode(sequence(1, 12)) AS month"
    )
