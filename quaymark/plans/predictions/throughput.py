"""Forecast monthly TEU a year ahead from each port's level and seasonality, scaled by growth across all ports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quaymark.model.period import Period
from quaymark.model.tables import PORTS
from quaymark.operators.frames import summarise
from quaymark.plans.marts.cargo import PORT_MONTH, aggregate_by_grain
from quaymark.plans.marts.figures import with_cargo_metrics
from quaymark.plans.staging.calendar import expand_by_month
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

# Annual growth is clamped to these bounds; anything beyond them is treated as a one-off rather than a trend.
_GROWTH_BOUNDS = (0.8, 1.25)

_FOURIER_TERMS = {"cosine": "cos(month * pi() / 6)", "sine": "sin(month * pi() / 6)"}


def forecast_teu(warehouse: Warehouse, year: int) -> DataFrame:
    """Forecast TEU for every port and month of ``year``, alongside actuals for that year and the previous one.

    The model is fitted on the monthly totals of earlier years only. The fact table is read once.
    """
    spine = expand_by_month(
        warehouse.table(PORTS).select("port_key"),
        Period(warehouse.period.first_year, year),
    )
    totals = with_cargo_metrics(
        spine, aggregate_by_grain(warehouse, PORT_MONTH)
    ).select(*PORT_MONTH, "total_teu")
    monthly = Scratch(warehouse.spark).keep(totals)
    actuals = summarise(
        monthly,
        ["port_key", "month"],
        actual_teu=f"sum(if(year = {year}, total_teu, 0))",
        previous_year_teu=f"sum(if(year = {year - 1}, total_teu, 0))",
    )
    seasonality = " + ".join(
        f"{name} * {term}" for name, term in _FOURIER_TERMS.items()
    )
    return actuals.join(
        _fit_port_models(_build_growth_adjusted_history(monthly, year)),
        "port_key",
        "left",
    ).selectExpr(
        *actuals.columns,
        f"greatest(level + trust * ({seasonality}), 0) AS forecast_teu",
    )


def _build_growth_adjusted_history(monthly: DataFrame, year: int) -> DataFrame:
    """Return each port's history before ``year`` from its first active month, with ``teu`` scaled to ``year``."""
    window = "OVER (PARTITION BY port_key ORDER BY year, month)"
    history = (
        monthly.filter(f"year < {year}")
        .selectExpr("*", f"max(total_teu) {window} > 0 AS is_open")
        .filter("is_open")
        .selectExpr("*", f"lag(total_teu, 12) {window} AS year_before")
    )
    min_growth, max_growth = _GROWTH_BOUNDS
    raw_growth = "coalesce(sum(total_teu) / nullif(sum(year_before), 0), 1)"
    growth = history.filter("year_before IS NOT NULL").selectExpr(
        f"least(greatest({raw_growth}, {min_growth}), {max_growth})"
    )
    return history.withColumn(
        "teu", col("total_teu") * F.pow(growth.scalar(), year - col("year"))
    )


def _fit_port_models(history: DataFrame) -> DataFrame:
    """Fit each port's mean level and annual seasonality. ``trust`` shrinks seasonality by the share due to noise."""
    port_stats = summarise(
        history,
        ["port_key"],
        level="avg(teu)",
        variance="var_pop(teu)",
        months="count(*)",
        **{
            name: f"2 * covar_pop(teu, {term})" for name, term in _FOURIER_TERMS.items()
        },
    )
    return port_stats.selectExpr(
        "*",
        "(cosine * cosine + sine * sine) / 2 AS explained",
        "if(months >= 12 AND explained > 0, 1 - 2 * (variance / explained - 1) / (months - 3), 0) AS signal",
        "least(greatest(signal, 0), 1) AS trust",
    )
