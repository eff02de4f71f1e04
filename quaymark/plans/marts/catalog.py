"""Catalog of marts. Each is read from its published table if that is up to date, and computed otherwise."""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quaymark.model.tables import CALLS
from quaymark.plans.marts import cargo, ports, routes, vessels
from quaymark.session import run_in_parallel
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

# Snapshot metadata key that records the warehouse state each published mart was computed from.
MART_INPUTS_NOTE = "mart_inputs"


@dataclass(frozen=True)
class Mart:
    """A mart definition: its table name, compute function and the grain of its input cargo aggregates, if any."""

    name: str
    compute: Callable[[Warehouse], DataFrame]
    cargo_grain: cargo.Grain | None = None

    def is_current(self, warehouse: Warehouse) -> bool:
        """Return whether the mart was published from the current warehouse state."""
        published_states = warehouse.snapshot.notes.get(MART_INPUTS_NOTE, {})
        return (
            self.name in published_states
            and published_states[self.name] == warehouse.state
        )

    def of(
        self, warehouse: Warehouse, years: Collection[int] | None = None
    ) -> DataFrame:
        """Read the published mart if it is up to date, or compute it otherwise. Filter to ``years`` if given."""
        is_current = self.is_current(warehouse)
        df = (
            warehouse.snapshot.read(self.name)
            if is_current
            else self.compute(warehouse.during(years))
        )
        return df if years is None else df.filter(col("year").isin(list(years)))


def precompute_shared_inputs(
    marts: Collection[Mart], warehouse: Warehouse, scratch: Scratch
) -> Warehouse:
    """Return ``warehouse`` with the inputs shared by ``marts`` precomputed: cargo aggregates and deduplicated calls."""
    grains = sorted({mart.cargo_grain for mart in marts if mart.cargo_grain})
    if len(grains) < 2:
        return warehouse
    steps = {
        "cargo_totals": lambda: cargo.aggregate_by_grains(warehouse, grains, scratch),
        "unique": lambda: (
            {CALLS: scratch.keep(warehouse.distinct(CALLS))}
            if warehouse.may_repeat(CALLS)
            else {}
        ),
    }
    return warehouse.with_prepared(
        **run_in_parallel(warehouse.spark, lambda step: step(), steps)
    )


MONTHLY_THROUGHPUT = Mart(
    "mart_port_monthly_throughput", ports.monthly_throughput, cargo.PORT_MONTH
)
ANNUAL_COMPARISON = Mart(
    "mart_port_comparison_annual", ports.annual_comparison, cargo.PORT_YEAR
)
TERMINAL_PERFORMANCE = Mart(
    "mart_terminal_performance", ports.terminal_performance, cargo.TERMINAL_QUARTER
)
STAGED_THROUGHPUT = Mart("mart_port_throughput", ports.staged_monthly_throughput)
DWELL_ANALYSIS = Mart("mart_vessel_dwell_analysis", vessels.dwell_analysis)
VESSEL_PERFORMANCE = Mart(
    "mart_vessel_performance", vessels.vessel_performance, cargo.FLEET_YEAR
)
MARKET_SHARE = Mart(
    "mart_carrier_market_share", vessels.carrier_market_share, cargo.CALL
)
CARGO_BY_ROUTE = Mart(
    "mart_cargo_by_route_and_direction",
    routes.cargo_by_route_and_direction,
    cargo.FLOW_QUARTER,
)
ROUTE_ANALYSIS = Mart("mart_route_analysis", routes.route_analysis, cargo.ROUTE_QUARTER)

DASHBOARD_MARTS = (
    MONTHLY_THROUGHPUT,
    ANNUAL_COMPARISON,
    TERMINAL_PERFORMANCE,
    DWELL_ANALYSIS,
    MARKET_SHARE,
    CARGO_BY_ROUTE,
)
ALL_MARTS = (*DASHBOARD_MARTS, STAGED_THROUGHPUT, VESSEL_PERFORMANCE, ROUTE_ANALYSIS)
