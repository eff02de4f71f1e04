"""Warehouse and container-yard analytics for sea ports, on Apache Spark."""

from quaymark.model.period import Period
from quaymark.sources.store import TableStore
from quaymark.sources.warehouse import Warehouse

__all__ = ["Period", "TableStore", "Warehouse"]
