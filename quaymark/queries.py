"""All named queries. Each is a function of a session and a folder of tables, with any options as keywords."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from quaymark.jobs import queries as jobs
from quaymark.plans.analysis import queries as analysis
from quaymark.plans.dashboards import queries as dashboards
from quaymark.plans.marts import queries as marts
from quaymark.plans.network import queries as network
from quaymark.plans.predictions import queries as predictions
from quaymark.plans.quality import queries as quality
from quaymark.plans.staging import queries as staging
from quaymark.plans.yard import queries as yard
from quaymark.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        jobs,
        staging,
        marts,
        analysis,
        dashboards,
        quality,
        yard,
        network,
        predictions,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
