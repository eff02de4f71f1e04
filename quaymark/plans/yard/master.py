"""Lookups against the container master table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quaymark.model.tables import CONTAINERS
from quaymark.operators.joins import prune_to_referenced

# Container columns exposed by the yard service.
RECORD_COLUMNS = [name for name in CONTAINERS.columns if name != "vessel_key"]


def find_containers(requests: DataFrame, containers: DataFrame) -> DataFrame:
    """Look up the master record for each distinct ``container_number`` in ``requests``, matching case-insensitively."""
    requested_numbers = (
        requests.selectExpr("container_number AS requested_number").dropna().distinct()
    )
    lookup_keys = requested_numbers.selectExpr(
        "upper(requested_number) AS container_number"
    )
    records = prune_to_referenced(containers, lookup_keys, "container_number")
    joined = requested_numbers.join(
        records, expr("upper(requested_number) = container_number"), "left"
    )
    return joined.selectExpr(
        "requested_number", "container_number IS NOT NULL AS found", *RECORD_COLUMNS
    )
