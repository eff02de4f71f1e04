"""Validation and acceptance rules for yard service requests."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, upper

from quaymark.functions.conditions import sql_or, case_when
from quaymark.functions.containers import MASTER_POSITION, encode_position
from quaymark.model.requests import is_storable
from quaymark.model.tables import CONTAINERS, REQUESTS
from quaymark.model.vocabulary import GATE_IN
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join_with_dedup, prune_to_referenced
from quaymark.operators.skew import estimate_size_bytes
from quaymark.plans.quality.keys import flag_orphans
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

ACCEPTED = "accepted"
IS_ACCEPTED = f"outcome = '{ACCEPTED}'"
IS_VALID = "verdict = 'valid'"

_GATE_IN_KEYS = ("port_key", "terminal_key", "carrier_key")


def validate_requests(
    warehouse: Warehouse, requests: DataFrame, scratch: Scratch
) -> DataFrame:
    """Add each request's ``verdict``: 'invalid', 'bad_reference' or 'valid'. Container existence is not checked."""
    rejection_rules = {
        "invalid": "NOT is_storable",
        "bad_reference": "names_unknown_key OR names_unknown_call",
    }
    flagged = _with_stateless_checks(warehouse, requests, scratch).withColumn(
        "container_number", col("sent_number")
    )
    return flagged.select(
        *REQUESTS.columns,
        case_when(rejection_rules, otherwise="valid").alias("verdict"),
    )


def compute_request_outcomes(
    warehouse: Warehouse,
    requests: DataFrame,
    scratch: Scratch,
    unchecked: Collection[str] = (),
) -> DataFrame:
    """Add each request's ``outcome``, as if requests were processed sequentially in ``request_id`` order.

    A move or event requires its container to exist in the master table or to have been gated in by an earlier request.
    ``container_number`` is uppercased, with the original kept as ``sent_number``. The container's ``stored_status``,
    ``stored_terminal`` and ``stored_position`` are also added. Requests are deduplicated. ``unchecked`` lists the
    fields to skip during validation.
    """
    flagged = _with_stateless_checks(warehouse, requests, scratch, unchecked)
    gate_ins = flagged.filter(
        f"endpoint = '{GATE_IN}' AND is_storable AND NOT names_unknown_key"
    )
    normalised_requests = requests.withColumn(
        "container_number", upper("container_number")
    )
    stored_containers = prune_to_referenced(
        warehouse.table(CONTAINERS), normalised_requests, "container_number"
    ).select(
        "container_number",
        col("status").alias("stored_status"),
        col("terminal_key").alias("stored_terminal"),
        encode_position(*MASTER_POSITION).alias("stored_position"),
    )
    containers = stored_containers.join(
        summarise(gate_ins, ["container_number"], first_gate_in="min(request_id)"),
        "container_number",
        "full",
    )
    rejection_rules = {
        "invalid": "NOT is_storable",
        "unknown_key": "names_unknown_key",
        "unknown_container": "stored_status IS NULL AND (first_gate_in <= request_id) IS NOT TRUE",
        "unknown_call": "names_unknown_call",
    }
    # The lookup table has at most one row per stored container plus one per request.
    lookup_bytes = estimate_size_bytes(stored_containers) + estimate_size_bytes(
        requests.select("container_number", "request_id")
    )
    joined = lookup_join_with_dedup(
        flagged,
        containers,
        "container_number",
        "left",
        row_id="request_id",
        parent_bytes=lookup_bytes,
    )
    return joined.select(
        *REQUESTS.columns,
        "sent_number",
        "stored_status",
        "stored_terminal",
        "stored_position",
        case_when(rejection_rules, otherwise=ACCEPTED).alias("outcome"),
    )


def _with_stateless_checks(
    warehouse: Warehouse,
    requests: DataFrame,
    scratch: Scratch,
    unchecked: Collection[str] = (),
) -> DataFrame:
    """Uppercase the container number and add the validation flags that don't depend on container state."""
    container_number = col("container_number")
    has_orphan_key = sql_or(f"{key}_orphan" for key in _GATE_IN_KEYS)
    return (
        flag_orphans(
            requests, [*_GATE_IN_KEYS, "port_call_id"], warehouse, scratch, "request_id"
        )
        .withColumns(
            {
                "sent_number": container_number,
                "container_number": upper(container_number),
            }
        )
        .selectExpr(
            *REQUESTS.columns,
            "sent_number",
            f"{is_storable(unchecked)} AS is_storable",
            f"endpoint = '{GATE_IN}' AND ({has_orphan_key}) AS names_unknown_key",
            f"endpoint != '{GATE_IN}' AND port_call_id_orphan AS names_unknown_call",
        )
    )
