"""Field validation rules for yard service requests."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from quaymark.functions.conditions import sql_in
from quaymark.model.vocabulary import (
    CONTAINER_SIZES_FEET,
    ENDPOINTS,
    EVENT,
    EVENT_TYPES,
    GATE_IN,
    MAX_SLOT_NUMBER,
    MOVE,
)


@dataclass(frozen=True)
class FieldRule:
    """A validation rule for one field of an endpoint's requests, or of all requests if ``endpoint`` is None.

    ``published`` is the constraint documented for clients, and ``problem`` is the error reported on violation.
    ``storable`` is the constraint that the tables impose, if it differs from the published one.
    """

    endpoint: str | None
    field: str
    problem: str
    published: str
    storable: str | None = None
    optional: bool = False

    @property
    def applies(self) -> str:
        return "true" if self.endpoint is None else f"endpoint = '{self.endpoint}'"


FIELD_RULES = (
    FieldRule(None, "endpoint", "domain", sql_in("endpoint", ENDPOINTS)),
    FieldRule(None, "container_number", "length", "length(container_number) = 11"),
    FieldRule(None, "operator", "length", "length(operator) BETWEEN 1 AND 100"),
    FieldRule(GATE_IN, "iso_type_code", "length", "length(iso_type_code) = 4"),
    FieldRule(
        GATE_IN,
        "size_feet",
        "range",
        "size_feet BETWEEN 20 AND 48",
        sql_in("size_feet", CONTAINER_SIZES_FEET),
    ),
    *(
        FieldRule(GATE_IN, key, "range", f"{key} > 0", "true")
        for key in ("port_key", "terminal_key", "carrier_key")
    ),
    FieldRule(
        GATE_IN, "cargo_value_usd", "range", "cargo_value_usd >= 0", optional=True
    ),
    FieldRule(MOVE, "to_block", "length", "length(to_block) BETWEEN 1 AND 10"),
    *(
        FieldRule(
            MOVE,
            slot,
            "range",
            f"{slot} > 0",
            f"{slot} BETWEEN 1 AND {MAX_SLOT_NUMBER}",
        )
        for slot in ("to_row", "to_bay", "to_tier")
    ),
    FieldRule(EVENT, "event_type", "domain", sql_in("event_type", EVENT_TYPES)),
    FieldRule(EVENT, "event_timestamp", "range", "true"),
    *(
        FieldRule(EVENT, position, "length", f"length({position}) <= 50", optional=True)
        for position in ("from_position", "to_position")
    ),
)


def is_storable(excluded_fields: Collection[str] = ()) -> str:
    """Build a SQL predicate, never null, that checks the storage constraints of all but ``excluded_fields``."""
    return " AND ".join(
        f"if({rule.applies}, if({rule.field} IS NULL, {rule.optional}, {rule.storable or rule.published}), true)"
        for rule in FIELD_RULES
        if rule.field not in excluded_fields
    )
