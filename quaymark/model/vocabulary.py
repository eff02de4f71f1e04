"""Enumerated values and codes for the port domain."""

# The container status that results from each lifecycle event type.
STATUS_AFTER_EVENT = {
    "gate-in": "on-terminal",
    "discharge": "at-quay",
    "load": "loaded",
    "shift": "in-yard",
    "gate-out": "departed",
    "maintenance-block": "in-yard",
    "release": "on-terminal",
}
EVENT_TYPES = tuple(STATUS_AFTER_EVENT)

# Events that take a container off the terminal, and the statuses of a container that has left.
EXIT_EVENTS = ("gate-out", "load")
ABSENT_STATUSES = ("departed", "loaded")

# Allowed values in the yard tables.
CONTAINER_STATUSES = (
    "pre-advised",
    "on-terminal",
    "in-yard",
    "at-quay",
    "loaded",
    "departed",
    "on-hold",
)
CONTAINER_SIZES_FEET = (20, 40, 45, 48)
BLOCK_TYPES = ("import", "export", "reefer", "hazmat", "empty")
MAX_SLOT_NUMBER = 32767

# Yard service endpoints.
GATE_IN = "container"
MOVE = "position"
EVENT = "event"
ENDPOINTS = (GATE_IN, MOVE, EVENT)

# Change types for a maintenance reservation.
CANCEL, EXTEND = "cancel", "extend"

# Direction keys that are reported separately. Coastal cargo (key 4) is only included in totals.
DIRECTION_KEYS = {"import": 1, "export": 2, "transshipment": 3}

# Cargo family by cargo type key.
CARGO_FAMILIES = {
    1: "Container",
    2: "Container",
    3: "Reefer",
    4: "Dry Bulk",
    5: "Liquid Bulk",
    6: "RoRo",
    7: "Break Bulk",
    8: "Hazardous",
}
