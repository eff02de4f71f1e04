"""Yard slot assignment for waiting containers.

Each terminal has a pool of blocks per container kind. Within a pool, waiting containers and free slots are numbered
separately and joined on that row number. Slots are numbered stack by stack from the bottom tier up, so the slot below
an assigned one is always either occupied or also assigned.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quaymark.functions.conditions import case_when, map_column_values
from quaymark.functions.containers import POSITION_PARTS
from quaymark.model.tables import CONTAINERS
from quaymark.operators.frames import summarise, union_all
from quaymark.operators.joins import lookup_join
from quaymark.operators.ordered import OrderedGroups
from quaymark.plans.yard.maintenance import BLOCK_KEY, get_closed_blocks
from quaymark.plans.yard.occupancy import (
    CAPACITY,
    GRID,
    IS_IN_GRID,
    SLOT_KEY,
    get_active_blocks,
    get_stacked_containers,
)
from quaymark.sources.scratch import Scratch
from quaymark.sources.warehouse import Warehouse

_POOL_KEY = ["terminal_key", "wanted"]
_CONTAINER_KIND_CONDITIONS = {
    "hazmat": "is_hazardous",
    "reefer": "is_reefer",
    "general": "true",
}
_KIND_BY_BLOCK_TYPE = {
    "hazmat": "hazmat",
    "reefer": "reefer",
    "import": "general",
    "export": "general",
}
_IS_WAITING = "status IN ('on-terminal', 'at-quay') AND current_block IS NULL"

# Slots are generated in chunks of this size, so that a very large block is spread across many tasks.
_SLOTS_PER_RUN = 4096


def assign_slots(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return one row per waiting container with its assigned slot, or nulls if its pool is full.

    Blocks closed at ``as_of`` are excluded. Assignment takes a single pass unless a block code has multiple records
    with different grids or types. Those records share slots, so they are filled in successive passes.
    """
    containers = warehouse.table(CONTAINERS)
    unassigned = containers.filter(_IS_WAITING).select(
        "container_number",
        "terminal_key",
        case_when(_CONTAINER_KIND_CONDITIONS).alias("wanted"),
    )
    occupied_slots = get_stacked_containers(containers).select(*SLOT_KEY).distinct()
    open_blocks = get_active_blocks(warehouse).join(
        get_closed_blocks(warehouse, as_of), BLOCK_KEY, "left_anti"
    )
    blocks = summarise(
        open_blocks.withColumn(
            "wanted", map_column_values("block_type", _KIND_BY_BLOCK_TYPE)
        ).filter(f"least({', '.join(GRID)}) > 0"),
        [*BLOCK_KEY, "wanted", *GRID],
        yard_block_id="min(yard_block_id)",
    )
    scratch = Scratch(warehouse.spark)
    assigned_batches = []
    while True:
        blocks = scratch.keep(
            _find_available_blocks(blocks, occupied_slots, unassigned)
        )
        assignments = _match_containers_to_slots(
            unassigned, _generate_free_slots(blocks.filter("turn = 1"), occupied_slots)
        )
        blocks = blocks.filter("turn > 1")
        if blocks.isEmpty():
            return union_all([*assigned_batches, assignments])
        assignments = scratch.keep(assignments)
        assigned_batches.append(assignments.filter("block_code IS NOT NULL"))
        occupied_slots = occupied_slots.unionByName(
            assigned_batches[-1].select(*SLOT_KEY)
        )
        unassigned = assignments.filter("block_code IS NULL").select(
            *unassigned.columns
        )


def _find_available_blocks(
    blocks: DataFrame, occupied_slots: DataFrame, unassigned: DataFrame
) -> DataFrame:
    """Return blocks with both free slots and demand. ``turn`` ranks records with the same block key by free slots."""
    blocks = blocks.select("yard_block_id", *BLOCK_KEY, "wanted", *GRID)
    occupied_in_grid = lookup_join(
        occupied_slots,
        blocks,
        BLOCK_KEY,
        row_id="struct(slot_row, slot_bay, slot_tier)",
    ).filter(IS_IN_GRID)
    block_occupancy = blocks.join(
        summarise(occupied_in_grid, ["yard_block_id"], taken="count(*)"),
        "yard_block_id",
        "left",
    )
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(BLOCK_KEY)} ORDER BY free DESC, yard_block_id)"
    return (
        lookup_join(
            block_occupancy.fillna({"taken": 0}),
            summarise(unassigned, _POOL_KEY, demand="count(*)"),
            _POOL_KEY,
        )
        .withColumn("free", expr(f"{CAPACITY} - taken"))
        .filter("free > 0")
        .withColumn("turn", expr(rank_expr))
    )


def _generate_free_slots(blocks: DataFrame, occupied_slots: DataFrame) -> DataFrame:
    """Generate enough free slots for each pool's demand. Cost scales with the number of containers, not yard size."""
    required_blocks = (
        OrderedGroups.of(blocks, _POOL_KEY, ["yard_block_id"])
        .with_sum_before("free_before", "free")
        .rows.filter("free_before < demand")
        .withColumn("last_slot", expr("least(free, demand - free_before) + taken - 1"))
    )
    chunks = required_blocks.selectExpr(
        "*", f"explode(sequence(0, last_slot, {_SLOTS_PER_RUN})) AS first_slot"
    )
    slots = chunks.repartition("yard_block_id", "first_slot").selectExpr(
        "*",
        f"explode(sequence(first_slot, least(first_slot + {_SLOTS_PER_RUN - 1}, last_slot))) AS slot",
    )
    slot_positions = slots.selectExpr(
        *_POOL_KEY,
        "block_code",
        "struct(yard_block_id, slot) AS slot_id",
        "int(slot div tier_count div bay_count) + 1 AS slot_row",
        "int(slot div tier_count % bay_count) + 1 AS slot_bay",
        "int(slot % tier_count) + 1 AS slot_tier",
    )
    return slot_positions.join(
        occupied_slots.selectExpr("*", "true AS is_held"), SLOT_KEY, "left"
    ).filter("is_held IS NULL")


def _match_containers_to_slots(
    unassigned: DataFrame, free_slots: DataFrame
) -> DataFrame:
    ranked_containers = (
        OrderedGroups.of(unassigned, _POOL_KEY, ["container_number"])
        .with_sum_before("number", "1")
        .rows
    )
    ranked_slots = (
        OrderedGroups.of(free_slots, _POOL_KEY, ["slot_id"])
        .with_sum_before("number", "1")
        .rows
    )
    return ranked_containers.join(ranked_slots, [*_POOL_KEY, "number"], "left").select(
        *unassigned.columns, *POSITION_PARTS
    )
