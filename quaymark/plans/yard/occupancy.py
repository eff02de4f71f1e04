"""Yard occupancy metrics and container placement checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from quaymark.functions.conditions import explode_matching_labels
from quaymark.functions.containers import IS_ON_SITE, MASTER_POSITION, POSITION_PARTS
from quaymark.functions.exact import percent
from quaymark.model.tables import CONTAINERS, YARD_BLOCKS
from quaymark.operators.frames import summarise, union_all, zero_nulls
from quaymark.operators.joins import lookup_join
from quaymark.plans.yard.maintenance import (
    BLOCK_KEY,
    get_closed_blocks,
    get_active_reservations,
)
from quaymark.sources.warehouse import Warehouse

GRID = ("row_count", "bay_count", "tier_count")
SLOT_KEY = ["terminal_key", *POSITION_PARTS]
CAPACITY = "bigint(row_count) * bay_count * tier_count"
IS_IN_GRID = " AND ".join(
    f"slot_{axis} BETWEEN 1 AND {axis}_count" for axis in ("row", "bay", "tier")
)


def get_stacked_containers(containers: DataFrame) -> DataFrame:
    """Return on-site containers that are in a block. Departed containers retain a position but are excluded."""
    on_site = containers.filter(f"{IS_ON_SITE} AND current_block IS NOT NULL")
    return on_site.withColumnsRenamed(
        dict(zip(MASTER_POSITION, POSITION_PARTS, strict=True))
    )


def count_containers_per_block(containers: DataFrame) -> DataFrame:
    """Count stacked containers per terminal and block code, as the ``occupied`` column."""
    return summarise(get_stacked_containers(containers), BLOCK_KEY, occupied="count(*)")


def get_active_blocks(
    warehouse: Warehouse, terminal_key: int | None = None
) -> DataFrame:
    """Return the active yard blocks, optionally filtered by terminal."""
    blocks = warehouse.table(YARD_BLOCKS).filter("is_active")
    return (
        blocks
        if terminal_key is None
        else blocks.filter(col("terminal_key") == terminal_key)
    )


def compute_block_occupancy(
    blocks: DataFrame, container_counts: DataFrame
) -> DataFrame:
    """Compute each block's capacity and occupancy from the output of ``count_containers_per_block``.

    Occupancy can exceed 100% if containers share slots.
    """
    joined = blocks.join(container_counts, BLOCK_KEY, "left")
    return _with_occupancy_pct(
        joined.selectExpr(
            "yard_block_id",
            *BLOCK_KEY,
            "block_type",
            *GRID,
            f"{CAPACITY} AS capacity",
            "occupied",
        )
    )


def compute_bay_occupancy(blocks: DataFrame, containers: DataFrame) -> DataFrame:
    """Compute capacity and occupancy per block and bay."""
    bay_key = [*BLOCK_KEY, "slot_bay"]
    bays = blocks.selectExpr(
        "*", "explode(if(bay_count > 0, sequence(1, bay_count), NULL)) AS slot_bay"
    )
    joined = bays.join(
        summarise(get_stacked_containers(containers), bay_key, occupied="count(*)"),
        bay_key,
        "left",
    )
    capacity = "bigint(row_count) * tier_count AS capacity"
    return _with_occupancy_pct(
        joined.selectExpr(
            "yard_block_id", *BLOCK_KEY, "slot_bay AS bay_number", capacity, "occupied"
        )
    )


def compute_usable_capacity(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Count total, occupied, closed and free slots per terminal and block type, given the closures at ``as_of``.

    Free slots are clamped to zero per block, so an over-capacity block doesn't offset free slots in other blocks.
    """
    blocks = compute_block_occupancy(
        get_active_blocks(warehouse),
        count_containers_per_block(warehouse.table(CONTAINERS)),
    )
    closed_blocks = get_closed_blocks(warehouse, as_of).withColumn(
        "is_closed", lit(True)
    )
    return summarise(
        blocks.join(closed_blocks, BLOCK_KEY, "left"),
        ["terminal_key", "block_type"],
        block_count="count(*)",
        closed_blocks="count(is_closed)",
        capacity="sum(capacity)",
        occupied="sum(occupied)",
        closed_slots="sum(if(is_closed, capacity, 0))",
        free_slots="sum(if(is_closed, 0, greatest(capacity - occupied, 0)))",
    )


def find_placement_violations(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return one row per stacked container and violated placement rule, evaluating maintenance at ``as_of``."""
    containers = get_stacked_containers(warehouse.table(CONTAINERS))
    shared_slots = summarise(containers, SLOT_KEY, is_shared="count(*) > 1").filter(
        "is_shared"
    )
    blocks = summarise(
        union_all(
            [
                warehouse.table(YARD_BLOCKS),
                get_active_reservations(warehouse, as_of).select(
                    *BLOCK_KEY, "maintenance_id"
                ),
            ]
        ),
        BLOCK_KEY,
        is_active="every(is_active)",
        takes_reefers="every(block_type = 'reefer')",
        takes_hazmat="every(block_type = 'hazmat')",
        is_closed="count(maintenance_id) > 0",
        **{dimension: f"min({dimension})" for dimension in GRID},
    )
    rules = {
        "unknown_block": "is_active IS NULL",
        "inactive_block": "NOT is_active",
        "outside_grid": f"is_active IS NOT NULL AND ({IS_IN_GRID}) IS NOT TRUE",
        "reefer_misplaced": "is_reefer AND NOT takes_reefers",
        "hazmat_misplaced": "is_hazardous AND NOT takes_hazmat",
        "shared_slot": "is_shared",
        "under_maintenance": "is_closed",
    }
    flagged = lookup_join(
        containers, shared_slots, SLOT_KEY, "left", row_id="container_number"
    )
    return lookup_join(
        flagged, blocks, BLOCK_KEY, "left", row_id="container_number"
    ).select(
        "container_number",
        "terminal_key",
        col("block_code").alias("current_block"),
        explode_matching_labels(rules).alias("violation"),
    )


def _with_occupancy_pct(df: DataFrame) -> DataFrame:
    return zero_nulls(df, "occupied").withColumn(
        "occupancy_pct", percent("occupied", "capacity", 1)
    )
