"""Network analyses of the tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaymark.plans.network import hubs, queues, transshipment
from quaymark.sources.warehouse import Warehouse


def transshipment_call_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of calls connected directly or transitively by container transshipments."""
    return transshipment.find_connected_call_groups(Warehouse.open(spark, data_dir))


def berth_wait_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each call with the call it waited for and the root call of its wait chain."""
    return queues.build_wait_chains(Warehouse.open(spark, data_dir))


def port_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each port's PageRank in the voyage graph."""
    return hubs.compute_hub_ranks(Warehouse.open(spark, data_dir))
