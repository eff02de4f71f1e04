"""Helpers for creating and configuring Spark sessions and running independent actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs and micro-batches build many small query plans. These settings reduce planning and codegen overhead.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Settings are session-wide, so only one thread at a time may apply temporary changes.
_SETTINGS_LOCK = RLock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. They don't affect results, so any session works."""
    builder = SparkSession.builder.appName("quaymark").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    set_defaults(spark, get_single_machine_settings(spark))
    return spark


def create_observation_session(spark: SparkSession) -> SparkSession:
    """Create a separate session with the same settings, for queries that use an ``Observation``.

    Spark 4.1 can't serialise a session that has used one, so models fitted in that session would fail to predict.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def get_single_machine_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode. Clusters must tune this to their data volume."""
    cores = spark.sparkContext.defaultParallelism
    return (
        {"spark.sql.shuffle.partitions": str(cores)} if is_single_machine(spark) else {}
    )


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Mapping[Key, Item]
) -> dict[Key, Result]:
    """Run a Spark action concurrently on a small set of items, so that small tables don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            key: pool.submit(inheritable_thread_target(spark)(action), item)
            for key, item in items.items()
        }
    return {key: future.result() for key, future in futures.items()}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` not already set on the session, and unset them on exit."""
    with _SETTINGS_LOCK:
        applied_keys = set_defaults(spark, settings)
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` not already set on the session, and return their keys."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    return missing_keys
