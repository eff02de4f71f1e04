"""Fault injection helpers that simulate commit failures and lost shuffle output."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from quaymark.sources.files import Location

STOP_MESSAGE = "stopped for the test"

MAX_SHUFFLE_LOSSES = 60
SHUFFLE_LOSS_INTERVAL_SECONDS = 0.5


@contextmanager
def stopped(*, after_publishing: bool = False) -> Iterator[None]:
    """Inject a commit failure with ``stopping`` and assert that the enclosed block raises it."""
    with stopping(after_publishing=after_publishing), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield


@contextmanager
def stopping(*, after_publishing: bool = False) -> Iterator[None]:
    """Fail any job once its data files are written, just before or just after it publishes its first version."""
    original_create_text = Location.create_text

    def fail_commit(location: Location, text: str) -> None:
        if after_publishing:
            original_create_text(location, text)
        raise OSError(STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", fail_commit)
        yield


def run_with_shuffle_loss(
    spark: SparkSession, queries: Mapping[str, Callable], data_dir: str
) -> dict[str, Future]:
    """Run the queries concurrently while repeatedly dropping all shuffle output. Return futures of Arrow tables."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()

    def run_query(name: str):
        return queries[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor() as pool:
        futures = {name: pool.submit(run_query, name) for name in queries}
        for _ in range(MAX_SHUFFLE_LOSSES):
            if not wait(
                futures.values(), timeout=SHUFFLE_LOSS_INTERVAL_SECONDS
            ).not_done:
                break
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    return futures
