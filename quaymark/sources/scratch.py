"""Materialize intermediate results in the cluster's shared checkpoint folder, so they survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quaymark.operators.skew import fits_broadcast
from quaymark.sources.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


class Scratch:
    """A private temporary folder under ``spark.checkpoint.dir``.

    As a context manager, it is deleted at the end of the block. Otherwise it remains until the application exits,
    so that a returned DataFrame can still read from it.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = OwnedFolder(spark, get_checkpoint_folder(spark), "quaymark")
        self._folder.remove_when_spark_exits()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        self._folder.remove()

    def new_path(self) -> str:
        return f"{self._folder}/{uuid4().hex}"

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and read it back, which truncates its lineage and gives it a known size."""
        path = self.new_path()
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def measured(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` so that joins see its actual size, unless it is already small enough to broadcast.

        Intended for results that are probably small but derived from large inputs.
        """
        return df if fits_broadcast(df) else self.keep(df)


def create_temporary_target(spark: SparkSession) -> str:
    """Return a new shared output path for tables that are only needed until the application exits."""
    return Scratch(spark).new_path()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. If none is configured, only local mode falls back to a temp folder."""
    configured = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="quaymark-")
