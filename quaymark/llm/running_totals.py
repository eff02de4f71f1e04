"""Compute global running totals without sorting the whole table in a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from quaymark.llm.documents import stored
from quaymark.operators.frames import summarise
from quaymark.operators.joins import lookup_join
from quaymark.sources.scratch import Scratch


def with_exclusive_running_total(
    df: DataFrame, order_by: Column, amount: Column, scratch: Scratch
) -> DataFrame:
    """Add ``before``, the sum of ``amount`` over all preceding rows. ``order_by`` must not have ties.

    Rows are range-partitioned and summed in parallel. Only one total per partition goes through the global window.
    """
    partitioned = stored(
        df.repartitionByRange(order_by).withColumn("range", spark_partition_id()),
        scratch,
    )
    offsets = summarise(partitioned, ["range"], total=F.sum(amount)).selectExpr(
        "range", "sum(total) OVER (ORDER BY range) - total AS range_start"
    )
    local_total = (
        F.sum(amount).over(Window.partitionBy("range").orderBy(order_by)) - amount
    )
    return lookup_join(partitioned, offsets, "range").select(
        *df.columns, (col("range_start") + local_total).alias("before")
    )
