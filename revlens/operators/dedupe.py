"""Keep-one-copy operators.

Spark has no row order, so "keep the first/last copy" always names its ordering. The
operator is one shuffle on the key and a sort within each key group; a key holds only
its own copies, so groups stay small even when other columns are skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the first row under `order` (give a total order for determinism)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") == 1).drop("__rn")


def keep_latest_copy(rows: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per key: the copy with the greatest (shard, line_no)."""
    return keep_first(rows, [key], [F.col("shard").desc(), F.col("line_no").desc()])


def dealt_by_key(rows: DataFrame, key: str, bytes_per_core: int = 128 << 20) -> DataFrame:
    """Deal the rows of a small input to all cores by `key`; leave a large one as it is.

    A file of one row group is read by a single task, which would then do all the work that follows
    on the rows. A later step that groups by `key` needs no further shuffle. A large input keeps all
    cores busy as it is read, and is worth reducing before it is shuffled."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size = int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return rows.repartition(cores, key) if size < cores * bytes_per_core else rows
