"""Positions in a sorted order without a single-task window.

``row_number()`` over a window with no (or a very skewed) partition key moves
every row of the group into one task.  ``positions`` instead sorts globally
(a range-partitioned shuffle that splits even one huge group across many
tasks), tags each row with ``monotonically_increasing_id`` (partition index
in the high bits, index within the partition in the low bits), and adds the
number of rows of the same group in earlier partitions.  Those per-partition
counts are tiny (groups x partitions), so the only large work is the sort.

The tagged rows are checkpointed to the shared checkpoint folder before
they are used twice, so the ids stay the same for both uses even if a task
is recomputed after an executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantlake.session import checkpoint_dir

_LOW_BITS = 33


def positions(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based ``name`` column: rank within ``partition_cols`` by ``order``.

    ``order`` should be a total order (end with a unique column) so that
    positions are reproducible.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = list(partition_cols)
    sort_keys = [F.col(c).asc_nulls_first() for c in parts] + list(order)
    tagged = (
        df.orderBy(*sort_keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOW_BITS))
        .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), _LOW_BITS))
        .checkpoint(eager=True)
    )
    group = parts if parts else []
    stats = tagged.groupBy(*group, "_part").agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    w = (
        Window.partitionBy(*[F.col(c) for c in group] or [F.lit(0)])
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    stats = stats.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = tagged.join(stats.drop("_n"), on=[*group, "_part"], how="inner")
    pos = (F.col("_before") + F.col("_local") - F.col("_first") + 1).cast("bigint")
    return joined.withColumn(name, pos).drop("_mid", "_part", "_local", "_first", "_before")


def first_positions(df: DataFrame, order: Sequence[Column], limit: int, name: str = "position") -> DataFrame:
    """The first ``limit`` rows by ``order`` with their 1-based positions, for short previews.

    Plans as a top-k: each task keeps ``limit`` rows, so the numbering window
    sees at most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
