"""Keep the last row per key.

"Last" is defined by explicit ordering columns (file and line), never by the
physical order of a scan.  The plan is a ``row_number`` window with an
``rn = 1`` filter: Spark turns that into a partial ``WindowGroupLimit`` that
keeps one row per key inside each map partition *before* the shuffle, so a
hot key that holds a large share of the rows sends only one row per map task
across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is not NULL: the rows handed on to loading."""
    return df.where(F.col(key).isNotNull())


def last_per_key(
    df: DataFrame,
    key: str | Sequence[str],
    order: Sequence[str | Column],
    *,
    keep_null_keys: bool = False,
) -> DataFrame:
    """The whole last row per key by ``order`` (ascending); NULL keys dropped."""
    keys = [key] if isinstance(key, str) else list(key)
    src = df
    if not keep_null_keys:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    order_desc = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_desc)
    return src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
