"""Keyed upserts and their counts.

An upsert inserts new keys, overwrites every non-key column of a known key
(even with NULL) and never deletes.  On Parquet it is a pure transformation:
the rows of the target whose key is not in the batch (an anti join that only
needs the batch's keys) plus the batch rows.  The result is written to a new
location by the caller; the target being read is never overwritten.

Two counting rules exist, as in the loads they serve:

- ``count_staged``: every staged row counts; a row is "inserted" when its key
  was absent before the batch and "updated" when it was present, so a new
  key staged twice counts as inserted twice.
- ``count_direct``: rows are applied one by one; the first occurrence of a
  new key is inserted and every later one an update.

Counting aggregates rows to (key, count) first, so a key that holds a large
share of the batch is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def upsert(target: DataFrame, batch: DataFrame, key: str, origin: str | None = None) -> DataFrame:
    """``target`` with ``batch`` applied; ``batch`` must be unique on ``key``.

    With ``origin`` set, a column of that name tells each row's fate:
    'inserted' (key new to the target), 'updated' (batch row replacing a
    target row) or 'kept' (target row the batch did not touch).
    """
    cols = [c for c in target.columns if c != key]
    batch_rows = batch.select(key, *cols)
    kept = target.join(batch.select(key), key, "left_anti")
    if origin is None:
        return kept.unionByName(batch_rows)
    known = target.select(key).withColumn("_known", F.lit(True))
    tagged = batch_rows.join(known, key, "left").select(
        key,
        *cols,
        F.when(F.col("_known"), F.lit("updated")).otherwise(F.lit("inserted")).alias(origin),
    )
    return kept.withColumn(origin, F.lit("kept")).unionByName(tagged)


def key_counts(rows: DataFrame, key: str) -> DataFrame:
    """(key, n) over rows with a non-null key; partial aggregation first."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def count_staged(staged: DataFrame, known_keys: DataFrame, key: str, load: str | None = None) -> DataFrame:
    """One row: rows_read, rows_dropped, rows_inserted, rows_updated (staged rule).

    With ``load``, a column with the numbers of several loads, there is one row
    for each of them, and the keys of earlier loads are known to the later ones.

    Staged rows are grouped by key first (NULL keys form one group), so the
    join to the known keys sees one row per key however skewed the batch is.
    """
    loads = [load] if load else []
    per_key = staged.groupBy(*loads, key).agg(F.count(F.lit(1)).alias("n"))
    known = known_keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    flagged = per_key.join(known.withColumn("_known", F.lit(True)), key, "left")
    keyed, is_known = F.col(key).isNotNull(), F.col("_known").isNotNull()
    if load:
        flagged = flagged.withColumn("_first", F.min(load).over(Window.partitionBy(key)))
        is_known = is_known | (F.col(load) > F.col("_first"))
    return flagged.groupBy(*loads).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(~keyed, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_dropped"),
        F.coalesce(F.sum(F.when(keyed & ~is_known, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_inserted"),
        F.coalesce(F.sum(F.when(keyed & is_known, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_updated"),
    )


def count_direct(rows: DataFrame, key: str) -> DataFrame:
    """One row for a load into an empty table, one row applied at a time."""
    per_key = key_counts(rows, key)
    return per_key.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows_inserted"),
        (F.coalesce(F.sum("n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("rows_updated"),
    )
