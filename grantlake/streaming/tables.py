"""Keyed tables kept current by Structured Streaming.

A landed table is read as a file stream: every Parquet file that lands in
its folder is picked up once, and the stream's checkpoint records which
files were processed, so a restart neither skips nor repeats a file.

Each micro-batch is merged into the current table with ``foreachBatch``:
the batch's last row per key (by explicit ordering columns) replaces the
stored row when it is later in that order, and the merged table is written
as a new version folder named after the batch id.  A replayed batch (after a
restart between writing and committing) finds a complete folder for its id
and does nothing, so every batch is applied exactly once; a write cut off
half-way leaves a folder without a success marker, which readers ignore.  The state of the
stream is the table itself; reading the newest complete version gives the
current rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.operators.dedupe import last_per_key
from grantlake.operators.upsert import upsert

VERSION_PREFIX = "batch="


def landed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """A file stream over the Parquet files, or folders of part files, of ``name`` in ``folder``."""
    landed = os.path.join(folder, f"{name}*.parquet")
    stream = spark.readStream.schema(spark.read.parquet(landed).schema)
    return stream.option("maxFilesPerTrigger", max_files_per_trigger).parquet(landed)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Version folders of a table that finished writing, oldest first."""
    fs, hpath = _fs(spark, table_dir)
    if not fs.exists(hpath):
        return []
    names = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                names.append(name)
    return [os.path.join(table_dir, n) for n in sorted(names)]


def read_current(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete version of a streamed table, or None before the first."""
    versions = complete_versions(spark, table_dir)
    return spark.read.parquet(versions[-1]) if versions else None


def merge_batch(
    batch: DataFrame,
    batch_id: int,
    table_dir: str,
    key: str,
    order: list[str],
    prepare: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply one micro-batch to the table (exactly once per batch id)."""
    spark = batch.sparkSession
    stamp = f"{VERSION_PREFIX}{batch_id:012d}"
    versions = complete_versions(spark, table_dir)
    if any(os.path.basename(v).split(".")[0] == stamp for v in versions):
        return
    target = os.path.join(table_dir, f"{stamp}.{uuid.uuid4().hex[:12]}")
    rows = prepare(batch).where(F.col(key).isNotNull())
    winners = last_per_key(rows, key, order)
    earlier = [v for v in versions if os.path.basename(v).split(".")[0] < stamp]
    if not earlier:
        merged = winners
    else:
        current = spark.read.parquet(earlier[-1])
        stored = current.select(key, F.struct(*order).alias("_stored"))
        newer = (
            winners.join(stored, key, "left")
            .where(F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored")))
            .drop("_stored")
        )
        merged = upsert(current, newer.select(*current.columns), key)
    merged.write.mode("errorifexists").parquet(target)


def run_keyed_stream(
    stream: DataFrame,
    table_dir: str,
    checkpoint: str,
    key: str,
    order: list[str],
    prepare: Callable[[DataFrame], DataFrame],
    available_now: bool = True,
):
    """Start the stream that keeps ``table_dir`` current; returns the query."""
    writer = (
        stream.writeStream.foreachBatch(
            lambda df, batch_id: merge_batch(df, batch_id, table_dir, key, order, prepare)
        )
        .option("checkpointLocation", checkpoint)
        .queryName(f"keyed-{os.path.basename(table_dir.rstrip('/'))}")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
