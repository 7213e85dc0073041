"""Shuffle a table uniformly into shards whose row counts differ by one at most.

Every shard is cut into bins that one task can order.  How many rows each
input partition sends to each bin is drawn before any row moves: the counts of
a uniform shuffle follow a hypergeometric law, given the rows of the
partitions and the places of the bins.  Each task draws its own counts by
walking down a tree of partitions, so nobody holds the matrix of all counts.
Rows are dealt to the bins by these counts, exchanged, and ordered at random
within their bin.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from grantlake.llm.tokens import DOCUMENTS
from grantlake.session import checkpoint_dir
from grantlake.sources.tables import read_table

SHARDS = 8
#: Rows that one task orders at random.
BIN_ROWS = 1 << 20
#: numpy draws from populations below this size only.
NUMPY_LIMIT = 10**9


def evenly(total: int, parts: int) -> np.ndarray:
    """Whole numbers that add up to ``total`` and differ by one at most, larger ones first."""
    return total // parts + (np.arange(parts) < total % parts)


def large_draw(random: np.random.Generator, first: int, second: int, taken: int) -> int:
    """How many of ``taken`` places, drawn from two groups of any size, lie in the first group.

    Each place is taken by its own coin; surplus places are then given back,
    or missing ones taken, one by one at random.
    """
    share = taken / (first + second)
    ones, others = int(random.binomial(first, share)), int(random.binomial(second, share))
    surplus = ones + others - taken
    if surplus > 0:
        return ones - int((random.choice(ones + others, surplus, replace=False) < ones).sum())
    left = first - ones
    return ones + int((random.choice(left + second - others, -surplus, replace=False) < left).sum())


def draw(random: np.random.Generator, first: np.ndarray, second: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """For pairs of groups of places: how many of the places taken from a pair lie in its first group."""
    large = first + second >= NUMPY_LIMIT
    found = random.hypergeometric(np.where(large, 0, first), np.where(large, 0, second), np.where(large, 0, taken))
    for k in np.flatnonzero(large):
        found[k] = large_draw(random, int(first[k]), int(second[k]), int(taken[k]))
    return found


def places_taken(random: np.random.Generator, free: np.ndarray, rows: int) -> np.ndarray:
    """How many of ``rows`` rows fall into each bin, if they take free places of all bins at random."""
    sums = [np.append(free, np.zeros((1 << (len(free) - 1).bit_length()) - len(free), dtype=np.int64))]
    while len(sums[-1]) > 1:
        sums.append(sums[-1][0::2] + sums[-1][1::2])
    taken = np.array([rows])
    for level in reversed(sums[:-1]):
        left = draw(random, level[0::2], level[1::2], taken)
        taken = np.stack([left, taken - left], axis=1).ravel()
    return taken[: len(free)]


def partition_places(seed: int, bounds: np.ndarray, partition: int, bins: np.ndarray) -> np.ndarray:
    """The partition's row of the matrix: how many of its rows go to each bin.

    ``bounds`` holds the number of rows before each partition, and of all.
    Tasks that walk through the same node of the tree draw the same numbers.
    """
    low, high = 0, len(bounds) - 1
    while high - low > 1:
        middle = (low + high) // 2
        left = places_taken(np.random.default_rng([seed, low, high]), bins, int(bounds[middle] - bounds[low]))
        if partition < middle:
            bins, high = left, middle
        else:
            bins, low = bins - left, middle
    return bins


def shuffled(spark: SparkSession, table: DataFrame, shards: int = SHARDS, seed: int = 0, bin_rows: int = BIN_ROWS) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without gaps).

    Every order of the rows is equally likely, whatever they hold: nulls,
    empty and repeated rows are rows like others.  Columns named ``shard`` or
    ``slot`` are replaced.  An empty table stays empty.  The same table in the
    same partitions, with the same seed, gives the same result.
    """
    checkpoint_dir(spark)
    row = F.struct(*(F.col(f"`{name}`") for name in table.columns if name not in ("shard", "slot")))
    # A checkpoint keeps rows in their partitions, so counts and deals agree even if a task runs again.
    rows = table.select(row.alias("row"), F.spark_partition_id().alias("partition")).checkpoint()
    sizes = {x["partition"]: x["count"] for x in rows.groupBy("partition").count().collect()}
    bounds = np.cumsum([0, *(sizes.get(k, 0) for k in range(max(sizes, default=0) + 1))])

    shard_sizes = evenly(int(bounds[-1]), shards)
    per_shard = int(shard_sizes[0]) // bin_rows + 1
    bins = np.stack([evenly(int(size), per_shard) for size in shard_sizes])
    starts = (np.cumsum(bins, axis=1) - bins).ravel()
    known = spark.sparkContext.broadcast((bounds, bins.ravel(), starts))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free = None
        for batch in filter(len, batches):
            if free is None:
                bounds, bins, starts = known.value
                partition = batch["partition"][0].as_py()
                free = partition_places(seed, bounds, partition, bins)
                random = np.random.default_rng([seed, partition])
            taken = places_taken(random, free, len(batch))
            free = free - taken
            chosen = random.permutation(np.repeat(np.arange(len(free)), taken))
            columns = [batch["row"], pa.array(chosen // per_shard, pa.int32()), pa.array(starts[chosen]), pa.array(random.integers(0, 1 << 63, len(batch)))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "shard", "start", "draw"])

    added = [StructField("shard", IntegerType()), StructField("start", LongType()), StructField("draw", LongType())]
    dealt = rows.mapInArrow(deal, StructType([rows.schema["row"], *added]))
    order = F.row_number().over(Window.partitionBy("shard", "start").orderBy("draw"))
    return dealt.select("row.*", "shard", (F.col("start") + order - 1).alias("slot"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and place of every document, with the size and checksum of its text.

    A null text counts as empty.  Shards have equal row counts, give or take
    one, so equal texts may lie in different shards, and another number of
    shards means a new shuffle (``grown_shard`` is null).
    """
    text = F.coalesce("text", F.lit(""))
    facts = read_table(spark, base_dir, DOCUMENTS).select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    law = [F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")]
    return shuffled(spark, facts).select("doc_id", "size", "text_crc32", *law)
