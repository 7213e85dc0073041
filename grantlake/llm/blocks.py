"""Which blocks of documents share text hashes, without moving the documents' hashes one by one.

Documents are dealt into blocks of some MB of text.  A hash travels once for
each block, however many documents of the block have it, so a passage that a
third of all documents share costs one row per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Text of one block.  A task works on one block at a time.
BLOCK_BYTES = 12 << 20

KEYS = "key long, block int, n int"


def block_count(documents: DataFrame) -> int:
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return total // BLOCK_BYTES + 1


def key_rows(keys: np.ndarray, blocks: np.ndarray) -> pa.RecordBatch:
    """Distinct keys of each block and how often they occur, in order, which makes them small when compressed."""
    order = np.lexsort((keys, blocks))
    keys, blocks = keys[order], blocks[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), dtype=bool), (keys[1:] != keys[:-1]) | (blocks[1:] != blocks[:-1])]))
    counts = np.diff(np.append(first, len(keys)))
    return pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(blocks[first], pa.int32()), pa.array(counts, pa.int32())], names=["key", "block", "n"])


def shared_keys(keys: DataFrame) -> DataFrame:
    """For each block, those of its keys that occur at least twice anywhere, and their total.

    A key has at most a few rows for each block, so no key fills a task.
    """
    total = F.sum("n").over(Window.partitionBy("key"))
    return keys.withColumn("total", total).where("total > 1").select("block", "key", F.col("total").cast("int").alias("total"))


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
