"""Find benchmark passages in documents by multi-pattern search over words.

The patterns are all windows of consecutive words of the benchmark items.  A
shift table over pairs of words tells how far the search may jump: a pair in
no window lets it skip almost a whole window.  Where the shift is zero, a
window may end; its last pair selects the windows to test, and comparing the
words themselves confirms an occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlake.llm.tokens import DOCUMENTS
from grantlake.llm.words import NOT_ALPHANUMERIC, Words, split_words
from grantlake.sources.tables import read_table

BENCHMARK = "benchmark"
WINDOW_WORDS = 10
#: Benchmark items are searched for in blocks of this many characters, so that a task holds one block at most.
BLOCK_CHARS = 8 << 20
#: The search advances in stretches of this many words at once.
STRETCH = 256

FOUND = "struct<n_words: long, hits: array<int>, items: array<string>>"


def pair_hashes(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the one before it; the first word has none before."""
    pairs = hashes * np.uint64(0x9E3779B97F4A7C15)
    pairs[1:] += hashes[:-1]
    return (pairs ^ (pairs >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)


def texts_of(words: Words, start: int, length: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[start : start + length], words.ends[start : start + length], strict=True))


class Windows:
    """Windows of one length: their shift table, and for each last pair the windows that end in it."""

    def __init__(self, length: int, windows: dict[bytes, tuple[np.ndarray, set[str]]]) -> None:
        self.length = length
        self.block = min(length, 2)
        pairs = np.array([self.keys(x) for x, _ in windows.values()])
        self.mask = (1 << max(12, (8 * pairs.size - 1).bit_length())) - 1
        self.shift = np.full(self.mask + 1, length - self.block + 1, dtype=np.int64)
        for k in range(self.block - 1, length):
            np.minimum.at(self.shift, pairs[:, k] & self.mask, length - 1 - k)
        self.buckets: dict[int, dict[bytes, set[str]]] = defaultdict(dict)
        for (text, (_, items)), last in zip(windows.items(), pairs[:, -1].tolist(), strict=True):
            self.buckets[last][text] = items
        self.last = np.sort(pairs[:, -1])

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Hashes of the blocks that end at each word: pairs, or words alone for windows of one word."""
        return (pair_hashes(hashes) if self.block == 2 else hashes >> np.uint64(20)).astype(np.int64)

    def search(self, words: Words) -> Iterator[tuple[int, set[str]]]:
        """First word and items of each occurrence."""
        keys = self.keys(words.hashes)
        at = np.arange(0, len(keys), STRETCH)
        ends = np.minimum(at + STRETCH, len(keys))
        found = []
        while len(at):
            shift = self.shift[keys[at] & self.mask]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, ends = at[at < ends], ends[at < ends]
        at = np.sort(np.concatenate([np.zeros(0, dtype=np.int64), *found]))
        at = at[self.last[np.minimum(np.searchsorted(self.last, keys[at]), len(self.last) - 1)] == keys[at]]
        first = at - self.length + 1
        text_first = words.first[np.searchsorted(words.first, at, side="right") - 1]
        for start, end in zip(first[first >= text_first].tolist(), at[first >= text_first].tolist(), strict=True):
            items = self.buckets[int(keys[end])].get(texts_of(words, start, self.length))
            if items is not None:
                yield start, items


def item_windows(items: list[tuple[str | None, str | None]], length: int) -> list[Windows]:
    """Search tables for the windows of some items; items shorter than a window are windows of their own length."""
    by_length: dict[int, dict[bytes, tuple[np.ndarray, set[str]]]] = defaultdict(dict)
    for words in split_words(pa.array([x for _, x in items], pa.string()), NOT_ALPHANUMERIC, lower=True):
        for row, first, end in zip(words.rows, words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            size = min(length, end - first)
            for start in range(first, end - size + 1 if size else first):
                names = by_length[size].setdefault(texts_of(words, start, size), (words.hashes[start : start + size], set()))[1]
                if items[row][0] is not None:
                    names.add(items[row][0])
    return [Windows(size, windows) for size, windows in by_length.items()]


def search_texts(texts: pa.Array, tables: list[Windows]) -> pa.Array:
    """Words, hit words and items of each text."""
    counts = np.zeros(len(texts), dtype=np.int64)
    hits: list[np.ndarray] = [np.zeros(0, dtype=np.int64)] * len(texts)
    items: list[set[str]] = [set()] * len(texts)
    for words in split_words(texts, NOT_ALPHANUMERIC, lower=True):
        counts[words.rows.start : words.rows.stop] = words.counts()
        marks = np.zeros(len(words.hashes) + 1, dtype=np.int64)
        for table in tables:
            for start, names in table.search(words):
                marks[start] += 1
                marks[start + table.length] -= 1
                row = words.rows.start + int(np.searchsorted(words.first, start, side="right")) - 1
                items[row] = items[row] | names
        hit = np.flatnonzero(marks.cumsum() > 0)
        rows = np.searchsorted(words.first, hit, side="right") - 1
        for row in np.unique(rows).tolist():
            hits[words.rows.start + row] = hit[rows == row] - words.first[row]
    return pa.StructArray.from_arrays([pa.array(counts), pa.array(hits, pa.list_(pa.int32())), pa.array([sorted(x) for x in items], pa.list_(pa.string()))], names=["n_words", "hits", "items"])


def benchmark_blocks(benchmark: DataFrame) -> Iterator[list[tuple[str | None, str | None]]]:
    """Items in blocks of bounded size, one block at a time; at least one, if only an empty one."""
    block: list[tuple[str | None, str | None]] = []
    size = 0
    for item, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += len(text or "")
    yield block


def block_search(spark: SparkSession, block: list[tuple[str | None, str | None]], length: int) -> Callable[[Column | str], Column]:
    items = spark.sparkContext.broadcast(block)
    tables: list[list[Windows]] = []

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        if not tables:
            tables.append(item_windows(items.value, length))
        return search_texts(texts, tables[0])

    return search


def benchmark_overlap(spark: SparkSession, text: Column | str, benchmark: DataFrame, length: int = WINDOW_WORDS) -> Column:
    """Where a text column repeats benchmark items: n_words, hits (word positions) and items (their ids, as strings).

    Words are runs of letters, digits and non-ASCII characters in lower case.
    Every ``length`` consecutive words of an item are a window; an item with
    fewer words is one window, and one without words is none.  A null or
    empty text has no words.  An item without an id marks words but isn't
    listed; repeated items are listed once.
    """
    found = [block_search(spark, block, length)(text) for block in benchmark_blocks(benchmark)]
    if len(found) == 1:
        return found[0]
    merged = [F.array_sort(F.array_distinct(F.flatten(F.array(*(x[name] for x in found))))).alias(name) for name in ("hits", "items")]
    return F.struct(found[0]["n_words"].alias("n_words"), *merged)


def contaminated_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which ones."""
    overlap = benchmark_overlap(spark, "text", read_table(spark, base_dir, BENCHMARK))
    found = read_table(spark, base_dir, DOCUMENTS).select("doc_id", overlap.alias("found"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )
