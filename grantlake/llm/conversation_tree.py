"""The tree of shared beginnings of conversations: who starts alike, how often, and what sharing saves.

Equal conversations count as one entry.  Entries are sorted by their turns, so
those that share a beginning lie side by side.  With the number of turns that
each entry shares with the one before it, and a table of the smallest such
number over spans of doubling length, every beginning finds how far it reaches
to the left and to the right by two binary searches of its own.  Everything
said about a node then follows from sums over its interval.

Tasks work on pieces of the sorted entries.  Beginnings that reach across the
border of a piece give partial sums, which are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantlake.llm.tables import saved
from grantlake.session import checkpoint_dir

#: A turn's code: 16 bytes of a hash and the size of its text in 4 bytes.
CODE_BYTES = 20
#: A task looks at about so many turns of different conversations at a time.
PIECE_TURNS = 1 << 20
#: Ids of equal conversations are listed in ranges of so many.
ID_RANGE = 1 << 16

NODES = "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_code(role: str = "role", text: str = "text") -> Column:
    """What turns are compared by; a null role or text counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    size = F.octet_length(text)
    return F.concat(F.md5(F.concat(size, F.lit(":"), text, role).cast("binary")), F.lpad(F.hex(size), 8, "0"))


class SpanMinimum:
    """The smallest of any run of values, from the minima of all spans of 1, 2, 4, ... values."""

    def __init__(self, values: np.ndarray) -> None:
        self.spans = [values]
        while 2 ** len(self.spans) <= len(values):
            half, last = 2 ** (len(self.spans) - 1), self.spans[-1]
            self.spans.append(np.minimum(last[:-half], last[half:]))

    def between(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The minima of non-empty runs, ends excluded."""
        found = np.empty(len(first), dtype=self.spans[0].dtype)
        level = np.frexp((end - first).astype(np.float64))[1] - 1
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.spans[k][first[at]], self.spans[k][end[at] - 2**k])
        return found

    def left_reach(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """How far each start can move left while all values passed, its own included, are at least ``least``."""
        at = start.copy()
        for k in reversed(range(len(self.spans))):
            to = at - 2**k
            fits = (to >= 0) & (self.spans[k][np.maximum(to + 1, 0).clip(max=len(self.spans[k]) - 1)] >= least)
            at[fits] = to[fits]
        return at

    def right_reach(self, start: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The end of the run after each start whose values are all at least ``least``."""
        at = start + 1
        for k in reversed(range(len(self.spans))):
            fits = at + 2**k <= len(self.spans[0])
            fits &= self.spans[k][at.clip(max=len(self.spans[k]) - 1)] >= least
            at[fits] += 2**k
        return at


def shared_turns(one: bytes, other: bytes) -> int:
    """With how many equal turns two conversations begin."""
    size = min(len(one), len(other)) // CODE_BYTES * CODE_BYTES
    a, b = (np.frombuffer(x, dtype=np.uint8, count=size).reshape(-1, CODE_BYTES) for x in (one, other))
    differs = (a != b).any(axis=1)
    return int(differs.argmax()) if differs.any() else len(a)


def shared_with_last(codes: np.ndarray, lengths: np.ndarray, first: np.ndarray) -> np.ndarray:
    """With how many equal turns each entry and the one before it begin; 0 for the first entry."""
    shorter = np.minimum(lengths[:-1], lengths[1:])
    pair = np.repeat(np.arange(len(shorter)), shorter)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(shorter) - shorter, shorter)
    differs = np.flatnonzero((codes[first[pair] + at] != codes[first[pair + 1] + at]).any(axis=1))
    pairs, where = np.unique(pair[differs], return_index=True)
    shorter[pairs] = at[differs][where]
    return np.concatenate([[0], shorter])


def beginning_keys(turns: bytes, deepest: int) -> list[bytes]:
    """Hashes of a conversation's first 0, 1, 2, ... turns."""
    so_far = hashlib.blake2b(digest_size=16)
    keys = [so_far.digest()]
    for at in range(0, deepest * CODE_BYTES, CODE_BYTES):
        so_far.update(turns[at : at + CODE_BYTES])
        keys.append(so_far.digest())
    return keys


def piece_nodes(entries: list[tuple[bytes, int, int, str]], before: int, after: int) -> pa.RecordBatch:
    """The nodes of consecutive entries (turns, number of conversations, smallest id, hash of all ids).

    ``before`` and ``after`` say how many turns the first and the last entry
    share with their neighbours outside, -1 if there is none.  Nodes that
    reach outside have a key, and their numbers cover this piece alone.
    """
    turns, counts, ids, ends = zip(*entries, strict=True)
    codes = np.frombuffer(b"".join(turns), dtype=">u4").reshape(-1, CODE_BYTES // 4)
    lengths = np.array([len(x) // CODE_BYTES for x in turns])
    first = np.cumsum(lengths) - lengths
    shared = shared_with_last(codes, lengths, first)
    shared[0] = before
    reach = SpanMinimum(shared)

    # Every beginning of every entry, the empty one included, stands at place[entry] + depth.
    place = first + np.arange(len(lengths))
    entry = np.repeat(np.arange(len(lengths)), lengths + 1)
    depth = np.arange(len(entry)) - place[entry]
    sizes = np.zeros(len(entry), dtype=np.int64)
    sizes[depth > 0] = codes[:, -1]
    passed = np.cumsum(sizes)
    passed -= passed[place][entry]
    whole = passed[place + lengths]

    # The first entry's own value tells what it shares with the outside, which is no part of this piece.
    inside = shared.copy()
    inside[0] = -1
    left = SpanMinimum(inside).left_reach(entry, depth)
    node = np.flatnonzero(left == entry)
    start, deep = entry[node], depth[node]
    end = reach.right_reach(start, deep)

    added = lambda values: np.concatenate([[0], np.cumsum(values)])
    over = lambda sums: sums[end] - sums[start]
    follows = np.append(shared[1:], after)
    begins = deep > shared[start]
    members = over(added(counts))
    parent = np.where(deep > 0, place[left[node - (deep > 0)]] + deep - 1, -1)

    above = np.where(deep > 0, passed[node - (deep > 0)], 0)
    fresh = whole - passed[place + np.maximum(shared, 0)]
    own = whole[start] - np.maximum(above, passed[place + np.maximum(shared, 0)][start])
    different = over(added(fresh)) - fresh[start] + own
    children = np.bincount(parent[begins & (deep > 0)], minlength=len(entry))[node]

    smallest = SpanMinimum(np.array(ids)).between(start, end)
    at_place = np.zeros(len(entry), dtype=np.int64)
    at_place[node] = np.arange(len(node))
    up = at_place[np.maximum(parent, 0)]
    to_left, to_right = (start == 0) & (deep <= before), (end == len(lengths)) & (deep <= after)

    known = beginning_keys(turns[0], before), beginning_keys(turns[-1], after)
    key = np.full(len(node), None, dtype=object)
    for k in np.flatnonzero(to_left | to_right):
        key[k] = known[0 if to_left[k] else 1][deep[k]]
    parent_key = np.where(deep > 0, key[up], None)
    has_parent_here = (deep > 0) & np.array([x is None for x in parent_key])
    saved_tokens = over(added(whole * counts)) - members * above - different
    ends_here = begins & (deep == lengths[start])
    columns = {
        "key": pa.array(key, pa.binary()),
        "parent_key": pa.array(parent_key, pa.binary()),
        "conv_id": pa.array(smallest),
        "depth": pa.array(deep),
        "parent_conv_id": pa.array(smallest[up], mask=~has_parent_here),
        "n_convs": pa.array(members),
        "n_children": pa.array(children),
        "n_leaves": pa.array(over(added(follows < lengths))),
        "saved_tokens": pa.array(saved_tokens),
        "ends_sha256": pa.array(np.where(ends_here, np.array(ends, dtype=object)[start], None), pa.string()),
    }
    return pa.RecordBatch.from_pydict(columns)


def entries_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, int, str]]:
    """Join the id ranges of equal conversations, whose ids are hashed as they pass."""
    last = None
    for batch in batches:
        for turns, count, smallest, ids in zip(*(batch[name].to_pylist() for name in ("turns", "n", "conv_id", "ids")), strict=True):
            if last is not None and turns == last[0]:
                last[1] += count
                last[3].update(b"," + ids.encode())
                continue
            if last is not None:
                yield last[0], last[1], last[2], last[3].hexdigest()
            last = [turns, count, smallest, hashlib.sha256(ids.encode())]
    if last is not None:
        yield last[0], last[1], last[2], last[3].hexdigest()


def pieces_of(entries: Iterator[tuple[bytes, int, int, str]], turns: int) -> Iterator[list[tuple[bytes, int, int, str]]]:
    piece, size = [], 0
    for entry in entries:
        if piece and size + len(entry[0]) > turns * CODE_BYTES:
            yield piece
            piece, size = [], 0
        piece.append(entry)
        size += len(entry[0]) + CODE_BYTES
    if piece:
        yield piece


def beginning_nodes(spark: SparkSession, turns: DataFrame, conversations: DataFrame, piece_turns: int = PIECE_TURNS) -> DataFrame:
    """One row for every different beginning of the ``conversations`` (conv_id), the empty one included.

    ``turns`` holds conv_id, turn and code (see ``turn_code``), ordered by
    turn, null first, then by code.  A conversation without turns belongs to
    the empty beginning alone.  Rows without a conv_id belong to no
    conversation and are left out; other columns are ignored.  Without
    conversations there are no nodes.

    A node has the smallest ``conv_id`` that begins so, its ``depth`` in
    turns, the number of conversations, of nodes one turn longer and of
    leaves below, the bytes of text that sharing saves (``saved_tokens``) and
    the hash of the ids of the conversations that end there.
    """
    checkpoint_dir(spark)
    listed = F.array_sort(F.collect_list(F.struct("turn", "code")), lambda a, b: turn_order(a, b))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(listed, lambda x: x["code"]), "")).alias("turns"))
    everyone = conversations.where("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "left")
    same = everyone.groupBy(F.coalesce("turns", F.lit(b"")).alias("turns"), F.expr(f"conv_id div {ID_RANGE}").alias("range"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    equal = same.agg(F.count("*").alias("n"), F.min("conv_id").cast("long").alias("conv_id"), ids.alias("ids"))

    # Equal conversations meet in one partition, so only different ones can share turns across a border.
    entries = equal.repartitionByRange("turns").sortWithinPartitions("turns", "range").withColumn("partition", F.spark_partition_id()).checkpoint()
    borders = spark.sparkContext.broadcast(partition_borders(entries))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = filter(len, batches)
        head = next(batches, None)
        if head is None:
            return
        before, after = borders.value[head["partition"][0].as_py()]
        pieces = pieces_of(entries_of(chain([head], batches)), piece_turns)
        last = next(pieces)
        for piece in pieces:
            shared = shared_turns(last[-1][0], piece[0][0])
            yield piece_nodes(last, before, shared)
            before, last = shared, piece
        yield piece_nodes(last, before, after)

    parts = saved(spark, entries.mapInArrow(find, NODES), "conversation-nodes")
    sums = [F.sum(name).alias(name) for name in SUMS]
    across = parts.where("key is not null").groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    parents = across.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    inside = parts.where("key is null")
    below = inside.where("parent_key is not null").drop("parent_conv_id").unionByName(across).join(parents, "parent_key", "left")
    found = inside.where("parent_key is null").select(columns).unionByName(below.select(columns))
    return found.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def turn_order(one: Column, other: Column) -> Column:
    """Compare turns by number, null first, then by code."""
    key = lambda x: F.struct(x["turn"].isNotNull(), x["turn"], x["code"])
    return F.when(key(one) < key(other), -1).when(key(one) > key(other), 1).otherwise(0)


def partition_borders(entries: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition, how many turns its first and last entries share with their neighbours in other partitions."""

    @F.arrow_udf("int")
    def shared(one: pa.Array, other: pa.Array) -> pa.Array:
        pairs = zip(one.to_pylist(), other.to_pylist(), strict=True)
        return pa.array([-1 if a is None or b is None else shared_turns(a, b) for a, b in pairs], pa.int32())

    ends = entries.groupBy("partition").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    order = Window.orderBy("partition")
    beside = ends.select("partition", "first", "last", F.lag("last").over(order).alias("previous"), F.lead("first").over(order).alias("next"))
    rows = beside.select("partition", shared("previous", "first").alias("before"), shared("last", "next").alias("after")).collect()
    return {x.partition: (x.before, x.after) for x in rows}


def shared_beginnings(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The nodes of a table of turns (conv_id, turn, role, text)."""
    return beginning_nodes(spark, conversations.select("conv_id", "turn", turn_code().alias("code")), conversations)
