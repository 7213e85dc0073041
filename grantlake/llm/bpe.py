"""Byte-pair encoding of whole texts, many pieces at a time.

Each piece keeps a segment tree over the ranks of its adjacent pairs.  The
root holds the leftmost pair of lowest rank; a merge changes three leaves and
the nodes above them, and merging ends when no pair is left that may merge.
Short pieces of one width share a matrix of trees and merge in step; a long
piece has a tree of its own.  Results are kept for pieces seen before, up to
a fixed number of them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from grantlake.llm.pieces import END, SPECIAL, spaced_pieces, word_pieces
from grantlake.llm.words import mixed, word_hashes

#: Pieces with more symbols than this get a tree of their own.
WIDEST = 256
#: Pieces remembered by one Python worker; beyond this the memory starts afresh.
REMEMBERED = 1 << 20
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 2 << 20

#: Below U+0250, and in general punctuation, texts are in normal form NFC and lower-case character by character.
PLAIN = re.compile("[\x00-ɏ -⁯€]*")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = (b for b in range(256) if b not in shown)
    return [x for _, x in sorted([(b, chr(b)) for b in shown] + [(b, chr(0x100 + k)) for k, b in enumerate(hidden)])]


@dataclass
class Encoded:
    """Token ids of consecutive texts: text ``i`` has ids ``first[i]`` to ``first[i + 1]``."""

    ids: np.ndarray
    first: np.ndarray


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Join the slices of ``values`` that begin at ``starts``."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class Memory:
    """Finds the entries of known 64-bit hashes for whole arrays at once, by open addressing."""

    def __init__(self, entries: int) -> None:
        self.keys = np.zeros(4 * entries, dtype=np.uint64)
        self.entry = np.full(4 * entries, -1, dtype=np.int32)
        self.mask = np.uint64(4 * entries - 1)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The entry of each hash, or -1."""
        shape, hashes = hashes.shape, hashes.ravel()
        slots = (hashes & self.mask).astype(np.int64)
        found = np.where(self.keys[slots] == hashes, self.entry[slots], -1)
        open_ = np.flatnonzero((found < 0) & (self.keys[slots] != 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & int(self.mask)
            keys = self.keys[slots[open_]]
            hit = keys == hashes[open_]
            found[open_[hit]] = self.entry[slots[open_[hit]]]
            open_ = open_[~hit & (keys != 0)]
        return found.reshape(shape)

    def add(self, hashes: np.ndarray, first: int) -> None:
        """Give distinct new hashes the entries from ``first`` on."""
        slots, left = (hashes & self.mask).astype(np.int64), np.arange(len(hashes))
        while len(left):
            free = left[self.keys[slots[left]] == 0]
            self.keys[slots[free]] = hashes[free]
            done = free[self.keys[slots[free]] == hashes[free]]
            self.entry[slots[done]] = first + done
            left = np.setdiff1d(left, done, assume_unique=True)
            slots[left] = (slots[left] + 1) & int(self.mask)


def hashed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of pieces, none of them 0, which marks free places."""
    return np.maximum(word_hashes(data, starts, ends), np.uint64(1))


class Merges:
    """The merge rules of a vocabulary, applied to pieces given as token ids."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, size: int) -> None:
        keys = left.astype(np.int64) * size + right
        self.size, self.keys, self.merged = size, keys, merged
        self.known = Memory(1 << len(keys).bit_length())
        self.known.add(mixed(keys.astype(np.uint64) + np.uint64(1)), 0)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the number of rules if it never merges.  A missing neighbour is -1."""
        found = self.known.find(mixed((left * self.size + right + 1).astype(np.uint64)))
        return np.where((found < 0) | (left < 0) | (right < 0), len(self.keys), found)

    def merge_rows(self, ids: np.ndarray) -> None:
        """Merge every row in place.  The last column and merged-away symbols are -1; the rest is a power of two wide."""
        rows, width = ids.shape[0], ids.shape[1] - 1
        never = len(self.keys) * width
        tree = np.full((rows, 2 * width), never, dtype=np.int64)
        ranks = self.rank(ids[:, :-1], ids[:, 1:])
        tree[:, width:] = np.where(ranks < len(self.keys), ranks * width + np.arange(width), never)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        after = np.tile(np.arange(1, width + 2), (rows, 1))
        before = np.tile(np.arange(-1, width), (rows, 1))
        live = np.arange(rows)
        while True:
            root = tree[live, 1]
            live, root = live[root < never], root[root < never]
            if not len(live):
                return
            at, new = root % width, self.merged[root // width]
            gone = after[live, at]
            then, earlier = after[live, gone], before[live, at]
            ids[live, at], ids[live, gone] = new, -1
            after[live, at], before[live, then] = then, at
            here = self.rank(new, ids[live, then])
            first = np.where(earlier < 0, at, earlier)
            there = np.where(earlier < 0, here, self.rank(ids[live, first], new))
            tree[live, width + gone] = never
            for place, rank in ((at, here), (first, there)):
                tree[live, width + place] = np.where(rank < len(self.keys), rank * width + place, never)
            nodes, lanes = np.stack([at, gone, first]) + width, live[None, :]
            while nodes[0, 0] > 1:
                nodes = nodes >> 1
                tree[lanes, nodes] = np.minimum(tree[lanes, 2 * nodes], tree[lanes, 2 * nodes + 1])

    def merge_long(self, ids: list[int], rules: dict[int, int]) -> list[int]:
        """Merge one long piece; ``rules`` gives the rank of a pair by its key."""
        count = len(ids)
        width = 1 << (count - 1).bit_length()
        never = len(self.keys) * width
        score = lambda a, b, at: never if (rank := rules.get(a * self.size + b)) is None else rank * width + at
        tree = [never] * (2 * width)
        for k in range(count - 1):
            tree[width + k] = score(ids[k], ids[k + 1], k)
        for k in range(width - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        while tree[1] < never:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            then, earlier = after[gone], before[at]
            ids[at], ids[gone] = int(self.merged[rank]), -1
            after[at] = then
            changes = [(gone, never), (at, never if then == count else score(ids[at], ids[then], at))]
            if then < count:
                before[then] = at
            if earlier >= 0:
                changes.append((earlier, score(ids[earlier], ids[at], earlier)))
            for leaf, value in changes:
                node = width + leaf
                tree[node] = value
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return [x for x in ids if x >= 0]


class Encoder:
    """Encodes texts as the tokenizers library does with a byte-level file and no added begin or end."""

    def __init__(self, specification: str) -> None:
        spec = json.loads(specification)
        model, split = spec["model"], spec["pre_tokenizer"]
        self.suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or model.get("ignore_merges") or model.get("continuing_subword_prefix") or model.get("dropout"):
            raise ValueError("only plain byte-pair vocabularies can be used")
        if split["type"] == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not spec["normalizer"]:
            self.cut, self.normalizer = spaced_pieces, None
        elif split["type"] == "Sequence" and spec["normalizer"] and self.suffix:
            self.cut, self.normalizer = word_pieces, Tokenizer.from_str(specification).normalizer
        else:
            raise ValueError("this way of splitting texts is not known here")
        vocabulary: dict[str, int] = model["vocab"]
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.special_at = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        names = vocabulary | self.special
        self.size = max(names.values()) + 1
        self.names = [""] * self.size
        for name, at in names.items():
            self.names[at] = name
        letters = byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters], dtype=np.int64)
        self.final = np.array([vocabulary[x + self.suffix] for x in letters], dtype=np.int64)
        pairs = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.merges = Merges(*(np.array([vocabulary[f(a, b)] for a, b in pairs], dtype=np.int64) for f in (lambda a, b: a, lambda a, b: b, lambda a, b: a + b)), self.size)
        self.rules: dict[int, int] = {}
        self.whole: Memory | None = None
        self.joined: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None
        self.decoder = spec["decoder"]
        self.forget()

    def forget(self) -> None:
        self.memory, self.entries = Memory(REMEMBERED), 0
        self.ids = np.zeros(1 << 16, dtype=np.int32)
        self.first = np.zeros(1 << 16, dtype=np.int64)

    def normalized(self, text: str) -> str:
        """Texts of common letters only need lower case; for others the library decides."""
        if self.normalizer is None:
            return text
        return text.lower() if PLAIN.fullmatch(text) else self.normalizer.normalize_str(text)

    def as_bytes(self, text: str | None) -> bytes:
        """UTF-8, with every special token as one byte that UTF-8 doesn't use."""
        text = text or ""
        if "<" not in text or not self.special_at.search(text):
            return self.normalized(text).encode()
        parts, names = self.special_at.split(text), list(self.special)
        marks = [bytes([SPECIAL + names.index(x)]) for x in self.special_at.findall(text)] + [b""]
        return b"".join(self.normalized(x).encode() + mark for x, mark in zip(parts, marks, strict=True))

    def pieces(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all texts, where their pieces start and end, and how many pieces lie before the end of each text."""
        joined = b"".join(x + b"\xff" for x in map(self.as_bytes, texts))
        data = np.frombuffer(joined + bytes(8), dtype=np.uint8)
        starts, ends = self.cut(data[: len(joined)])
        return data, starts, ends, np.searchsorted(starts, np.flatnonzero(data[: len(joined)] == END))

    def encode(self, texts: list[str | None]) -> Encoded:
        data, starts, ends, borders = self.pieces(texts)
        ids, lengths = [np.zeros(0, dtype=np.int32)], [np.zeros(0, dtype=np.int64)]
        for entries in self.find(data, hashed(data, starts, ends), starts, ends):
            lengths.append(self.first[entries + 1] - self.first[entries])
            ids.append(ragged(self.ids, self.first[entries], lengths[-1]))
        before = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
        return Encoded(np.concatenate(ids), np.concatenate([[0], before[borders]]))

    def whole_tokens(self) -> Memory:
        """The vocabulary strings that, encoded alone, prove to be one token."""
        values = {x: k for k, x in enumerate(byte_letters())}
        end = len(self.suffix)
        names = [x[: len(x) - end] for x in self.names if x and x not in self.special and x.endswith(self.suffix)]
        strings = sorted({bytes(values[c] for c in x) for x in names if x and values[x[0]] < SPECIAL})
        data = np.frombuffer(b"".join(strings) + bytes(8), dtype=np.uint8)
        lengths = np.array([len(x) for x in strings])
        starts = np.cumsum(lengths) - lengths
        _, counts = self.merge(data, starts, lengths)
        whole = Memory(1 << len(strings).bit_length())
        whole.add(hashed(data, starts, starts + lengths)[counts == 1], 0)
        return whole

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Tokens of each text.  Pieces that are whole tokens count one without any merging."""
        self.whole = self.whole or self.whole_tokens()
        data, starts, ends, borders = self.pieces(texts)
        hashes = hashed(data, starts, ends)
        counts = np.ones(len(starts), dtype=np.int64)
        rest = np.flatnonzero(self.whole.find(hashes) < 0)
        found = self.find(data, hashes[rest], starts[rest], ends[rest])
        counts[rest] = np.concatenate([np.zeros(0, dtype=np.int64), *(self.first[x + 1] - self.first[x] for x in found)])
        before = np.concatenate([[0], np.cumsum(counts)])
        return np.diff(before[borders], prepend=0)

    def decode(self, ids: np.ndarray, first: np.ndarray) -> pa.Array:
        """Texts of consecutive id sequences.  Token strings are joined by one blank, as vocabularies without a decoder are."""
        if self.joined is None:
            names = [(x + " ").encode() for x in self.names]
            lengths = np.array([len(x) for x in names])
            self.joined = np.frombuffer(b"".join(names), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths
        letters, starts, lengths = self.joined
        data = ragged(letters, starts[ids], lengths[ids])
        before = np.concatenate([[0], np.cumsum(lengths[ids])])[first]
        data = np.delete(data, before[1:][np.diff(before) > 0] - 1)
        before = before - np.concatenate([[0], np.cumsum(np.diff(before) > 0)])
        return pa.LargeStringArray.from_buffers(len(first) - 1, pa.py_buffer(before.astype(np.int64)), pa.py_buffer(data))

    def find(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
        """The remembered entries of the pieces, in consecutive slices that each fit the memory.

        A slice's entries hold until the next slice is asked for.
        """
        for k in range(0, len(hashes), REMEMBERED):
            part = slice(k, k + REMEMBERED)
            yield self.find_slice(data, hashes[part], starts[part], ends[part])

    def find_slice(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The remembered entry of each piece; new pieces are merged first."""
        entries = self.memory.find(hashes)
        missing = np.flatnonzero(entries < 0)
        if len(missing):
            new, at = np.unique(hashes[missing], return_index=True)
            if self.entries and self.entries + len(new) > REMEMBERED:
                self.forget()
                return self.find_slice(data, hashes, starts, ends)
            at = missing[at]
            self.learn(new, *self.merge(data, starts[at], ends[at] - starts[at]))
            entries[missing] = self.memory.find(hashes[missing])
        return entries

    def learn(self, hashes: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        used, count = int(self.first[self.entries]), self.entries + len(hashes)
        while used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while count + 1 > len(self.first):
            self.first = np.concatenate([self.first, np.zeros_like(self.first)])
        self.ids[used : used + len(ids)] = ids
        self.first[self.entries + 1 : count + 1] = used + np.cumsum(lengths)
        self.memory.add(hashes, self.entries)
        self.entries = count

    def merge(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the given pieces, one after another, and how many each has."""
        done = [(np.zeros(0, dtype=np.int64),) * 3]
        special = data[starts] >= SPECIAL
        values = np.array([*self.special.values(), 0])
        chosen = np.flatnonzero(special)
        done.append((chosen, values[data[starts[chosen]].astype(np.int64) - SPECIAL], np.ones(len(chosen), dtype=np.int64)))
        for k in np.flatnonzero(~special & (lengths > WIDEST)):
            self.rules = self.rules or dict(zip(self.merges.keys.tolist(), range(len(self.merges.keys)), strict=True))
            piece = data[starts[k] : starts[k] + lengths[k]]
            ids = self.merges.merge_long([*self.inner[piece[:-1]].tolist(), int(self.final[piece[-1]])], self.rules)
            done.append((np.array([k]), np.array(ids), np.array([len(ids)])))
        width = 2
        while width <= WIDEST:
            chosen = np.flatnonzero(~special & (lengths <= width) & (lengths > (width // 2 if width > 2 else 0)))
            for part in np.array_split(chosen, len(chosen) * width // (1 << 19) + 1):
                places = np.arange(width + 1)
                size = lengths[part][:, None]
                piece = data[np.minimum(starts[part][:, None] + places, len(data) - 1)]
                ids = np.where(places < size - 1, self.inner[piece], np.where(places == size - 1, self.final[piece], -1))
                self.merges.merge_rows(ids)
                done.append((part, ids[ids >= 0], (ids >= 0).sum(axis=1)))
            width *= 2
        order, ids, counts = (np.concatenate(x) for x in zip(*done, strict=True))
        back, begins = np.argsort(order), np.cumsum(counts) - counts
        return ragged(ids, begins[back], counts[back]), counts[back]


#: One encoder for each file, kept for as long as the Python worker lives.
ENCODERS: dict[str, Encoder] = {}


def encoder(specification: str) -> Encoder:
    if specification not in ENCODERS:
        ENCODERS[specification] = Encoder(specification)
    return ENCODERS[specification]


def text_groups(texts: pa.Array) -> Iterator[list[str | None]]:
    """Consecutive texts in groups of bounded size; a longer text is a group of its own."""
    group: list[str | None] = []
    size = 0
    for value in texts:
        text = value.as_py()
        if group and size + len(text or "") > GROUP_CHARS:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text or "")
    if group:
        yield group


def read_specification(spark: SparkSession, path: str) -> str:
    """The text of a tokenizer file: some MB, however large the corpus is."""
    if "://" in path:
        return spark.read.text(path, wholetext=True).first()[0]
    with open(path, encoding="utf-8") as file:
        return file.read()
