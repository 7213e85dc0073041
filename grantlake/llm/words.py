"""Words of whole texts and their hashes, computed for an Arrow batch at once.

A word is a longest run of bytes that are not separators.  Every separator
is an ASCII byte, so splitting UTF-8 bytes and splitting characters agree.
Hashes are 64 bits wide and depend on the word's bytes alone, so every task
of every run gives a word the same hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in pieces of about this many bytes, to bound memory; a longer text is one piece.
PIECE_BYTES = 4 << 20

#: Odd 64-bit multipliers of the hash.
MULTIPLY_WORD = np.uint64(0x9E3779B97F4A7C15)
MULTIPLY_MIX = np.uint64(0xD6E8FEB86659FD93)
MULTIPLY_NGRAM = np.uint64(0xA0761D6478BD642F)

#: Keeps the lowest k bytes of a 64-bit value.
LOW_BYTES = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags, set for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


#: Blank, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = byte_set((0x20, 0x20), (0x09, 0x0D))
#: Every ASCII byte but digits and letters.
NOT_ALPHANUMERIC = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[0x41:0x5B] += 0x20


@dataclass
class Words:
    """The words of consecutive texts: text ``i`` has words ``first[i]`` to ``first[i + 1]``."""

    rows: range
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which ``n`` words of one text begin, and the hashes of those n-grams."""
        total = len(self.hashes)
        if total < n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        left = np.repeat(self.first[1:], self.counts())
        at = np.flatnonzero(np.arange(total) + n <= left)
        return at, sequence_hashes(self.hashes, n)[at]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * MULTIPLY_MIX
    values ^= values >> np.uint64(29)
    values *= MULTIPLY_WORD
    values ^= values >> np.uint64(32)
    return values


def sequence_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive entries, by joining spans of doubling length."""
    span, length, done, result = hashes, 1, 0, None
    while True:
        if n & length:
            if result is None:
                result = span
            else:
                size = len(span) - done
                result = result[:size] * power(length) + span[done : done + size]
            done += length
        length *= 2
        if length > n:
            break
        half = length // 2
        span = span[:-half] * power(half) + span[half:]
    return mixed(result[: len(hashes) - n + 1] + np.uint64(n))


def power(exponent: int) -> np.uint64:
    return np.uint64(pow(int(MULTIPLY_NGRAM), exponent, 1 << 64))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and UTF-8 bytes of an Arrow string array; a null text counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return at, np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)


def split_words(texts: pa.Array, separators: np.ndarray, lower: bool = False, size: int = PIECE_BYTES) -> Iterator[Words]:
    """Yield the words of all texts, some consecutive texts of about ``size`` bytes at a time."""
    offsets, data = text_buffers(texts)
    begin, count = 0, len(texts)
    while begin < count:
        end = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        end = min(max(end, begin + 1), count)
        piece = np.zeros(int(offsets[end] - offsets[begin]) + 8, dtype=np.uint8)
        piece[:-8] = data[offsets[begin] : offsets[end]]
        if lower:
            piece = LOWER_CASE[piece]
        yield piece_words(range(begin, end), piece, offsets[begin : end + 1] - offsets[begin], separators)
        begin = end


def piece_words(rows: range, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray) -> Words:
    """Split texts that lie one after another in ``data``, which ends in eight spare bytes."""
    inside = ~separators[data[:-8]]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(inside))]
    begins[borders] = inside[borders]
    ends[borders - 1] = inside[borders - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(rows, data, starts, stops, np.searchsorted(starts, offsets), word_hashes(data, starts, stops))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word eight bytes at a time; later steps only touch the longer words."""
    if len(data) <= 8:
        return np.zeros(0, dtype=np.uint64)
    eights = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
    left = ends - starts
    hashes = left.astype(np.uint64) * MULTIPLY_MIX
    live, at = slice(None), starts
    while len(at):
        part = eights[at] & LOW_BYTES[np.minimum(left, 8)]
        value = (hashes[live] ^ part) * MULTIPLY_WORD
        hashes[live] = value ^ (value >> np.uint64(29))
        more = np.flatnonzero(left > 8)
        live = more if isinstance(live, slice) else live[more]
        at, left = at[more] + 8, left[more] - 8
    return mixed(hashes)
