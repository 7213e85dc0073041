"""Cut texts into the pieces that byte-pair encoders merge within, many texts at a time.

Works on UTF-8 bytes that lie one after another: every text ends in the byte
``END``, and each special token is one byte from ``SPECIAL`` on.  Neither
occurs in UTF-8, so both are borders that no piece crosses.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

END = 0xFF
SPECIAL = 0xF8
LETTER, NUMBER, SPACE, OTHER, BORDER = range(5)
APOSTROPHE, BLANK = 0x27, 0x20
#: No letter, number or white space has a code point from here on.
HIGHEST = 0x40000


@cache
def character_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version that the tokenizers library knows."""
    every = "".join("\0" if 0xD800 <= c < 0xE000 else chr(c) for c in range(HIGHEST))
    table = np.full(0x110000, OTHER, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for _, (start, end) in Split(Regex(pattern), behavior="removed", invert=True).pre_tokenize_str(every):
            table[start:end] = kind
    return table


def byte_classes(data: np.ndarray) -> np.ndarray:
    """The class of the character that each byte belongs to."""
    table = character_classes()
    low = np.full(256, BORDER, dtype=np.uint8)
    low[:128] = table[:128]
    kinds = low[data]
    at = np.flatnonzero((data >= 0xC0) & (data < SPECIAL))
    if not len(at):
        return kinds
    part = [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) & 0x3F for k in range(4)]
    three, four = data[at] >= 0xE0, data[at] >= 0xF0
    point = np.where(four, ((part[0] & 0x07) << 18) | (part[1] << 12) | (part[2] << 6) | part[3], ((part[0] & 0x0F) << 12) | (part[1] << 6) | part[2])
    point = np.where(three, point, ((part[0] & 0x1F) << 6) | part[1])
    kind = table[point]
    kinds[at] = kinds[at + 1] = kind
    kinds[at[three] + 2] = kind[three]
    kinds[at[four] + 3] = kind[four]
    return kinds


def join_contractions(data: np.ndarray, begins: np.ndarray, kinds: np.ndarray) -> None:
    """Make 's 't 'm 'd 're 've 'll one piece where the apostrophe begins a piece and stands alone."""
    at = np.flatnonzero(data[:-1] == APOSTROPHE)
    at = at[begins[at] & begins[at + 1] & (kinds[at + 1] == LETTER)]
    # Data ends in END, so a letter is never its last byte.
    first, second = data[at + 1], data[at + 2]
    short = np.isin(first, np.frombuffer(b"stmd", dtype=np.uint8))
    long = ((first == ord("r")) | (first == ord("v"))) & (second == ord("e")) | (first == ord("l")) & (second == ord("l"))
    for chosen, length in ((at[short], 2), (at[long], 3)):
        begins[chosen + 1] = False
        begins[chosen + length] = True


def class_changes(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    begins = np.ones(len(data), dtype=bool)
    begins[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == BORDER)
    return begins


def word_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, single digits and runs of other characters, without white space."""
    kinds = byte_classes(data)
    begins = class_changes(data, kinds)
    begins |= (kinds == NUMBER) & ((data & 0xC0) != 0x80)
    join_contractions(data, begins, kinds)
    return bounds(data, begins, kinds, keep_space=False)


def spaced_pieces(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of letters, of digits and of other characters, each with one blank before it, and the white space left over."""
    kinds = byte_classes(data)
    begins = class_changes(data, kinds)
    after = np.flatnonzero(begins[1:] & (kinds[:-1] == SPACE) & (kinds[1:] != BORDER)) + 1
    last = after - 1
    for _ in range(3):
        last = last - ((data[last] & 0xC0) == 0x80)
    begins[last] = True
    begins[after[data[last] == BLANK]] = False
    join_contractions(data, begins, kinds)
    return bounds(data, begins, kinds, keep_space=True)


def bounds(data: np.ndarray, begins: np.ndarray, kinds: np.ndarray, keep_space: bool) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    keep = data[starts] != END
    if not keep_space:
        keep &= kinds[starts] != SPACE
    return starts[keep], ends[keep]
