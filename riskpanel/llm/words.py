"""Word boundaries and word hashes of whole Arrow text columns.

All separators used here are ASCII, so words can be cut in the UTF-8 bytes of a
column without decoding them: one pass of array operations handles every text
of a block.  Hashes have 64 bits and do not depend on the process, so they can
be compared between tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def separators(*ranges: tuple[int, int]) -> np.ndarray:
    """Byte table that is true for the ASCII ranges given (both ends included)."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first : last + 1] = True
    return table


WHITESPACE = separators((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = separators((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of splitmix64)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def _weights(size: int) -> np.ndarray:
    return mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


@dataclass
class WordBlock:
    """Consecutive rows of a text column: their bytes and their words."""

    first_row: int
    raw: np.ndarray  # bytes as they are
    data: np.ndarray  # bytes, A-Z lower-cased
    bounds: np.ndarray  # row i holds data[bounds[i]:bounds[i + 1]]
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray  # byte after each word
    counts: np.ndarray  # words of each row

    @property
    def rows(self) -> np.ndarray:
        """Row of each word, counted from the block's first row."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @property
    def word_bounds(self) -> np.ndarray:
        """Row i holds the words word_bounds[i] to word_bounds[i + 1]."""
        return np.concatenate([[0], np.cumsum(self.counts)])

    def hashes(self) -> np.ndarray:
        """64-bit hash of each word's lower-cased bytes."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        lengths = self.ends - self.starts
        before = np.cumsum(lengths) - lengths
        position = np.arange(lengths.sum()) - np.repeat(before, lengths)
        letters = self.data[position + np.repeat(self.starts, lengths)]
        weights = _weights(1 << int(max(10, int(lengths.max()).bit_length())))
        return mix(np.add.reduceat((letters.astype(np.uint64) + np.uint64(1)) * weights[position], before))

    def text(self, word: int) -> str:
        """One word as a string."""
        return self.data[self.starts[word] : self.ends[word]].tobytes().decode("utf-8", "replace")


def word_blocks(texts: pa.Array, separator: np.ndarray, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Cut a text column into words, a few megabytes at a time.

    Every row is whole and in exactly one block; a text longer than
    ``block_bytes`` gets a block of its own.  Null counts as the empty text.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        yield _cut(first, data[offsets[first] : offsets[last]], bounds, separator)
        first = last


def _cut(first_row: int, raw: np.ndarray, bounds: np.ndarray, separator: np.ndarray) -> WordBlock:
    data = LOWER[raw]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    edges = np.zeros(len(data) + 1, bool)
    edges[bounds] = True  # a word never runs on into the next row
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edges))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edges))
    counts = np.diff(np.searchsorted(starts, bounds))
    return WordBlock(first_row, raw, data, bounds, starts, ends, counts)


def shingle_sets(block: WordBlock, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each row's ``size``-word shingles.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    hashes, bounds = block.hashes(), block.word_bounds
    salt = _weights(1024)
    whole = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size if len(whole) else 0):
        whole += hashes[k : k + len(whole)] * salt[k]
    whole = mix(whole)
    for row, count in enumerate(block.counts.tolist()):
        begin = bounds[row]
        if count >= size:
            found = np.sort(whole[begin : begin + count - size + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif count:
            yield mix((hashes[begin : begin + count] * salt[:count]).sum(keepdims=True) + np.uint64(count))
        else:
            yield np.empty(0, np.uint64)
