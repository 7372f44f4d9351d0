"""Words of whole texts as arrays: where each word lies and a 64-bit hash of it.

Every operator that compares passages reads its Arrow batches through this module, so a
task holds one block of text at a time and no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 8 << 20
#: Bytes hashed at once; longer texts continue from one piece to the next.
_PIECE = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but the ASCII space characters.
NOT_SPACE = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits and letters, and every character beyond ASCII.
LETTERS_AND_DIGITS = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _powers(base: int) -> np.ndarray:
    table = np.full(_PIECE + 1, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that each input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


@dataclass
class Words:
    """Words of a block of texts, in reading order.

    `first[t]` is the index of text t's first word and `first[t + 1]` the end of its words;
    `start` and `end` are byte positions in `data`.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def texts(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, length: int, base: int = 0xD6E8FEB86659FD93) -> tuple[np.ndarray, np.ndarray]:
        """Start word and hash of every window of `length` consecutive words of one text."""
        starts = self.window_starts(length)
        return starts, self.hash_windows(starts, length, base)

    def window_starts(self, length: int) -> np.ndarray:
        return np.flatnonzero(np.arange(len(self.hashes)) + length <= np.repeat(self.first[1:], self.counts))

    def hash_windows(self, starts: np.ndarray, length: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
        total = np.zeros(len(starts), np.uint64)
        for k in range(length):
            total *= np.uint64(base)
            total += self.hashes[starts + k]
        return mix(total)


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = False) -> Words:
    """Cut texts into maximal runs of `word_bytes`; a null text has no words.

    `lower` turns A-Z into a-z first and leaves every other character as it is.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        data = _LOWER[data]
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    begins = bounds[:-1][np.diff(bounds) > 0]
    opens[begins] = inside[begins]
    closes[begins[1:] - 1] = inside[begins[1:] - 1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, np.searchsorted(start, bounds), _hash_words(data, start, end))


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Polynomial hashes from running sums, so the cost doesn't depend on word lengths."""
    low, high, inverse = (np.full(len(start), k, np.uint64) for k in (0, 0, 1))
    carry, scale, unscale = 0, 1, 1
    for at in range(0, len(data), _PIECE):
        piece = data[at : at + _PIECE].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * _POWERS[: len(piece)], out=sums[1:])
        for positions, out in ((start, low), (end, high)):
            i, j = np.searchsorted(positions, (at, at + len(piece)), side="right")
            out[i:j] = sums[positions[i:j] - at] * np.uint64(scale) + np.uint64(carry)
            if out is low:
                inverse[i:j] = _INVERSES[positions[i:j] - at] * np.uint64(unscale)
        carry = (carry + scale * int(sums[-1])) & _MASK
        scale = scale * int(_POWERS[_PIECE]) & _MASK
        unscale = unscale * int(_INVERSES[_PIECE]) & _MASK
    return mix((high - low) * inverse)


def slices(batch: pa.RecordBatch, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in parts of about `size` bytes, since a receiver holds each part as a whole."""
    rows = max(1, len(batch) * size // max(batch.nbytes, 1))
    for at in range(0, len(batch), rows):
        yield batch.slice(at, rows)


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about `block_bytes` of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < len(sizes):
            before = total[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(total, before + block_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
