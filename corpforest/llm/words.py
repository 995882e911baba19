"""Words of whole text columns as numpy arrays: spans, 64-bit hashes and n-gram hashes.

Texts stay in their Arrow buffer.  A word is a longest run of word bytes; since
every byte of a multi-byte UTF-8 character is 0x80 or more, a table over the 256
byte values splits exactly like a character class whose breaks are all ASCII.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
HASH_BLOCK = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256).astype(np.uint64)


def _byte_class(breaks: list[int]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[breaks] = False
    return table


#: Words are separated by white space only: ``[^\\x20\\x09-\\x0D]+``.
SPACE_SEPARATED = _byte_class([0x20, *range(0x09, 0x0E)])
#: Words are letters and digits: ASCII punctuation and controls separate too.
ALPHANUMERIC = _byte_class([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWERED_VALUES = _BYTE_VALUES[_LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash multiplier and of its inverse modulo 2**64."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = pow(_MULTIPLIER, -1, 2**64)
            for name, factor in (("up", _MULTIPLIER), ("down", inverse)):
                steps = np.full(n, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.cumprod(steps, dtype=np.uint64))
        return cls.up, cls.down


@dataclass
class Words:
    """The words of several texts, in order.

    ``first[d]:first[d + 1]`` are the words of text ``d``; ``start`` and ``end``
    are byte positions in ``data``, where text ``d`` is ``offsets[d]:offsets[d + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each text begins and ends; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)
    at = at[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None:
        return np.zeros(0, np.uint8), at - at[0]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``most`` bytes of text (one row at least)."""
    _, offsets = text_bytes(batch.column(text))
    row = 0
    while row < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        stop = min(max(stop, row + 1), batch.num_rows)
        yield batch.slice(row, stop - row)
        row = stop


def split_words(texts: pa.Array, word_bytes: np.ndarray, lower: bool = True) -> Words:
    """Find and hash the words of every text; ``lower`` takes A-Z for a-z."""
    data, offsets = text_bytes(texts)
    n = len(data)
    inside = np.zeros(n + 1, dtype=bool)
    inside[:n] = (word_bytes[_LOWER] if lower else word_bytes)[data]
    begins, ends = inside.copy(), np.zeros(n + 1, dtype=bool)
    begins[1:] &= ~inside[:-1]
    ends[1:] = inside[:-1] & ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    cuts = cuts[inside[cuts] & inside[cuts - 1]]  # a text ends in a word where the next begins with one
    begins[cuts] = True
    ends[cuts] = True
    start, end = np.nonzero(begins)[0], np.nonzero(ends)[0]
    first = np.searchsorted(start, offsets)
    return Words(data, offsets, start, end, first,
                 _hash_words(data, start, end, _LOWERED_VALUES if lower else _BYTE_VALUES))


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray, values: np.ndarray) -> np.ndarray:
    out = np.empty(len(start), dtype=np.uint64)
    word = 0
    while word < len(start):
        low = start[word]
        stop = max(int(np.searchsorted(end, low + HASH_BLOCK, "right")), word + 1)
        high = end[stop - 1]
        up, down = _Powers.upto(max(high - low + 1, HASH_BLOCK + 1))
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = start[word:stop] - low, end[word:stop] - low
        out[word:stop] = mix((sums[e] - sums[s]) * down[s])
        word = stop
    return out


def ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every run of ``n`` consecutive values, by doubling; empty if there are fewer."""
    if len(hashes) < n:
        return hashes[:0]
    factor, width = 0xD6E8FEB86659FD93, 1
    total, covered = None, 0
    power = hashes
    while True:
        if n & width:
            if total is None:
                total = power
            else:
                scale = np.uint64(pow(factor, width, 2**64))
                size = len(hashes) - covered - width + 1
                total = total[:size] * scale + power[covered:covered + size]
            covered += width
            if covered == n:
                return mix(total[:len(hashes) - n + 1] + np.uint64(n))
        scale = np.uint64(pow(factor, width, 2**64))
        power = power[:-width] * scale + power[width:]
        width *= 2


def as_lists(values: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values, type=kind))
