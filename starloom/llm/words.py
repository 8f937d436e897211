"""Words of a block of texts as arrays: where they start, where they end, a 64-bit hash.

Texts arrive as Arrow columns, that is as one run of UTF-8 bytes with offsets. Word
classes are sets of bytes, which holds for every class whose non-ASCII characters are
all on the same side. Everything is computed over the whole block at once, so the cost
per word is a few array steps instead of a Python call.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes, whatever the batch size. Arrays of 8 bytes for each byte
#: of a block are made, and a Python worker keeps most of what its largest step took, also for later jobs.
BLOCK_BYTES = 256 << 10

#: Bytes up to which a span's hash is a polynomial of its bytes.
LONG_SPAN = 64

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def byte_class(ranges: list[tuple[int, int]]) -> np.ndarray:
    """A table of 256 booleans, true for the bytes in the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Everything but white space (space, tab to carriage return).
NOT_SPACE = ~byte_class([(0x20, 0x20), (0x09, 0x0D)])
#: ASCII letters and digits and every non-ASCII character.
ALPHANUMERIC = byte_class([(0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)])
#: Maps A-Z to a-z and leaves other bytes.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


@dataclass
class TextBlock:
    """Some whole texts: bytes, and offsets of length len(texts) + 1. first is the index of the first text."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a string column into blocks of whole texts; NULL counts as the empty text.

    A text longer than max_bytes makes a block of its own.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield TextBlock(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next call."""
    if base not in _powers or len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used as a hash."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of data[start:end] for each span, equal for equal bytes.

    One running polynomial sum serves all spans: the sum between start and end, divided by
    the power at start, depends on the bytes alone. Long texts of two letters can be written that
    agree in every such sum, so spans of more than LONG_SPAN bytes get a cryptographic hash.
    """
    terms = powers(_BASE, len(data)) * (data.astype(np.uint64) + np.uint64(1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.add.accumulate(terms, dtype=np.uint64)))
    hashes = mix((sums[ends] - sums[starts]) * powers(_BASE_INVERSE, len(data) + 1)[starts])
    for i in np.flatnonzero(ends - starts > LONG_SPAN).tolist():
        hashes[i] = int.from_bytes(blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest(), "little")
    return hashes


def word_spans(block: TextBlock, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, bounds): maximal runs of word bytes inside each text.

    Words bounds[i] to bounds[i + 1] are those of text i.
    """
    inside = word_bytes[block.data]
    cuts = block.offsets[:-1][np.diff(block.offsets) > 0]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[cuts] = inside[cuts]
    closes[:-1] &= ~inside[1:]
    closes[cuts[1:] - 1] = inside[cuts[1:] - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, block.offsets)


def lower_word_hashes(block: TextBlock, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of the texts' words after lower-casing A-Z."""
    starts, ends, bounds = word_spans(block, word_bytes)
    return span_hashes(LOWER[block.data], starts, ends), bounds


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each (start, length), one after another."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
