"""CRC-32C of many byte spans at once, and the masking used in record files."""

from __future__ import annotations

import numpy as np

from starloom.llm.words import ragged_positions

#: The Castagnoli polynomial with its bits reversed.
_POLYNOMIAL = 0x82F63B78
#: Each span is cut into lanes of this many 16-bit words, all advanced together.
_LANE = 32


def _table() -> np.ndarray:
    table = np.arange(1 << 16, dtype=np.uint32)
    for _ in range(16):
        table = (table >> 1) ^ np.where(table & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return table


_TABLE = _table()


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of polynomials modulo the CRC polynomial."""
    product = np.zeros(np.broadcast(a, b).shape, np.uint32)
    b = b.astype(np.uint32)
    for bit in range(31, -1, -1):
        product ^= np.where((a >> np.uint32(bit)) & 1, b, np.uint32(0))
        b = (b >> 1) ^ np.where(b & 1, np.uint32(_POLYNOMIAL), np.uint32(0))
    return product


def _shifts(count: int) -> np.ndarray:
    """Factor i moves a checksum over i lanes of zeros."""
    lane = np.array([1 << 31], np.uint32)
    for _ in range(_LANE):
        lane = _TABLE[lane & 0xFFFF] ^ (lane >> 16)
    shifts, step = np.array([1 << 31], np.uint32), lane
    while len(shifts) < count:
        shifts = np.concatenate((shifts, _times(shifts, step)))
        step = _times(step, step)
    return shifts[:count]


def crc32c(words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32C of each span of 16-bit little-endian words; spans hold at least two words.

    Zeros before a message do not change a checksum that starts from zero, so spans are
    filled up in front to whole lanes; lane checksums are then shifted and added.
    """
    if not len(starts):
        return np.zeros(0, np.uint32)
    lanes = -(-lengths // _LANE)
    ends = np.cumsum(lanes)
    padded = np.zeros(int(ends[-1]) * _LANE, np.uint16)
    first = ends * _LANE - lengths
    padded[ragged_positions(first, lengths)] = words[ragged_positions(starts, lengths)]
    padded[first] ^= 0xFFFF
    padded[first + 1] ^= 0xFFFF
    state = np.zeros(int(ends[-1]), np.uint32)
    for column in np.ascontiguousarray(padded.reshape(-1, _LANE).T):
        state = _TABLE[(state ^ column) & 0xFFFF] ^ (state >> 16)
    after = np.repeat(ends, lanes) - np.arange(len(state)) - 1
    state = _times(state, _shifts(int(lanes.max()))[after])
    return np.bitwise_xor.reduceat(state, ends - lanes) ^ np.uint32(0xFFFFFFFF)


def masked(checksums: np.ndarray) -> np.ndarray:
    """Checksums as record files store them: rotated by 15 bits plus a constant."""
    return ((checksums >> np.uint32(15)) | (checksums << np.uint32(17))) + np.uint32(0xA282EAD8)
