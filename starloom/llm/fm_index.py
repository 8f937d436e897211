"""An FM-index over word codes: count and locate phrases without scanning the text.

The text is runs of word codes separated by zeros. Phrases are searched from their last
word to their first; ranks come from a wavelet tree in matrix form, one bit plane per
level. All phrases advance together, so a step is a few array operations.
"""

from __future__ import annotations

import numpy as np

from starloom.llm.words import ragged_positions

#: Every so many text positions, and at the start of every run, the suffix's position is kept.
SAMPLING = 8


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Positions of the suffixes in order; separators (zeros) sort first, by position.

    Ranks of one word give ranks of two, then four, until all differ. As no two separators
    are equal, the longest run bounds the number of rounds.
    """
    n = len(codes)
    separators = codes == 0
    count = int(separators.sum())
    rank = np.where(separators, np.cumsum(separators) - 1, codes.astype(np.int64) + count)
    step = 0
    while True:
        key = rank
        if step:
            key = rank * n
            key[: n - step] += rank[step:]
        order = np.argsort(key, kind="stable")
        changes = np.concatenate((np.zeros(1, bool), np.diff(key[order]) != 0))
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(changes)
        if rank[order[-1]] == n - 1:
            return order
        step = max(1, step * 2)


class FMIndex:
    """Index of a text of word codes that starts and ends with a separator."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        order = suffix_array(codes)
        self.last = codes[order - 1]
        self.first_row = np.concatenate(([0], np.cumsum(np.bincount(codes))))
        run_start = np.concatenate((np.zeros(1, bool), codes[:-1] == 0))
        self.sampled = (run_start | (np.arange(n) % SAMPLING == 0))[order]
        self.sample_rank = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]
        self.levels = max(1, int(codes.max()).bit_length())
        self.zeros, self.split = [], []
        column = self.last
        for level in range(self.levels - 1, -1, -1):
            zero = (column >> level) & 1 == 0
            self.zeros.append(np.concatenate((np.zeros(1, np.int32), np.cumsum(zero, dtype=np.int32))))
            self.split.append(int(zero.sum()))
            column = np.concatenate((column[zero], column[~zero]))

    def _descend(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for level in range(self.levels):
            zeros = self.zeros[level][rows]
            right = (codes >> (self.levels - 1 - level)) & 1 == 1
            rows = np.where(right, self.split[level] + rows - zeros, zeros)
        return rows

    def step(self, codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows reached by putting a code before the suffixes up to each row."""
        return self.first_row[codes] + self._descend(codes, rows) - self._descend(codes, np.zeros_like(rows))

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(low, high) rows whose suffixes start with each phrase. Phrases are right-aligned rows of codes."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last), np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            codes = phrases[live, -back]
            present = codes < len(self.first_row) - 1
            low[live[~present]] = high[live[~present]] = 0
            live, codes = live[present], codes[present]
            low[live], high[live] = self.step(codes, low[live]), self.step(codes, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: walk back to a kept position and add the steps."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        walking = np.flatnonzero(~self.sampled[rows])
        while len(walking):
            at = rows[walking]
            rows[walking] = self.step(self.last[at], at)
            steps[walking] += 1
            walking = walking[~self.sampled[rows[walking]]]
        return self.samples[self.sample_rank[rows]] + steps

    def occurrences(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, position) of every occurrence."""
        low, high = self.search(phrases, lengths)
        return np.repeat(np.arange(len(phrases)), high - low), self.locate(ragged_positions(low, high - low))
