"""An FM-index over an integer sequence, with vectorized batch search."""

from __future__ import annotations

import numpy as np

from termloom.llm.batches import sizes_to_offsets

_ONE = np.uint64(1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. `symbols` must end with a unique 0 sentinel."""
    n = len(symbols)
    bits = max(1, int(symbols.max()).bit_length())
    prefix_length = 63 // bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= bits
        keys |= padded[offset : offset + n]
    order = np.argsort(keys)
    keys = keys[order]
    tied = np.arange(n)
    rank = np.empty(n, np.int64)
    while True:
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        rank[order[tied]] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        if not len(tied):
            return order
        suffixes = order[tied]
        keys = rank[suffixes] * n + rank[suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[tied], keys, prefix_length = (
            suffixes[key_order],
            keys[key_order],
            2 * prefix_length,
        )


class _RankBitVector:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        padded = np.pad(bits, (0, 64 - len(bits) % 64))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
        ) & _ONE == _ONE

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (_ONE << (positions & 63).astype(np.uint64)) - _ONE
        return self._before[word_idx] + np.bitwise_count(
            self._words[word_idx] & low_mask
        )

    def descend(self, positions: np.ndarray, bits: np.ndarray) -> np.ndarray:
        """Map positions to the next level, where zeros are stably partitioned before ones."""
        n_ones = self.rank(positions)
        return np.where(bits, self.zeros + n_ones, positions - n_ones)


class FMIndex:
    """A Burrows-Wheeler transform stored in a wavelet tree, with a sampled suffix array.

    Every `sample_rate`-th sequence position is sampled. The tree is stored level by level, least
    significant bit first. This puts the leaves in symbol order, so descending from row i with
    symbol c ends at the count of smaller symbols plus rank(c, i).
    """

    def __init__(self, symbols: np.ndarray, sample_rate: int = 8):
        """Build the index. All `symbols` must be positive."""
        symbols = np.pad(symbols.astype(np.int32), (0, 1))
        suffixes = suffix_array(symbols)
        is_sampled = suffixes % sample_rate == 0
        self._sampled = _RankBitVector(is_sampled)
        self._samples = suffixes[is_sampled]
        self._smaller = sizes_to_offsets(np.bincount(symbols))
        self._levels = []
        level = symbols[suffixes - 1]
        for shift in range(int(symbols.max()).bit_length()):
            bits = level & (1 << shift) != 0
            self._levels.append(_RankBitVector(bits))
            level = np.concatenate([level.compress(~bits), level.compress(bits)])

    def _prepend(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for shift, level in enumerate(self._levels):
            rows = level.descend(rows, symbols & (1 << shift))
        return rows

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Run a backward search for each non-empty phrase `symbols[end - length : end]`.

        Returns two arrays: the inclusive start and exclusive end of each phrase's matching row
        range. A negative symbol never matches.
        """
        last_symbols = symbols[ends - 1]
        rows = np.where(
            last_symbols < 0,
            0,
            self._smaller[np.stack([last_symbols, last_symbols + 1])],
        )
        pending = np.arange(len(ends))
        for step in range(1, lengths.max(initial=0)):
            pending = pending[
                (lengths[pending] > step) & (rows[0, pending] < rows[1, pending])
            ]
            prev_symbols = symbols[ends[pending] - 1 - step]
            new_rows = self._prepend(np.maximum(prev_symbols, 0), rows[:, pending])
            rows[:, pending] = np.where(prev_symbols < 0, 0, new_rows)
        return rows

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's sequence position by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            found = self._sampled.at(rows)
            positions[pending[found]] = (
                self._samples[self._sampled.rank(rows[found])] + steps
            )
            rows = rows[~found]
            pending = pending[~found]
            steps = steps + 1
            for level in self._levels:
                rows = level.descend(rows, level.at(rows))
        return positions
