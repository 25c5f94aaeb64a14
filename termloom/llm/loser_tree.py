"""Merge sorted runs of strings with LCP-aware loser trees.

Each string tracks the length of its longest common prefix (LCP) with the last output string. Of two
strings, the one with the longer LCP is smaller, so most comparisons read no bytes, and the rest
start at the first byte not yet known to be equal (Bingmann, Eberle and Sanders, 2017).

The key range is partitioned into lanes, each with its own tree, and NumPy vectorizes across lanes.
"""

from __future__ import annotations

import numpy as np

from termloom.llm.batches import sizes_to_offsets

_LEAST_LANE_STRINGS = 128
_SAMPLES_PER_LANE = 16
# Sentinel LCP for an exhausted run. It is lower than any real LCP, so the run always loses.
_EXHAUSTED = -1


def to_sort_keys(strings: np.ndarray) -> np.ndarray:
    """Convert the rows of a byte matrix to fixed-width strings that sort lexicographically."""
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}")[:, 0]


class _RowComparator:
    """Compares the rows of a byte matrix, eight bytes at a time from any offset."""

    def __init__(self, strings: np.ndarray):
        self.width = strings.shape[1]
        self.bytes = np.pad(strings.ravel(), (0, 8))
        self.words = np.ndarray(strings.size + 1, "<u8", self.bytes, strides=1)

    def mismatch(
        self, a: np.ndarray, b: np.ndarray, known_lcp: np.ndarray
    ) -> np.ndarray:
        """Return the LCP length of rows `a` and `b`, whose first `known_lcp` bytes are equal."""
        lcp = known_lcp.astype(np.int64)
        active = np.flatnonzero(known_lcp < self.width)
        while len(active):
            pos = lcp[active]
            diff = (
                self.words[a[active] * self.width + pos]
                ^ self.words[b[active] * self.width + pos]
            )
            lcp[active] = pos = pos + (np.bitwise_count((diff - 1) & ~diff) >> 3)
            active = active[(diff == 0) & (pos < self.width)]
        return np.minimum(lcp, self.width)

    def play(self, a, a_lcp, b, b_lcp) -> tuple[np.ndarray, ...]:
        """Return (winners, their LCPs with the last output, losers, their LCPs with winners)."""
        a_wins = a_lcp >= b_lcp
        pair_lcp = np.minimum(a_lcp, b_lcp)
        if len(ties := np.flatnonzero((a_lcp == b_lcp) & (pair_lcp != _EXHAUSTED))):
            x, y = a[ties], b[ties]
            pair_lcp[ties] = pos = self.mismatch(x, y, pair_lcp[ties])
            a_wins[ties] = (
                self.bytes[x * self.width + pos] <= self.bytes[y * self.width + pos]
            )
        winners = np.where(a_wins, a, b)
        return winners, np.maximum(a_lcp, b_lcp), a + b - winners, pair_lcp


def _lane_bounds(
    strings: np.ndarray, run_offsets: np.ndarray, n_leaves: int
) -> np.ndarray:
    """Return, for each run, the start offset of every lane and the end offset of the last."""
    keys = to_sort_keys(strings)
    lane_size = max(_LEAST_LANE_STRINGS, 2 * n_leaves)
    sample = np.sort(keys[:: lane_size // _SAMPLES_PER_LANE])
    splitters = sample[_SAMPLES_PER_LANE::_SAMPLES_PER_LANE]
    bounds = np.zeros((n_leaves, len(splitters) + 2), np.int64)
    for row, start, end in zip(bounds, run_offsets, run_offsets[1:]):
        row[0], row[1:-1], row[-1] = (
            start,
            start + keys[start:end].searchsorted(splitters),
            end,
        )
    return bounds


def merge(
    strings: np.ndarray, lcp: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices that sort `strings`, and the LCP array of the merged output.

    The rows are concatenated sorted runs starting at `run_offsets`. `lcp` holds the length of
    each row's common prefix with the previous row in its run.
    """
    n_leaves = 1 << (len(run_offsets) - 2).bit_length()
    comparator = _RowComparator(strings)
    bounds = _lane_bounds(strings, run_offsets, n_leaves)
    sizes = np.diff(bounds).sum(axis=0)
    # Sort lanes by descending size so the active lanes always form a prefix.
    lanes = np.argsort(-sizes)
    heads = bounds[:, lanes]
    ends = bounds[:, lanes + 1]
    output_offsets = sizes_to_offsets(sizes)[lanes]
    next_lcp = np.append(lcp[1:], _EXHAUSTED).astype(np.int32)
    next_lcp[ends[heads < ends] - 1] = _EXHAUSTED
    leaves = n_leaves + np.repeat(np.arange(len(run_offsets) - 1), np.diff(run_offsets))

    losers = np.zeros(heads.shape, np.int64)
    loser_lcp = np.zeros(heads.shape, np.int32)
    winners, winner_lcp = heads, np.where(heads < ends, 0, _EXHAUSTED).astype(np.int32)
    while half := len(winners) // 2:
        sides = (
            arr[side::2].ravel() for side in (0, 1) for arr in (winners, winner_lcp)
        )
        winners, winner_lcp, *loser_state = (
            arr.reshape(half, -1) for arr in comparator.play(*sides)
        )
        losers[half : 2 * half], loser_lcp[half : 2 * half] = loser_state

    order, merged_lcp = np.empty((2, len(strings)), np.int64)
    winners, winner_lcp, lane_ids = winners[0], winner_lcp[0], np.arange(len(lanes))
    losers = losers.ravel()
    loser_lcp = loser_lcp.ravel()
    for step, n_active in enumerate(
        np.searchsorted(-sizes[lanes], -np.arange(sizes.max()))
    ):
        winners, pos = winners[:n_active], output_offsets[:n_active] + step
        order[pos], merged_lcp[pos] = winners, winner_lcp[:n_active]
        leaf, winners, winner_lcp = leaves[winners], winners + 1, next_lcp[winners]
        for level in range(1, n_leaves.bit_length()):
            node = (leaf >> level) * len(lane_ids) + lane_ids[:n_active]
            result = comparator.play(winners, winner_lcp, losers[node], loser_lcp[node])
            winners, winner_lcp, losers[node], loser_lcp[node] = result
    lane_starts = output_offsets[(output_offsets > 0) & (sizes[lanes] > 0)]
    merged_lcp[lane_starts] = comparator.mismatch(
        order[lane_starts - 1], order[lane_starts], merged_lcp[lane_starts]
    )
    return order, merged_lcp
