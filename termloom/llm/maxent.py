"""A hashed maximum-entropy model of symbol sequences, with a class-factored softmax.

Symbols are numbered by descending frequency and form the leaves of a tree (hierarchical softmax):
the model predicts the frequency class, then successively smaller subtrees. At each step, every
history feature adds one row of a hashed weight table to the unigram log probabilities. Nothing is
stored per symbol, so the model size is independent of the vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from termloom.llm.batches import run_start_mask, sizes_to_offsets

_WIDTH_BITS = 3
WIDTH = 1 << _WIDTH_BITS  # branching factor of the tree
END = 0  # end-of-sequence symbol; also pads the history at the start of a sequence

# Subtree depth per frequency class. Classes of rarer symbols are deeper and hold more symbols.
_DEPTHS = np.array([1, 2, 3, 4, 5, 6, 7, 13])
_FIRST_SYMBOLS = sizes_to_offsets(WIDTH**_DEPTHS)

# Lookback distances per feature: bigram, trigram and skip bigram.
FEATURES = ((1,), (1, 2), (2,))
REACH = max(map(max, FEATURES))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_BATCH_SIZE = 1 << 15
_CACHE_LINE_BYTES = 64
_LEARNING_RATE = 0.5
# Pseudo-count of observations that agree with the model; damps updates for rare features.
_DAMPING = 4.0


def build_history(tokens: np.ndarray) -> np.ndarray:
    """Return a matrix whose row d is the tokens lagged by d + 1, `END`-padded per sequence."""
    history = np.empty((REACH, len(tokens)), tokens.dtype)
    past_boundary = np.zeros(len(tokens), bool)
    for distance in range(1, REACH + 1):
        lagged = np.pad(tokens, (distance, 0), constant_values=END)[: len(tokens)]
        past_boundary |= lagged == END
        history[distance - 1] = np.where(past_boundary, END, lagged)
    return history


def gradient_step(observed: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return the update for each weight: its gradient scaled by an estimate of its curvature."""
    return (
        _LEARNING_RATE * (observed - expected) / ((observed + expected) / 2 + _DAMPING)
    )


def _context_key(history: np.ndarray, distances: Sequence[int]) -> np.ndarray:
    key = np.ones(history.shape[1], np.uint64)
    for distance in distances:
        key += history[distance - 1].astype(np.uint64)
        key *= _HASH_MULTIPLIER
        key ^= key >> 29
    return key


def _aligned_zeros(size: int, dtype: type) -> np.ndarray:
    """Allocate cache-line-aligned zeros, so that no row of `WIDTH` values spans two lines."""
    n_bytes = size * np.dtype(dtype).itemsize
    buffer = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return buffer[-buffer.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes].view(dtype)


@dataclass(frozen=True)
class _Events:
    """Tokens sorted by symbol, with adjacent duplicates of (symbol, history) merged into one event.

    Sorting makes the events of a tree node contiguous, so its weights stay in the CPU cache.
    """

    symbols: np.ndarray
    history: np.ndarray
    counts: np.ndarray
    tokens: np.ndarray  # original token positions, concatenated in event order

    @classmethod
    def of(cls, symbols: np.ndarray, history: np.ndarray | None) -> _Events:
        history = build_history(symbols) if history is None else history
        # A history hash fills the sort key's low bits. It only serves to cluster duplicates.
        symbol_bits = int(_FIRST_SYMBOLS[-1]).bit_length()
        tie_breakers = _context_key(history, range(1, REACH + 1)) >> symbol_bits
        order = np.argsort(symbols.astype(np.uint64) << 64 - symbol_bits | tie_breakers)
        symbols, history = symbols[order].astype(np.int64), history.take(order, axis=1)
        run_starts = np.flatnonzero(
            np.any([run_start_mask(row) for row in (symbols, *history)], axis=0)
        )
        counts = np.diff(run_starts, append=len(order))
        return cls(symbols[run_starts], history.take(run_starts, axis=1), counts, order)


@dataclass(frozen=True)
class Unigram:
    """Unigram branch probabilities of the tree, built from run-length-encoded symbol masses.

    A node contained in a single run is uniform, so only nodes at run boundaries are stored.
    """

    run_starts: np.ndarray  # the last entry is the total number of symbols
    classes: np.ndarray
    nodes: (
        np.ndarray
    )  # indexed by [height - 1, run]; the last row of each height is uniform

    @classmethod
    def of(cls, masses: np.ndarray, repeats: np.ndarray) -> Unigram:
        starts = sizes_to_offsets(repeats)
        cumulative_mass = np.append(0.0, np.cumsum(masses * repeats))

        def compute_branch_probs(edges: np.ndarray) -> np.ndarray:
            branch_mass = np.diff(np.interp(edges, starts, cumulative_mass)).clip(0)
            return branch_mass / np.maximum(
                branch_mass.sum(axis=-1, keepdims=True), masses.min() / 2
            )

        classes = np.searchsorted(_FIRST_SYMBOLS, starts, side="right") - 1
        shape = _DEPTHS[classes[-1]], len(starts) + 1, WIDTH
        nodes = np.full(shape, 1 / WIDTH, np.float32)
        for level, rows in enumerate(nodes):
            node_starts = starts - (starts - _FIRST_SYMBOLS[classes]) % WIDTH ** (
                level + 1
            )
            rows[:-1] = compute_branch_probs(
                node_starts[:, None] + WIDTH**level * np.arange(WIDTH + 1)
            )
        return cls(
            starts, compute_branch_probs(_FIRST_SYMBOLS).astype(np.float32), nodes
        )

    def paths(
        self, symbols: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (node ids, chosen branches, branch probabilities) per step for ascending symbols.

        Rarer symbols have longer paths, so a step with n nodes applies to the last n symbols.
        """
        classes, runs = (
            np.arange(len(starts) - 1).repeat(np.diff(symbols.searchsorted(starts)))
            for starts in (_FIRST_SYMBOLS, self.run_starts)
        )
        yield np.zeros_like(classes), classes, np.tile(self.classes, (len(symbols), 1))
        depths = _DEPTHS[classes]
        class_offsets = symbols - _FIRST_SYMBOLS[classes]
        run_offsets = symbols - self.run_starts[runs]
        run_remaining = self.run_starts[runs + 1] - symbols
        for level in range(depths[-1]):
            active = slice(depths.searchsorted(level, "right"), None)
            size = WIDTH ** (level + 1)
            offsets = class_offsets[active] & size - 1
            run = runs[active]
            rows = np.select(
                [run_remaining[active] < size - offsets, run_offsets[active] < offsets],
                [run + 1, run],
                -1,
            )
            nodes = (symbols[active] - offsets) * _DEPTHS[-1] + level + 1
            yield nodes, offsets >> _WIDTH_BITS * level, self.nodes[level].take(
                rows, axis=0
            )


@dataclass(frozen=True)
class MaxEnt:
    """A maximum-entropy model with a unigram `bias` and 2 ** `hash_bits` weight rows per feature.

    Methods take symbols and a `history` matrix with one column of preceding tokens per symbol.
    If omitted, the history is derived by treating the symbols as concatenated sequences. Do not
    modify the weights in place once the model is in use; create a new model instead.
    """

    bias: Unigram
    weights: np.ndarray
    hash_bits: int

    @classmethod
    def unigram(
        cls, masses: np.ndarray, hash_bits: int, repeats: np.ndarray | int = 1
    ) -> MaxEnt:
        """Create an untrained model. Each of `masses` applies to `repeats` consecutive symbols."""
        bias = Unigram.of(masses, np.broadcast_to(repeats, len(masses)))
        return cls(
            bias, np.zeros((len(FEATURES) << hash_bits, WIDTH), np.float32), hash_bits
        )

    @cached_property
    def _factors(self) -> np.ndarray:
        """Precomputed exp(weights), so that odds are products and need no per-event exp."""
        factors = _aligned_zeros(self.weights.size, np.float32).reshape(
            self.weights.shape
        )
        return np.exp(self.weights, out=factors)

    def _steps(self, events: _Events) -> Iterator[tuple]:
        """Yield (event slice, weight rows, chosen branches, branch odds) per batch and step."""
        table_offsets = (
            np.arange(len(FEATURES), dtype=np.uint64)[:, None] << self.hash_bits
        )
        for start in range(0, len(events.symbols), _BATCH_SIZE):
            end = min(start + _BATCH_SIZE, len(events.symbols))
            keys = np.stack(
                [_context_key(events.history[:, start:end], f) for f in FEATURES]
            )
            for nodes, branches, odds in self.bias.paths(events.symbols[start:end]):
                rows = keys[:, -len(nodes) :] ^ nodes.view(np.uint64) * _HASH_MULTIPLIER
                rows *= _HASH_MULTIPLIER
                rows >>= 64 - self.hash_bits
                rows += table_offsets
                rows = rows.view(np.int64)
                for feature_rows in rows:
                    odds *= self._factors.take(feature_rows, axis=0)
                yield slice(end - len(nodes), end), rows, branches, odds

    def log10_probabilities(
        self, symbols: np.ndarray, history: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the log10 probability of each symbol given its history."""
        events = _Events.of(symbols, history)
        ones = np.ones(WIDTH, np.float32)
        log_probs = np.zeros(len(events.symbols))
        row_offsets = np.arange(_BATCH_SIZE) * WIDTH
        for active, _, branches, odds in self._steps(events):
            log_probs[active] += np.log10(
                odds.take(row_offsets[: len(odds)] + branches) / (odds @ ones)
            )
        result = np.empty(len(symbols))
        result[events.tokens] = log_probs.repeat(events.counts)
        return result

    def no_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return zeroed (observed, expected) accumulators for `add_statistics`."""
        size = self.weights.size
        return _aligned_zeros(size, np.uint32), _aligned_zeros(size, np.float64)

    def add_statistics(
        self,
        symbols: np.ndarray,
        totals: Sequence[np.ndarray],
        history: np.ndarray | None = None,
    ) -> None:
        """Add each weight's observed and expected counts to `totals` in place.

        Expected counts are float64. Observed minus expected is the gradient of the log-likelihood.
        """
        events, (observed, expected) = _Events.of(symbols, history), totals
        # View the probabilities as complex numbers to scatter-add two at a time.
        expected_pairs = expected.view(np.complex128)
        ones = np.ones(WIDTH, np.float32)
        for active, rows, branches, odds in self._steps(events):
            counts = events.counts[active].astype(observed.dtype)
            increments = odds.view(np.complex64).T.astype(np.complex128, order="C")
            increments.view(np.float64)[...] *= (counts / (odds @ ones)).repeat(2)
            for pair_offsets in rows * (WIDTH // 2):
                np.add.at(observed, 2 * pair_offsets + branches, counts)
                for column, increment in enumerate(increments):
                    np.add.at(expected_pairs[column:], pair_offsets, increment)
