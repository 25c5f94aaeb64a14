"""The LDA expectation step (E-step) for one Arrow batch of `(indices, tfidf)` rows.

Early in training, a document takes hundreds of iterations to converge, and a few take thousands.
Documents are therefore updated in groups that fit the CPU cache, and each converged document is
replaced by the next pending one. Convergence and padding are determined per document, so no
result depends on the other rows.
"""

from __future__ import annotations

import math
from functools import cache
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from termloom.operators.topics.inference import digamma, exp_digamma
from termloom.runtime import arrow

# Convergence threshold for the mean absolute change in a document's topic masses per iteration.
TOLERANCE = 1e-3

# Maximum array elements in all active blocks, and in one block. Every iteration reads them twice.
_GROUP_CELLS, _BLOCK_CELLS = 1 << 18, 3 << 16
# Approximate cost, in iterations, of finding and replacing converged documents.
_REPLACING_STEPS = 1
_CACHE_LINE_BYTES = 64
# Prevents a document with near-zero weight from underflowing in all topics at once.
_MIN_WEIGHT = 1e-100

# Masses that differ only in these low bits share a polynomial: 1024 segments per power of two.
_PIECE_BITS, _PIECE_DEGREE = 42, 3
# Below the first segment only `_MIN_WEIGHT` remains, and no document's mass reaches the last.
_FIRST_PIECE, _LAST_PIECE = np.array([2.0**-10, 2.0**50]).view(np.int64) >> _PIECE_BITS


def _mllib_digamma_error(x: np.ndarray) -> np.ndarray:
    """Return the underestimate (at most 3e-9) in MLlib's digamma, whose series starts at 49."""
    square = np.square(np.maximum(x, x - np.floor(x) + 49.0))
    return (1 / 60) / (square * square)


def mllib_digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma with MLlib's error, which the first pass amplifies by a factor of 10,000."""
    return digamma(x) - _mllib_digamma_error(x)


def _mllib_exp_digamma(masses: np.ndarray) -> np.ndarray:
    return exp_digamma(masses) * (1.0 - _mllib_digamma_error(masses)) + _MIN_WEIGHT


@cache
def _fit_exp_digamma_polynomials() -> np.ndarray:
    """Fit `_mllib_exp_digamma` piecewise: one coefficient row per segment, highest degree first."""
    edges = (np.arange(_FIRST_PIECE, _LAST_PIECE + 1) << _PIECE_BITS).view(float)
    nodes = (np.polynomial.chebyshev.chebpts1(_PIECE_DEGREE + 1) + 1) / 2
    widths = np.diff(edges)
    unit_coeffs = np.linalg.solve(
        np.vander(nodes), _mllib_exp_digamma(edges[:-1] + np.outer(nodes, widths))
    )
    coeffs = unit_coeffs / np.vander(widths, len(nodes)).T
    # The fit is relative to each segment's start; shift the origin to 0 with Horner's scheme.
    for last in range(_PIECE_DEGREE, 0, -1):
        for i in range(last):
            coeffs[i + 1] -= coeffs[i] * edges[:-1]
    return np.ascontiguousarray(coeffs.T)


def _interpolate_exp_digamma(
    masses: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Approximate `_mllib_exp_digamma` of a vector by lookup, within `1e-14 * max(value, 1)`."""
    segments = masses.view(np.int64) >> _PIECE_BITS
    segments -= _FIRST_PIECE
    coeffs = _fit_exp_digamma_polynomials().take(segments, axis=0, mode="clip").T
    result = np.multiply(coeffs[0], masses, out)
    for i in range(1, _PIECE_DEGREE):
        result += coeffs[i]
        result *= masses
    return np.add(result, coeffs[-1], result)


def compute_term_weights(masses: np.ndarray) -> np.ndarray:
    """Return each term's geometric mean probability in each topic, one row per term."""
    return np.column_stack(
        [
            _mllib_exp_digamma(topic) / _mllib_exp_digamma(topic.sum())
            for topic in masses.T
        ]
    )


def _aligned_copy(numbers: np.ndarray) -> np.ndarray:
    """Return a cache-line-aligned copy, which nearly halves matrix multiplication time."""
    buffer = np.empty(numbers.nbytes + _CACHE_LINE_BYTES, np.uint8)
    copy = np.ndarray(
        numbers.shape, float, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES
    )
    copy[...] = numbers
    return copy


def _compact_rows(numbers: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Move the selected rows to the front in place, so they stay aligned and cached."""
    compacted = numbers[: len(rows)]
    compacted[...] = numbers[rows]
    return compacted


def _round_up_sizes(sizes: np.ndarray) -> np.ndarray:
    """Round lengths up to a multiple of 8, with at most eight widths per power of two."""
    granularity = 1 << np.maximum(np.frexp(sizes)[1] - 4, 3)
    return -(-sizes // granularity) * granularity


def estimate_working_cells(batch: pa.RecordBatch, n_topics: int) -> np.ndarray:
    """Estimate how many array elements `SettledDocuments` holds for each document in a batch."""
    return 6 * arrow.lengths(batch["indices"]) + n_topics


class _DocumentBlock:
    """Documents padded to the same width, each with one row of `terms` and `tfidf`.

    `seated` indexes the active documents and `waiting` the pending ones. Once a document converges,
    its row of `ratios` holds each TF-IDF value divided by the term's fitted weight.
    """

    def __init__(
        self,
        doc_indices: np.ndarray,
        terms: np.ndarray,
        tfidf: np.ndarray,
        topics: np.ndarray,
    ) -> None:
        self.members = doc_indices
        self.terms = terms
        self._topics = topics
        self._all_amounts = tfidf[:, None]
        self.ratios = np.empty_like(self._all_amounts)
        self._cells_each = terms.shape[1] * (topics.shape[1] + 2)
        n_slots = max(1, _BLOCK_CELLS // self._cells_each)
        self.seated, self.waiting = np.split(np.arange(len(doc_indices)), [n_slots])
        self._amounts, self._table = map(_aligned_copy, self._load(self.seated))
        self._fit = _aligned_copy(self._amounts)

    @property
    def cells(self) -> int:
        return len(self.seated) * self._cells_each

    def _load(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self._all_amounts[rows], self._topics.take(
            self.terms[rows], axis=0
        ).swapaxes(1, 2)

    def gains(self, topic_weights: np.ndarray, out: np.ndarray) -> None:
        """Write active documents' expected topic counts, divided by `topic_weights`, to `out`."""
        ratios = np.divide(
            self._amounts, np.matmul(topic_weights, self._table, self._fit), self._fit
        )
        np.matmul(ratios, self._table.swapaxes(1, 2), out)

    def release(self, slots: np.ndarray, topic_weights: np.ndarray) -> None:
        """Store the ratios of converged documents, then refill or remove their slots."""
        self.ratios[self.seated[slots]] = self._amounts[slots] / (
            topic_weights[slots] @ self._table[slots]
        )
        next_rows, self.waiting = self.waiting[: len(slots)], self.waiting[len(slots) :]
        reused_slots = slots[: len(next_rows)]
        unused_slots = slots[len(next_rows) :]
        if len(reused_slots):
            self.seated[reused_slots] = next_rows
            self._amounts[reused_slots], self._table[reused_slots] = self._load(
                next_rows
            )
        if len(unused_slots):
            active_slots = np.delete(np.arange(len(self.seated)), unused_slots)
            self.seated, self._fit = (
                self.seated[active_slots],
                self._fit[: len(active_slots)],
            )
            self._amounts, self._table = _compact_rows(
                self._amounts, active_slots
            ), _compact_rows(self._table, active_slots)


class SettledDocuments:
    """A batch of documents with their converged topic `masses` (Dirichlet parameters).

    `topics` comes from `compute_term_weights`. The `weighted` mask marks documents with a positive
    TF-IDF value; all others are skipped.
    """

    def __init__(
        self, batch: pa.RecordBatch, topics: np.ndarray, prior: np.ndarray
    ) -> None:
        self._topics, self._prior = topics, prior
        self._indices = arrow.values(batch["indices"]).astype(np.intp)
        self._amounts = arrow.values(batch["tfidf"])
        self._sizes = arrow.lengths(batch["tfidf"])
        self._starts, widths = np.cumsum(self._sizes) - self._sizes, _round_up_sizes(
            self._sizes
        )
        self.masses = np.ones((len(batch), len(prior)))
        self.weighted = self._sizes > 0
        max_tfidf = np.maximum.reduceat(self._amounts, self._starts[self.weighted])
        self.weighted[self._sizes > 0] = max_tfidf > 0

        # Long documents need the most iterations, so start them first to avoid stragglers.
        self._blocks, active_blocks, self._stretch = [], [], 2 * _REPLACING_STEPS
        for width in np.unique(widths[self.weighted])[::-1]:
            block = self._block(
                np.flatnonzero(self.weighted & (widths == width)), width
            )
            while (
                active_blocks
                and sum(other.cells for other in active_blocks) + block.cells
                > _GROUP_CELLS
            ):
                active_blocks = self._advance(active_blocks)
            self._blocks.append(block)
            active_blocks.append(block)
            while len(block.waiting):
                active_blocks = self._advance(active_blocks)
        while active_blocks:
            active_blocks = self._advance(active_blocks)

    def _block(self, doc_indices: np.ndarray, width: int) -> _DocumentBlock:
        positions = np.arange(width)
        valid_mask = positions < self._sizes[doc_indices, None]
        flat_indices = self._starts[doc_indices, None] + positions * valid_mask
        tfidf = self._amounts.take(flat_indices) * valid_mask
        return _DocumentBlock(
            doc_indices, self._indices.take(flat_indices), tfidf, self._topics
        )

    def _course(
        self, block_slices: list[tuple[_DocumentBlock, slice]], start: np.ndarray
    ) -> np.ndarray:
        """Return active documents' masses at the start and after each of `_stretch` iterations."""
        history = np.empty((self._stretch + 1, start.size))
        history[0] = start.ravel()
        topic_weights, multipliers = np.empty_like(start), np.empty_like(start)
        operands = [
            (block, topic_weights[rows, None], multipliers[rows, None])
            for block, rows in block_slices
        ]
        topic_weights, multipliers, prior = (
            topic_weights.ravel(),
            multipliers.ravel(),
            np.tile(self._prior, len(start)),
        )
        for current, updated in pairwise(history):
            _interpolate_exp_digamma(current, topic_weights)
            # Reverse the order: the last blocks of the previous iteration are still cached.
            operands.reverse()
            for block, block_weights, block_multipliers in operands:
                block.gains(block_weights, block_multipliers)
            np.add(prior, np.multiply(topic_weights, multipliers, multipliers), updated)
        return history.reshape(-1, *start.shape)

    def _advance(self, active_blocks: list[_DocumentBlock]) -> list[_DocumentBlock]:
        """Run `_stretch` iterations, replace converged documents and return unfinished blocks."""
        doc_indices = np.concatenate(
            [block.members[block.seated] for block in active_blocks]
        )
        offsets = accumulate((len(block.seated) for block in active_blocks), initial=0)
        block_slices = [
            (block, slice(*bounds))
            for block, bounds in zip(active_blocks, pairwise(offsets))
        ]
        history = self._course(block_slices, self.masses[doc_indices])
        deltas = history[1:] - history[:-1]
        total_change = np.einsum("sdk->sd", np.abs(deltas, deltas))
        above_tolerance = total_change > TOLERANCE * len(self._prior)
        converged = ~above_tolerance.all(axis=0)
        last_iteration = np.where(
            converged, above_tolerance.argmin(axis=0) + 1, self._stretch
        )
        self.masses[doc_indices] = masses = history[
            last_iteration, np.arange(len(doc_indices))
        ]
        topic_weights = _interpolate_exp_digamma(masses.ravel()).reshape(
            len(doc_indices), 1, -1
        )
        for block, rows in block_slices:
            (slots,) = converged[rows].nonzero()
            if len(slots):
                block.release(slots, topic_weights[rows])
        # This check interval balances iterations wasted after convergence against replacement cost.
        expected_iterations = (
            self._stretch * len(doc_indices) / max(np.count_nonzero(converged), 0.25)
        )
        self._stretch = min(
            round(math.sqrt(2 * _REPLACING_STEPS * expected_iterations)),
            2 * self._stretch,
        )
        return [block for block in active_blocks if len(block.seated)]

    def mixtures(self) -> np.ndarray:
        """Return each document's topic proportions, or zeros if it has no TF-IDF weight."""
        return (
            self.masses
            / self.masses.sum(axis=1, keepdims=True)
            * self.weighted[:, None]
        )

    def expected_counts(self) -> np.ndarray:
        """Return the expected TF-IDF weight assigned to each topic, one row per term."""
        counts = np.zeros(self._topics.shape[::-1])
        for topic_counts, topic_weights in zip(
            counts, _mllib_exp_digamma(self.masses).T
        ):
            for block in self._blocks:
                contributions = np.repeat(
                    topic_weights[block.members], block.terms.shape[1]
                )
                contributions *= block.ratios.ravel()
                np.add.at(topic_counts, block.terms.ravel(), contributions)
        return counts.T * self._topics

    def log_shares(self) -> np.ndarray:
        """Return each topic's expected log proportion, summed over the `weighted` documents."""
        masses = self.masses[self.weighted]
        return (mllib_digamma(masses) - mllib_digamma(masses.sum(axis=1))[:, None]).sum(
            axis=0
        )
