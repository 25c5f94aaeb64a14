"""Sorted runs of sampled suffixes, and their front coding.

A window is a substring of the minimum duplicate length. Mod-minimizer sampling (Groot Koerkamp and
Pibiri, 2024) selects an anchor in each window based only on its content, so identical windows have
the same anchor. Adjacent windows usually share an anchor, so sorting only the suffixes that start
at anchors (about one in fifteen) is enough to find every duplicate.

Each suffix is truncated at the end of the last window that selected its anchor. It is followed by
its lead (the bytes of its first window before the anchor) and a non-zero lead-length marker byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from termloom.llm import loser_tree
from termloom.llm.batches import run_start_mask, sizes_to_offsets, concat_ranges

MIN_WINDOW = 16

_GRAM_BYTES, _MOST_OFFSETS = 5, 100
# Trailing marker for a single-window suffix that is partitioned by a hash of the full window.
_WHOLE = 255
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 17
_ZSTD_LEVEL = 3


def _hash_rows(rows: np.ndarray) -> np.ndarray:
    """Return a non-negative hash of each row of a byte matrix."""
    hashes = np.zeros(len(rows), np.uint64)
    for word in np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).view("<u8").T:
        hashes = (hashes ^ word) * _HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return (hashes * _HASH_MULTIPLIER >> 8).view(np.int64)


def _common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    np.not_equal(strings[1:], strings[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask that selects the first `lengths[i]` columns of row i."""
    return np.tri(width + 1, width, -1, bool).take(lengths, axis=0)


def pack(numbers: np.ndarray) -> bytes:
    """Byte-shuffle an integer matrix and compress it with Zstandard."""
    planes = np.ascontiguousarray(numbers, "<i8").view(np.uint8).T
    return zstandard.compress(planes.tobytes(), _ZSTD_LEVEL)


def unpack(packed: Sequence[bytes], n_columns: int) -> list[np.ndarray]:
    """Decode each buffer produced by `pack` into an integer matrix."""
    planes = (np.frombuffer(zstandard.decompress(data), np.uint8) for data in packed)
    return [buffer.reshape(8 * n_columns, -1).T.copy().view("<i8") for buffer in planes]


@dataclass(frozen=True)
class Run:
    """A batch of suffixes, with one (doc_id, variant, start) row in `places` per occurrence.

    Methods that find duplicate spans return them as (doc_id, variant, start, end) rows.
    """

    strings: np.ndarray  # One zero-padded row of bytes per suffix
    sizes: np.ndarray  # Length in bytes, excluding padding
    counts: np.ndarray  # Number of rows in `places` per suffix
    places: np.ndarray

    @classmethod
    def joined(cls, runs: Sequence[Run]) -> Run:
        parts = ((run.strings, run.sizes, run.counts, run.places) for run in runs)
        return cls(*map(np.concatenate, zip(*parts)))

    @cached_property
    def first_places(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)[:-1]

    def take(self, rows: np.ndarray) -> Run:
        occurrences = concat_ranges(self.first_places[rows], self.counts[rows])
        strings = self.strings.take(rows, axis=0)
        locations = self.places.take(occurrences, axis=0)
        return Run(strings, self.sizes[rows], self.counts[rows], locations)

    def sort(self) -> SortedRun:
        ordered = self.take(np.argsort(loser_tree.to_sort_keys(self.strings)))
        return SortedRun(ordered, _common_prefix_lengths(ordered.strings))

    def front_coded(
        self, slots: np.ndarray
    ) -> Iterator[tuple[int, bytes, bytes, bytes]]:
        """Partition a sorted run by `slots` and front-code each segment to omit shared prefixes."""
        order = np.argsort(slots, kind="stable")
        compress = zstandard.ZstdCompressor(_ZSTD_LEVEL).compress
        width = self.strings.shape[1]
        for rows in np.split(order, np.flatnonzero(run_start_mask(slots[order])))[1:]:
            segment = self.take(rows)
            lcp = _common_prefix_lengths(segment.strings)
            tails = segment.strings[
                _prefix_mask(segment.sizes, width) > _prefix_mask(lcp, width)
            ]
            headers = np.column_stack([lcp, segment.sizes, segment.counts])
            yield int(slots[rows[0]]), compress(tails), pack(headers), pack(
                segment.places
            )


@dataclass(frozen=True)
class SortedRun:
    """A sorted run and its longest common prefix (LCP) array."""

    run: Run
    shared: np.ndarray

    @classmethod
    def merged(
        cls, segments: Sequence[tuple[bytes, bytes, bytes]], width: int
    ) -> SortedRun:
        """Merge front-coded segments with loser trees, reusing the encoded LCP lengths."""
        tails, headers, locations = zip(*segments)
        headers = unpack(headers, 3)
        lcp, sizes, counts = np.concatenate(headers).T
        strings = np.zeros((len(sizes), width), np.uint8)
        offsets = sizes_to_offsets([*map(len, headers)])
        for tail, rows in zip(tails, map(slice, offsets, offsets[1:])):
            tail_mask = _prefix_mask(sizes[rows], width) > _prefix_mask(
                lcp[rows], width
            )
            strings[rows][tail_mask] = np.frombuffer(
                zstandard.decompress(tail), np.uint8
            )
        targets = np.arange(len(sizes))
        for column in range(lcp.max()):
            targets = targets[lcp[targets] > column]
            sources = np.maximum.accumulate(
                (targets - 1) * run_start_mask(targets - np.arange(len(targets)))
            )
            strings[targets, column] = strings[sources, column]
        order, lcp = loser_tree.merge(strings, lcp, offsets)
        combined = Run(strings, sizes, counts, np.concatenate(unpack(locations, 3)))
        return cls(combined.take(order), lcp)

    def collapsed(self) -> tuple[SortedRun, np.ndarray]:
        """Deduplicate suffixes, keeping the lowest doc_id. Also return spans in later documents."""
        run = self.run
        is_first = self.shared < self.run.sizes
        suffix_ids = (np.cumsum(is_first) - 1).repeat(run.counts)
        doc_ids = run.places[:, 0]
        min_doc_ids = np.minimum.reduceat(doc_ids, run.first_places[is_first])
        is_dup = doc_ids > min_doc_ids[suffix_ids]
        sizes = run.sizes[is_first]
        ends = run.places[is_dup, 2] + sizes[suffix_ids[is_dup]] - 1
        deduped = Run(
            run.strings[is_first],
            sizes,
            np.bincount(suffix_ids[~is_dup]),
            run.places[~is_dup],
        )
        return SortedRun(deduped, self.shared[is_first]), np.column_stack(
            [run.places[is_dup], ends]
        )

    def partial_repeats(self, sampler: Sampler) -> np.ndarray:
        """Find spans a deduplicated suffix shares with a different suffix in an earlier document.

        Two windows starting `offset` bytes before their anchors match if the last `offset` bytes of
        their leads match and the rest is a common prefix of both suffixes, so they sort together.
        """
        max_lcp = np.maximum(self.shared, np.append(self.shared[1:], 0))
        candidates = np.flatnonzero(max_lcp >= sampler.anchor_bytes)
        run = self.run.take(candidates)
        lcp = self.shared[candidates]
        max_lcp = max_lcp[candidates]
        doc_ids = run.places[run.first_places, 0]
        markers = run.strings[np.arange(len(candidates)), run.sizes - 1].astype(
            np.int64
        )
        lead_sizes = np.where(markers == _WHOLE, 0, markers - 1)
        max_lcp = np.minimum(max_lcp, run.sizes - 1 - lead_sizes)
        starts, ends = np.zeros((2, len(candidates)), np.int64)
        for offset in range(sampler.n_offsets):
            required_lcp = sampler.window - offset
            rows = np.flatnonzero((lead_sizes >= offset) & (max_lcp >= required_lcp))
            block_ids = np.cumsum(lcp < required_lcp)[rows, None].view(np.uint8)
            lead_bytes = run.strings[
                rows[:, None], run.sizes[rows, None] - 2 - np.arange(offset)
            ]
            keys = loser_tree.to_sort_keys(np.hstack([block_ids, lead_bytes]))
            _, first_idx, window_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
            min_doc_ids = doc_ids[rows[first_idx]]
            np.minimum.at(min_doc_ids, window_ids, doc_ids[rows])
            duplicates = rows[doc_ids[rows] > min_doc_ids[window_ids]]
            # All windows of a suffix cover its anchor, so its duplicate windows form a single span.
            starts[duplicates] = lead_sizes[duplicates] - offset
            ends[duplicates] = np.maximum(
                ends[duplicates], lead_sizes[duplicates] + required_lcp
            )
        spans = run.places[:, 2:] + np.column_stack([starts, ends]).repeat(
            run.counts, axis=0
        )
        return np.hstack([run.places[:, :2], spans])[(ends > 0).repeat(run.counts)]


@dataclass(frozen=True)
class Sampler:
    """Samples the suffixes needed to detect every duplicate substring of `window` bytes.

    `crowded` is a sorted array of hot anchor hashes. Each window with a hot anchor gets its own
    suffix. These suffixes need not be co-located, which avoids partition skew. The hash space
    is split across `n_waves` samplers, and `wave` is the index of this one.
    """

    window: int
    crowded: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))
    wave: int = 0
    n_waves: int = 1

    @property
    def n_offsets(self) -> int:
        """The number of possible anchor start positions in a window."""
        return min((self.window - _GRAM_BYTES + 1) // 2, _MOST_OFFSETS)

    @property
    def anchor_bytes(self) -> int:
        return self.window - self.n_offsets + 1

    @property
    def width(self) -> int:
        return self.window + self.n_offsets

    @property
    def density(self) -> float:
        """The expected number of suffixes per byte of text."""
        return 3 / (2 * self.n_offsets + 1) / self.n_waves

    def addresses(self, run: Run) -> np.ndarray:
        """Return partitioning hashes, which are equal for suffixes that could share a window."""
        hashes = _hash_rows(run.strings[:, : self.anchor_bytes])
        is_hot = run.strings[np.arange(len(hashes)), run.sizes - 1] == _WHOLE
        hashes[is_hot] = _hash_rows(run.strings[is_hot, : self.window])
        return hashes

    def _anchors(self, text: np.ndarray, n_windows: int) -> np.ndarray:
        """Return each window's start plus its minimum-hash n-gram's offset modulo `n_offsets`."""
        span = 2 * self.n_offsets
        positions = np.arange(n_windows + 2 * self.n_offsets)
        ngrams = (
            np.ndarray(len(positions), "<u8", text, strides=1) << 64 - 8 * _GRAM_BYTES
        )
        minima = (ngrams * _HASH_MULTIPLIER >> 32 << 32) | positions.view(np.uint64)
        covered = 1
        while step := min(covered, span - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered = covered + step
        anchors = (minima[:n_windows] & 0xFFFFFFFF).view(np.int64)
        return anchors - self.n_offsets * (
            anchors - positions[:n_windows] >= self.n_offsets
        )

    def _chunk(self, text: np.ndarray, is_window: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (strings, sizes, starts) for the suffixes of a text padded on both sides."""
        width = self.width
        rows = sliding_window_view(text, self.width)
        anchors = np.where(is_window, self._anchors(text[width:], len(is_window)), -1)
        starts = np.flatnonzero(run_start_mask(anchors))
        n_windows = np.diff(starts, append=len(anchors))
        anchors = anchors[starts]
        is_hot = np.zeros(len(starts), bool)
        if len(self.crowded):
            hashes = _hash_rows(rows[anchors + width, : self.anchor_bytes])
            is_hot = (
                self.crowded.take(self.crowded.searchsorted(hashes), mode="clip")
                == hashes
            )
        n_suffixes = np.where(is_hot, n_windows, 1) * (anchors >= 0)
        starts = concat_ranges(starts, n_suffixes)
        is_hot = is_hot.repeat(n_suffixes)
        lead_sizes = np.where(is_hot, 0, anchors.repeat(n_suffixes) - starts)
        sizes = self.window + np.where(is_hot, 1, n_windows.repeat(n_suffixes))

        strings = rows[starts + lead_sizes + width]
        suffix_sizes = sizes - 1 - lead_sizes
        np.copyto(
            strings,
            rows[starts - suffix_sizes + width],
            where=~_prefix_mask(suffix_sizes, width),
        )
        strings *= _prefix_mask(sizes, width)
        strings[np.arange(len(sizes)), sizes - 1] = np.where(
            is_hot, _WHOLE, lead_sizes + 1
        )
        return strings, sizes, starts

    def suffixes(
        self, data: bytes, bounds: np.ndarray, doc_keys: np.ndarray
    ) -> Iterator[Run]:
        """Yield small unsorted runs for the texts between `bounds`, keyed by (doc_id, variant)."""
        text = np.pad(np.frombuffer(data, np.uint8), 2 * self.width)[self.width :]
        n_windows = np.maximum(np.diff(bounds) - self.window + 1, 0)
        run_lengths = np.column_stack([n_windows, np.diff(bounds) - n_windows]).ravel()
        is_window = np.tile([True, False], len(n_windows)).repeat(run_lengths)
        for offset in range(0, len(data), _CHUNK_BYTES):
            chunk = text[offset:], is_window[offset : offset + _CHUNK_BYTES]
            strings, sizes, starts = self._chunk(*chunk)
            doc_idx = bounds.searchsorted(offset + starts, "right") - 1
            locations = np.column_stack(
                [doc_keys[doc_idx], offset + starts - bounds[doc_idx]]
            )
            run = Run(strings, sizes, np.ones(len(sizes), np.int64), locations)
            yield run.take(
                np.flatnonzero((self.addresses(run) >> 40) % self.n_waves == self.wave)
            )
