"""Word shingles, MinHash signatures and odd sketches (parity bitmaps of the signatures)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from termloom.llm.words import Words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 512
# A pair at the threshold is rejected only if underestimated by this many standard deviations.
_SKETCH_DEVIATIONS = 5


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit integers."""
    values = (values ^ values >> 32) * _HASH_MULTIPLIER
    values = (values ^ values >> 29) * _HASH_MULTIPLIER
    return values ^ values >> 32


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@dataclass(frozen=True)
class Sketcher:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    With the defaults, LSH banding misses a pair exactly at the threshold once in 400,000 times.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 48
    band_samples: int = 5
    sketch_bits: int = 1024

    @property
    def n_samples(self) -> int:
        return self.bands * self.band_samples

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return sorted, distinct 64-bit shingle hashes per text. A short text has one shingle."""
        words = Words.of(texts)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )
        # Zero-pad each text so that a short text still forms one full shingle.
        pad_width = self.shingle_words - 1
        padded = np.insert(hashes[words.ids], words.offsets[1:].repeat(pad_width), 0)
        shingles = np.zeros(max(0, len(padded) - pad_width), np.uint64)
        for shift in range(self.shingle_words):
            shingles *= _HASH_MULTIPLIER
            shingles += padded[shift : shift + len(shingles)]
        shingles = _mix64(shingles)
        starts = words.offsets[:-1] + pad_width * np.arange(len(texts))
        sizes = np.maximum(words.counts - pad_width, words.counts > 0)
        return [
            _distinct(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        ]

    def samples(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return each set's MinHash signature, mixing each minimum with its hash function's id."""
        hash_ids = np.arange(1, self.n_samples + 1, dtype=np.uint64)
        multipliers = _mix64(hash_ids).astype(np.uint32) | 1
        min_hashes = np.full((len(shingle_sets), self.n_samples), 2**32 - 1, np.uint32)
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32) | 1
                )
                np.minimum(
                    row, np.multiply.outer(multipliers, batch).min(axis=1), out=row
                )
        return _mix64(hash_ids << 32 | min_hashes)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per band. Keys match when all of the band's MinHash values match."""
        return (
            signatures.reshape(-1, self.bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build bitmaps where each MinHash value flips a bit, so shared values cancel under XOR."""
        sketches = np.zeros((len(signatures), -(-self.sketch_bits // 64)), np.int64)
        bits = (signatures % self.sketch_bits).astype(np.int64)
        np.bitwise_xor.at(
            sketches, (np.arange(len(signatures))[:, None], bits >> 6), 1 << (bits & 63)
        )
        return sketches

    def estimate(self, sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from the Hamming distance between odd sketches."""
        hamming_distance = np.bitwise_count((sketches ^ other).view(np.uint64)).sum(
            axis=-1
        )
        unsaturated = np.maximum(1 - 2 * hamming_distance / self.sketch_bits, 1e-9)
        return 1 + self.sketch_bits / (4 * self.n_samples) * np.log(unsaturated)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to proceed to exact verification."""
        threshold = self.min_percent / 100
        k = self.n_samples
        bits = self.sketch_bits
        load = 8 * k * (1 - threshold) / bits
        collision_variance = bits * (math.expm1(load) - load) / (4 * k) ** 2
        return threshold - _SKETCH_DEVIATIONS * math.sqrt(
            threshold * (1 - threshold) / k + collision_variance
        )

    def confirms(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two non-empty sets meets the threshold."""
        intersection_size = np.count_nonzero(
            a.take(a.searchsorted(b), mode="clip") == b
        )
        return 100 * intersection_size >= self.min_percent * (
            len(a) + len(b) - intersection_size
        )
