"""Binary codes for unit vectors using iterative quantisation (ITQ) and multi-index hashing."""

from __future__ import annotations

import logging
from dataclasses import dataclass

import numpy as np

logger = logging.getLogger(__name__)

_ROTATION_BITS = 64
_ITERATIONS = 30
_MAX_TABLES = 128
_TRIAL_PAIRS = 8192
_RADIUS_MISS_FRACTION = 0.2


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize rows of any magnitude in double precision. Zero vectors stay zero."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(
        np.sqrt((vectors * vectors).sum(axis=1, keepdims=True)), 1
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the rotation that minimizes the binary quantisation error of centred points.

    Alternates between taking signs and solving the orthogonal Procrustes problem.
    """
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.copysign(1, points @ rotation))
        rotation = u @ vt
    return rotation


def _make_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Generate pairs with similarity `cosine` by rotating sampled vectors towards other ones."""
    vectors, targets = sample[rng.integers(len(sample), size=(2, _TRIAL_PAIRS))]
    targets = targets + 0.01 * normalize_rows(rng.normal(size=targets.shape))
    orthogonal = normalize_rows(
        targets - vectors * (vectors * targets).sum(axis=1, keepdims=True)
    )
    return np.stack(
        [
            vectors,
            normalize_rows(cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal),
        ]
    )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack each row of bits into one or more 64-bit words."""
    padding = -bits.shape[1] % 64 if bits.shape[1] else 64
    return np.packbits(np.pad(bits, ((0, 0), (0, padding))), axis=1).view(np.int64)


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes that start with `n_tables` hash keys of `key_bits` bits.

    Similar vectors are expected to share a key and have a Hamming distance of at most `radius`.
    """

    mean: np.ndarray
    projection: np.ndarray
    key_bits: int = 0
    n_tables: int = 1
    radius: int = 0

    @classmethod
    def fit(
        cls, sample: np.ndarray, key_bits: int, cosine: float, recall: float
    ) -> Quantiser:
        """Add hash tables until `recall` is reached on trial pairs with similarity `cosine`.

        Each rotation of the principal components yields up to 64 bits; more bits come from
        rotations with different random initializations. If the table limit is reached, the keys
        are shortened. If even one-bit keys fail, a warning is logged and the code is empty: all
        vectors then share one bucket, where the search is exact but takes quadratic time.
        """
        rng = np.random.default_rng(0)
        mean = sample.mean(axis=0)
        centred = sample - mean
        components = np.linalg.eigh(centred.T @ centred)[1][:, -_ROTATION_BITS:]
        points = centred @ components
        pairs = (_make_pairs_at_cosine(cosine, sample, rng) - mean) @ components
        rotations = np.empty((components.shape[1], 0))
        bit_diffs = np.empty((_TRIAL_PAIRS, 0), bool)
        for bits in range(key_bits, 0, -1):
            has_key_match = np.zeros(_TRIAL_PAIRS, bool)
            for end in range(bits, bits * _MAX_TABLES + 1, bits):
                while rotations.shape[1] < end:
                    rotation = learn_rotation(points, rng)
                    rotations = np.hstack([rotations, rotation])
                    bit_diffs = np.hstack(
                        [bit_diffs, np.not_equal(*(pairs @ rotation > 0))]
                    )
                has_key_match |= ~bit_diffs[:, end - bits : end].any(axis=1)
                distances = bit_diffs.sum(axis=1)
                radius = int(
                    np.quantile(distances, 1 - (1 - recall) * _RADIUS_MISS_FRACTION)
                )
                if np.mean(has_key_match & (distances <= radius)) >= recall:
                    return cls(mean, components @ rotations, bits, end // bits, radius)
        logger.warning(
            "No code has recall %s at cosine %s; all pairs are compared", recall, cosine
        )
        return cls(mean, components[:, :0])

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector, with one column per bit."""
        return (vectors - self.mean) @ self.projection > 0

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's packed code and its key for each hash table."""
        bits = self.bits(vectors)
        shape = (len(vectors), self.n_tables, self.key_bits)
        substrings = bits[:, : self.n_tables * self.key_bits].reshape(shape)
        return _pack_bits(bits), substrings @ (1 << np.arange(self.key_bits))

    def key_masks(self) -> np.ndarray:
        """Return one packed bitmask per hash table, selecting the bits of its key."""
        bit_to_table = np.arange(self.projection.shape[1]) // max(self.key_bits, 1)
        return _pack_bits(bit_to_table == np.arange(self.n_tables)[:, None])

    def within_radius(self, codes: np.ndarray, other_codes: np.ndarray) -> np.ndarray:
        """Return a pairwise mask of the packed codes that are within the Hamming radius."""
        distances = np.zeros((len(codes), len(other_codes)), np.uint16)
        for word, other_word in zip(codes.T, other_codes.T):
            distances += np.bitwise_count((word[:, None] ^ other_word).view(np.uint64))
        return distances <= self.radius
