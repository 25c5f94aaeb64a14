"""Canonical, length-limited Huffman coding for batches of id sequences."""

from __future__ import annotations

import numpy as np

from termloom.llm.batches import sizes_to_offsets, concat_ranges

# Number of ids per block. Each block is decoded independently from its own checkpoint.
BLOCK_IDS = 128
# A code plus its offset of up to 7 bits within its first byte must fit in 32 bits.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to `max_bits` using package-merge. Unused ids get 0."""
    used_ids = np.flatnonzero(counts)
    if max_bits > MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"cannot code {len(used_ids):,} ids in at most {max_bits} bits"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[used_ids]
    merged = counts[:0]
    leaf_masks = []
    for _ in range(max_bits):
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(axis=1)
        candidates = np.concatenate([leaves, packages])
        order = np.argsort(candidates, kind="stable")
        merged = candidates[order]
        leaf_masks.append(order < len(leaves))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(1, 2 * len(used_ids) - 2)
    for is_leaf in reversed(leaf_masks):
        n_leaves = np.count_nonzero(is_leaf[:n_selected])
        lengths[used_ids[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


def block_counts(sizes: np.ndarray) -> np.ndarray:
    """Return the number of blocks, and therefore checkpoints, for each sequence size."""
    return -(-sizes // BLOCK_IDS)


class HuffmanCode:
    """A canonical Huffman code built from code lengths, ordered by length and then by id."""

    def __init__(self, lengths: np.ndarray):
        self._lengths = lengths.astype(np.uint8)
        self._width = max(1, int(lengths.max(initial=0)))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        # Each code fills every decoding table entry whose index has that code as a prefix.
        n_entries = 1 << (self._width - lengths[ids].astype(np.int64))
        self._left_aligned = np.zeros(len(lengths), np.uint64)
        self._left_aligned[ids] = sizes_to_offsets(n_entries)[:-1].astype(
            np.uint64
        ) << (64 - self._width)
        table = np.repeat(ids << 5 | lengths[ids], n_entries).astype(np.uint32)
        self._table = np.pad(table, (0, (1 << self._width) - len(table)))

    def encode(
        self, ids: np.ndarray, sizes: np.ndarray
    ) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Encode concatenated sequences of the given sizes, padding each to a byte boundary.

        Returns the encoded bytes, the sequences' byte offsets, and the checkpoints (each block's
        bit offset within its sequence).
        """
        ids = ids.astype(np.intp)
        bounds = sizes_to_offsets(sizes)
        unpadded = sizes_to_offsets(self._lengths[ids])
        byte_offsets = sizes_to_offsets((np.diff(unpadded[bounds]) + 7) // 8)
        positions = unpadded[:-1] + np.repeat(
            (byte_offsets * 8 - unpadded[bounds])[:-1], sizes
        )

        # A code may span two consecutive 32-bit words.
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 1, np.uint64)
        shifted_codes = self._left_aligned[ids] >> (positions & 31).view(np.uint64)
        np.add.at(word_pairs, positions >> 5, shifted_codes)
        words = (word_pairs >> 32).astype(np.uint32)
        words[1:] |= word_pairs[:-1].astype(np.uint32)

        n_blocks = block_counts(sizes)
        block_starts = bounds[:-1].repeat(n_blocks) + BLOCK_IDS * concat_ranges(
            0, n_blocks
        )
        checkpoints = positions[block_starts] - 8 * byte_offsets[:-1].repeat(n_blocks)
        return words.astype(">u4").tobytes(), byte_offsets, checkpoints

    def decode_blocks(self, data: bytes, positions: np.ndarray) -> np.ndarray:
        """Decode the block at each bit position into a row of ids by vectorized table lookup."""
        padded = data + bytes(4 * BLOCK_IDS + 4)
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(np.int64)
        positions = positions.astype(np.int64)
        mask = (1 << self._width) - 1
        entries = np.empty((BLOCK_IDS, len(positions)), np.uint32)
        for entry in entries:
            lookahead = windows[positions >> 3] >> (32 - self._width - (positions & 7))
            entry[:] = self._table[lookahead & mask]
            positions += entry & 31
        return np.ascontiguousarray(entries.T) >> 5

    def decode(
        self,
        data: bytes,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode` back into the concatenated ids."""
        n_blocks = block_counts(sizes)
        blocks = self.decode_blocks(
            data, 8 * byte_offsets[:-1].repeat(n_blocks) + checkpoints
        )
        remaining = sizes.repeat(n_blocks) - BLOCK_IDS * concat_ranges(0, n_blocks)
        return blocks[np.arange(BLOCK_IDS) < remaining[:, None]]
