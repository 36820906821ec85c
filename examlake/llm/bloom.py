"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

A key with count c is inserted once for each level from 1 to 1 + floor(log2 c). A lookup probes
successive levels until one misses, so a level can be overestimated but never underestimated. All
bits of an entry are in one 64-bit cell, so each probe takes a single memory access.
"""

import numpy as np

from examlake.llm.batches import iter_cache_slices, splitmix64_finalize

# These settings give a false positive rate of about 1 in 60 per probe.
BITS_PER_ENTRY = 10
NUM_HASHES = 5

MAX_LEVEL = 63

# Six hash bits select one bit of a cell. The two-bit table performs two selections per lookup.
_BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
_TWO_BIT_MASKS = np.bitwise_or.outer(_BIT_MASKS, _BIT_MASKS).ravel()


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize each count to its level, which is its bit length."""
    return np.frexp(counts)[1].astype(np.uint8)


def dequantize_levels(levels: np.ndarray) -> np.ndarray:
    """Map each level to the midpoint of its count range."""
    midpoints = [0.0, *(0.75 * 2.0**level - 0.5 for level in range(1, MAX_LEVEL + 1))]
    return np.array(midpoints)[levels]


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build the filter's cell array from keys and counts, sized by the total number of entries."""
    levels = quantize_counts(counts)
    cells = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        active_indices = np.flatnonzero(levels >= level)
        keys = keys[active_indices]
        levels = levels[active_indices]
        for chunk in iter_cache_slices(len(keys)):
            np.bitwise_or.at(
                cells, *_locate_entries(keys[chunk], level, np.uint64(len(cells)))
            )
    return cells


def probe(
    cells: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in its own filter, which spans ``sizes`` cells from ``offsets``."""

    def find_hits(key_indices: np.ndarray, level: int) -> np.ndarray:
        cell_indices, masks = _locate_entries(
            keys[key_indices], level, sizes[key_indices].view(np.uint64)
        )
        return key_indices.compress(
            cells[offsets[key_indices] + cell_indices] & masks == masks
        )

    levels, active_indices = np.zeros(len(keys), np.uint8), np.arange(len(keys))
    for level in range(1, MAX_LEVEL + 1):
        if not len(active_indices):
            break
        active_indices = np.concatenate(
            [
                find_hits(active_indices[chunk], level)
                for chunk in iter_cache_slices(len(active_indices))
            ]
        )
        levels[active_indices] = level
    return levels


def _locate_entries(
    keys: np.ndarray, level: int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bit mask of each key at the given level."""
    hashes = splitmix64_finalize(keys + np.uint64(level << 1))
    masks = np.zeros(len(keys), np.uint64)
    for hash_index in range(0, NUM_HASHES, 2):
        mask_table = _TWO_BIT_MASKS if hash_index + 1 < NUM_HASHES else _BIT_MASKS
        masks |= mask_table.take(
            (hashes.view(np.int64) >> 6 * hash_index) & (len(mask_table) - 1)
        )
    return (((hashes >> 32) * sizes) >> 32).view(np.int64), masks
