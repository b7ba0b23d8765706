"""Minimal perfect hashing using hash-and-displace (Pagh, 1999; Pibiri and Trani, 2021).

Maps n known keys to slots 0 to n - 1 without collisions. Keys are hashed into small buckets, and
each bucket stores one integer, its *pilot*, that maps all of its keys to free slots. This uses two
bytes per key. Each key is represented by two 64-bit hashes: its address and its fingerprint.
"""

from __future__ import annotations

import numpy as np

from tallyhouse.llm.texts import multiplicative_hash

PILOT_DTYPE = np.dtype("<i4")
KEYS_PER_BUCKET = 2
MAX_PILOT = 1 << 20


def n_buckets(n_keys: int) -> int:
    return -(-n_keys // KEYS_PER_BUCKET)


def compute_buckets(addresses: np.ndarray, n_keys: int) -> np.ndarray:
    return _reduce_to_range(multiplicative_hash(addresses), n_buckets(n_keys))


def compute_slots(
    addresses: np.ndarray, fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    """Compute each key's slot from its bucket's pilot. A negative pilot encodes it directly."""
    displaced = multiplicative_hash(
        multiplicative_hash(addresses ^ multiplicative_hash(pilots)) ^ fingerprints
    )
    return np.where(pilots < 0, ~pilots, _reduce_to_range(displaced, n_keys))


def find_pilots(addresses: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Find a pilot for each bucket. Keys must be distinct but may be in any order.

    The largest buckets are processed first, while most slots are still free. Each candidate pilot
    is tested on all pending buckets of the same size at once. Single-key buckets are assigned to
    the remaining slots.
    """
    n_keys = len(addresses)
    buckets = compute_buckets(addresses, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=n_buckets(n_keys))
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    occupied = np.zeros(n_keys, bool)
    key_order = np.argsort(buckets)
    for size in range(bucket_sizes.max(initial=0), 1, -1):
        pending = key_order[bucket_sizes[buckets[key_order]] == size].reshape(-1, size)
        pilot = np.zeros(1, PILOT_DTYPE)
        while len(pending):
            if pilot > MAX_PILOT:
                raise ValueError("Two keys have the same address and fingerprint.")
            slots = compute_slots(
                addresses[pending], fingerprints[pending], pilot, n_keys
            )
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            collision_free = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            occupied[slots[collision_free]] = True
            pilots[buckets[pending[collision_free, 0]]] = pilot
            pending = pending[~collision_free]
            pilot = pilot + 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots


def _reduce_to_range(hashes: np.ndarray, limit: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(limit) >> 32).astype(np.intp)
