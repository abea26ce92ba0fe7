"""A set of SHA-256 digests with a cuckoo filter for prefiltering. Each set holds one index shard within a task."""

import numpy as np

DIGEST_DTYPE = np.dtype("V32")
SLOTS_PER_BUCKET = 4
MAX_KICKS = 200

_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """Cuckoo filter with 16-bit fingerprints and a power-of-two bucket count.

    Each fingerprint has two candidate buckets; 0 marks an empty slot.
    """

    def __init__(self, table: np.ndarray):
        self.table = table.reshape(-1, SLOTS_PER_BUCKET)

    @classmethod
    def empty(cls, num_buckets: int) -> "CuckooFilter":
        """Create an empty filter."""
        return cls(np.zeros(num_buckets * SLOTS_PER_BUCKET, "<u2"))

    def may_contain(self, digests: np.ndarray) -> np.ndarray:
        """Return a membership mask with no false negatives and a false positive rate of at most about 1 in 8,000."""
        fingerprints, buckets = self._locate(digests)
        slots = np.hstack(
            [self.table[buckets], self.table[self._other(buckets, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, digests: np.ndarray) -> bool:
        """Insert a batch of digests. Return False on overflow, which leaves the filter missing some entries."""
        fingerprints, buckets = self._locate(digests)
        eviction_rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            if not len(fingerprints):
                break
            target_buckets, first_indices = np.unique(buckets, return_index=True)
            is_free = self.table[target_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                eviction_rng.integers(SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            self.table[target_buckets, slots], fingerprints[first_indices] = (
                fingerprints[first_indices],
                self.table[target_buckets, slots],
            )
            is_pending = fingerprints != 0
            fingerprints, buckets = (
                fingerprints[is_pending],
                self._other(buckets, fingerprints)[is_pending],
            )
        return not len(fingerprints)

    def delete(self, digests: np.ndarray) -> None:
        """Remove one fingerprint per digest. Every digest must have been inserted previously."""
        fingerprints, buckets = self._locate(digests)
        for _ in range(2):
            for slot in range(SLOTS_PER_BUCKET):
                matches = np.flatnonzero(self.table[buckets, slot] == fingerprints)
                target_buckets, first_indices = np.unique(
                    buckets[matches], return_index=True
                )
                self.table[target_buckets, slot] = 0
                fingerprints = np.delete(fingerprints, matches[first_indices])
                buckets = np.delete(buckets, matches[first_indices])
            buckets = self._other(buckets, fingerprints)

    def _locate(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = np.ascontiguousarray(digests).view("<u8").reshape(-1, 4)
        return (words[:, 0] % 0xFFFF + 1).astype("<u2"), (
            words[:, 1] % len(self.table)
        ).astype(np.int64)

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (
            buckets ^ (fingerprints.astype(np.int64) * _HASH_MULTIPLIER >> 8)
        ) % len(self.table)


class DigestSet:
    """A sorted array of digests and its cuckoo filter. Only filter hits are verified by binary search."""

    def __init__(
        self, keys: bytes = b"", filter_table: bytes = bytes(2 * SLOTS_PER_BUCKET)
    ):
        self.keys = np.frombuffer(keys, DIGEST_DTYPE)
        self.filter = CuckooFilter(np.frombuffer(filter_table, "<u2").copy())

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Return an exact membership mask for the digests."""
        found = self.filter.may_contain(digests)
        candidates = digests[found]
        found[found] = (
            self.keys[
                np.minimum(np.searchsorted(self.keys, candidates), len(self.keys) - 1)
            ]
            == candidates
        )
        return found

    def insert(self, digests: np.ndarray) -> None:
        """Add digests. On overflow, rebuild the filter from the stored keys with at least twice the capacity."""
        new_keys = np.unique(digests[~self.contains(digests)])
        self.keys = np.insert(self.keys, np.searchsorted(self.keys, new_keys), new_keys)
        inserted = len(self.keys) <= self.filter.table.size and self.filter.insert(
            new_keys
        )
        while not inserted:
            min_buckets = 1 << (len(self.keys) // SLOTS_PER_BUCKET).bit_length()
            self.filter = CuckooFilter.empty(
                max(2 * len(self.filter.table), min_buckets)
            )
            inserted = self.filter.insert(self.keys)

    def delete(self, digests: np.ndarray) -> None:
        """Remove digests. Absent digests are ignored so they cannot clear a colliding key's fingerprint."""
        existing_keys = np.unique(digests[self.contains(digests)])
        self.keys = np.delete(self.keys, np.searchsorted(self.keys, existing_keys))
        self.filter.delete(existing_keys)
