"""A cuckoo filter that maps fingerprints to entry ids (Fan, Andersen, Kaminsky and Mitzenmacher, 2014)."""

from __future__ import annotations

import random
from array import array
from collections.abc import Mapping

SLOTS = 4
_MAX_KICKS = 250
_FINGERPRINT_VALUES = 2**16 - 1
_FREE = 0


class CuckooFilter:
    """Stores 16-bit fingerprints of 64-bit digests, each in one of two candidate buckets of four slots.

    Each slot also stores the id of its entry. There are no false negatives, but a match may be a false
    positive and must be verified against that entry.
    """

    def __init__(self, n_buckets: int = 1) -> None:
        """Create an empty filter. The number of buckets must be a power of two."""
        self.n_nests = n_buckets
        self._fingerprints = array("H", [_FREE]) * (n_buckets * SLOTS)
        self._entries = array("I", [0]) * (n_buckets * SLOTS)

    @classmethod
    def holding(cls, digests: Mapping[int, int], n_buckets: int) -> CuckooFilter:
        """Build a filter with at least ``n_buckets`` buckets from a mapping of entry id to digest."""
        while True:
            cuckoo_filter = cls(n_buckets)
            if all(
                cuckoo_filter.insert(digest, entry_id)
                for entry_id, digest in digests.items()
            ):
                return cuckoo_filter
            n_buckets *= 2

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        """Deserialize a filter from the output of :meth:`to_bytes`."""
        restored = cls(0)
        n_slots = len(data) // (
            restored._fingerprints.itemsize + restored._entries.itemsize
        )
        entries_offset = n_slots * restored._fingerprints.itemsize
        restored.n_nests = n_slots // SLOTS
        restored._fingerprints.frombytes(data[:entries_offset])
        restored._entries.frombytes(data[entries_offset:])
        return restored

    def to_bytes(self) -> bytes:
        """Serialize all slots: the fingerprints followed by the entry ids."""
        return self._fingerprints.tobytes() + self._entries.tobytes()

    def hits(self, digest: int) -> list[int]:
        """Return the ids of the entries that may have this digest."""
        fingerprint, slots = self._slots_of(digest)
        return [
            self._entries[slot]
            for slot in slots
            if self._fingerprints[slot] == fingerprint
        ]

    def insert(self, digest: int, entry_id: int) -> bool:
        """Insert an entry, evicting others to their alternate buckets if necessary.

        Returns:
            False on overflow. One entry is then missing, and the filter must be rebuilt with more buckets.
        """
        fingerprint, slots = self._slots_of(digest)
        rng = None
        for _ in range(_MAX_KICKS):
            for slot in slots:
                if self._fingerprints[slot] == _FREE:
                    self._fingerprints[slot], self._entries[slot] = (
                        fingerprint,
                        entry_id,
                    )
                    return True
            rng = rng or random.Random(digest)
            slot = rng.choice(slots)
            fingerprint, self._fingerprints[slot] = (
                self._fingerprints[slot],
                fingerprint,
            )
            entry_id, self._entries[slot] = self._entries[slot], entry_id
            slots = _bucket_slots(self._other_nest(slot // SLOTS, fingerprint))
        return False

    def delete(self, digest: int, entry_id: int) -> None:
        """Free an entry's slot. Other entries with the same fingerprint are unaffected."""
        fingerprint, slots = self._slots_of(digest)
        for slot in slots:
            if (self._fingerprints[slot], self._entries[slot]) == (
                fingerprint,
                entry_id,
            ):
                self._fingerprints[slot] = _FREE

    def _slots_of(self, digest: int) -> tuple[int, list[int]]:
        fingerprint = (digest >> 32) % _FINGERPRINT_VALUES + 1
        bucket = digest % self.n_nests
        alt_bucket = self._other_nest(bucket, fingerprint)
        return fingerprint, _bucket_slots(bucket) + (
            _bucket_slots(alt_bucket) if alt_bucket != bucket else []
        )

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ fingerprint * 0x5BD1E995) % self.n_nests


def _bucket_slots(bucket: int) -> list[int]:
    return list(range(bucket * SLOTS, (bucket + 1) * SLOTS))
