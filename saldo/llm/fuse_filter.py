"""A static binary fuse filter over 64-bit keys (Graf and Lemire, 2022).

Each key maps to three slots in adjacent segments of a table, which is built so that they XOR to
the key's 8-bit fingerprint. There are no false negatives, the false positive rate is 1/256, and a
large filter uses about 9 bits per key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np

from saldo.llm.arrays import mixed

_ARITY = 3


@dataclass(frozen=True)
class FuseFilter:
    """A binary fuse filter, defined by its hash seed, segment length and fingerprint table."""

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        """Build a filter from the keys. Duplicates and key order don't affect the result."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing formulas from the paper for arity 3.
        segment_length = 1 << min(int(math.log(size, 3.33) + 2.25), 18)
        slots_per_key = max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        num_segments = max(math.ceil(size * slots_per_key / segment_length), _ARITY)
        for seed in count():
            table = np.zeros((num_segments + seed // 4) * segment_length, np.uint8)
            candidate = cls(seed, segment_length, table)
            if candidate._solve(keys):
                return candidate

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key for membership. False means the key is definitely absent."""
        slots, fingerprints = self._place(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mixed(keys.view(np.uint64) + np.uint64(self.seed))
        first_segment = mixed(hashes) % (
            len(self.table) // self.segment_length - _ARITY + 1
        )
        slots = [
            (first_segment + n) * self.segment_length
            + (hashes >> 18 * n) % self.segment_length
            for n in range(_ARITY)
        ]
        return np.array(slots).view(np.int64), (hashes >> 56).astype(np.uint8)

    def _solve(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then fill the table in reverse order.

        Return True if every key was peeled.
        """
        slots, fingerprints = self._place(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        index_sum = np.zeros(len(self.table), np.int64)
        np.add.at(index_sum, slots.ravel(), np.tile(np.arange(len(keys)), _ARITY))

        rounds = []
        singletons = np.flatnonzero(slot_counts == 1)
        while len(singletons):
            peeled, first_idx = np.unique(index_sum[singletons], return_index=True)
            rounds.append((peeled, singletons[first_idx]))
            peeled_slots = slots[:, peeled].ravel()
            np.subtract.at(slot_counts, peeled_slots, 1)
            np.subtract.at(index_sum, peeled_slots, np.tile(peeled, _ARITY))
            singletons = peeled_slots[slot_counts[peeled_slots] == 1]

        for peeled, assigned_slots in reversed(rounds):
            slot_xor = np.bitwise_xor.reduce(self.table[slots[:, peeled]])
            self.table[assigned_slots] = fingerprints[peeled] ^ slot_xor
        return not slot_counts.any()
