"""A keyed pseudorandom permutation of 0 .. size - 1 that each task can compute without a lookup table."""

from hashlib import sha512

import numpy as np


def _scramble(values: np.ndarray) -> np.ndarray:
    # The shifts and multipliers come from the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class FeistelPermutation:
    """An eight-round Feistel network over the next power of four, restricted to ``size`` by cycle-walking.

    See Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002. A value needs under four steps on average.
    """

    def __init__(self, size: int, key: str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._subkeys = np.frombuffer(sha512(key.encode()).digest(), "<u8")

    def _encipher(self, values: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << self._half_bits) - 1)
        left = values >> self._half_bits
        right = values & mask
        for subkey in subkeys:
            left, right = right, left ^ (_scramble(right + subkey) & mask)
        return (right << self._half_bits) | left

    def _walk(self, values: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} can be permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._encipher(values[pending], subkeys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Map each index to its permuted position."""
        return self._walk(indices, self._subkeys)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map each permuted position back to its original index."""
        return self._walk(positions, self._subkeys[::-1])
