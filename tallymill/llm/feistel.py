"""A keyed permutation of [0, n) that any task can evaluate at any index without a lookup table."""

from dataclasses import dataclass
from hashlib import shake_128

import numpy as np

from tallymill.llm.batches import splitmix64

ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A Feistel network over the smallest even bit width that fits every index below `size`.

    Results of `size` or more are re-encrypted until they are in range (cycle walking). This always
    terminates, takes at most four steps on average, and never maps two indices to the same value.
    """

    size: int
    key: str

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        indices = np.asarray(indices, np.int64)
        if ((indices < 0) | (indices >= self.size)).any():
            raise ValueError(f"indices must be from 0 to {self.size - 1}")
        permuted = self._encipher(indices.astype(np.uint64))
        while (out_of_range := permuted >= self.size).any():
            permuted[out_of_range] = self._encipher(permuted[out_of_range])
        return permuted.astype(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for round_key in np.frombuffer(
            shake_128(self.key.encode()).digest(8 * ROUNDS), "<u8"
        ):
            left, right = right, left ^ (splitmix64(right ^ round_key) & mask)
        return left << half_bits | right
