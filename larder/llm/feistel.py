"""A keyed permutation of an arbitrary integer range, computed on demand without a lookup table."""

import hashlib
from collections.abc import Callable

import numpy as np

from larder.llm.words import mix64

ROUNDS = 6


class FeistelPermutation:
    """Pseudorandom permutation of ``[0, size)``. Any task can permute any index independently of the others.

    A Feistel network permutes the smallest enclosing domain with an even bit width. It is reapplied to out-of-range
    values until they fall below ``size`` (cycle-walking), which takes fewer than four passes on average.
    """

    def __init__(self, size: int, key: int | str):
        self.size = size
        self._half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        self._round_keys = np.frombuffer(
            hashlib.shake_128(str(key).encode()).digest(8 * ROUNDS), "<u8"
        )

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys)
        )

    def inverse(self, indices: np.ndarray) -> np.ndarray:
        """Map permuted indices back to the original indices."""
        return self._walk(
            indices, lambda values: self._network(values, self._round_keys[::-1])
        )

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Numbers must lie from 0 up to {self.size}.")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, keys: np.ndarray) -> np.ndarray:
        mask = np.uint64((1 << self._half_bits) - 1)
        left = values >> self._half_bits
        right = values & mask
        for key in keys:
            left, right = right, left ^ mix64(right ^ key) & mask
        return right << self._half_bits | left
