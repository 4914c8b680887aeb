"""A keyed permutation of ``0 ... size - 1`` that any task can apply or invert without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import numpy as np

from reeltrace.llm.arrays import mix64

_ROUNDS = 6


class Permutation:
    """A balanced Feistel network over the next even power of two, with cycle-walking (Black and Rogaway, 2002).

    Out-of-range outputs are passed through the network again until they are in range. This keeps the mapping
    bijective and takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half = np.uint64((max(size - 1, 1).bit_length() + 1) // 2)
        self._mask = (np.uint64(1) << self._half) - np.uint64(1)
        self._keys = np.frombuffer(
            hashlib.shake_128(key.encode()).digest(8 * _ROUNDS), "<u8"
        )

    def forward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._encrypt)

    def backward(self, values: np.ndarray) -> np.ndarray:
        return self._walk(values, self._decrypt)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        permuted = values.astype(np.uint64)
        pending = np.arange(len(values))
        if (permuted >= self.size).any():
            raise ValueError(f"only values from 0 to {self.size - 1} are permuted")
        while len(pending):
            permuted[pending] = cipher(permuted[pending])
            pending = pending[permuted[pending] >= self.size]
        return permuted.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._keys:
            left, right = right, left ^ (mix64(right ^ key) & self._mask)
        return left << self._half | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        left = values >> self._half
        right = values & self._mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left ^ key) & self._mask), left
        return left << self._half | right
