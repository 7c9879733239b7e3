"""Vectorised tokenisation and word hashing for Arrow batches, without creating a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Lookup tables marking which of the 256 byte values are part of a word.
NON_WHITESPACE = np.array([not bytes([value]).isspace() for value in range(256)])
LETTER_OR_DIGIT = np.array(
    [value > 127 or bytes([value]).isalnum() for value in range(256)]
)

CHUNK_BYTES = 1 << 18
MAX_CHUNK_ROWS = 512
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that split a batch at row boundaries, to keep intermediate arrays small."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), CHUNK_BYTES // MAX_CHUNK_ROWS
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // CHUNK_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit values with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array whose element ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


class SpanHasher:
    """A 64-bit polynomial rolling hash that uses prefix sums to hash any span of an array in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = self._powers(_HASH_BASE, len(values) + 1)
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._inverse_powers = self._powers(
            pow(_HASH_BASE, -1, 1 << 64), len(values) + 1
        )

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._inverse_powers[
            starts
        ]
        return mix64(polynomial + (ends - starts).astype(np.uint64))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        return np.cumprod(powers, out=powers)


class Words:
    """The words of a batch of texts, stored in flat arrays. A null text has no words.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``, and ``owners`` maps each word to the index
    of its text. ``starts`` and ``ends`` are offsets into ``data``, the texts' UTF-8 bytes.
    """

    def __init__(self, texts: pa.Array, is_word_byte: np.ndarray):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(padded).to_numpy())])
        self.data = np.frombuffer(padded.buffers()[2] or b"", np.uint8, offsets[-1])
        word_boundaries = np.flatnonzero(
            np.diff(is_word_byte.take(self.data), prepend=False)
        )
        self.starts = word_boundaries[0::2]
        self.ends = word_boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hash_bytes = SpanHasher(self.data)
        self.hashes = self.hash_bytes(self.starts, self.ends)
