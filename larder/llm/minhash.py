"""b-bit MinHash: LSH band keys for candidate generation and bit-packed signatures for similarity estimation."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.words import (
    NON_WHITESPACE,
    SpanHasher,
    Words,
    iter_chunks,
    to_list_array,
    matrix_to_list_array,
    mix64,
)

SCREEN_STANDARD_ERRORS = 5
_COLUMN_TYPES = {
    "n_shingles": "long",
    "digest": "binary",
    "bands": "array<long>",
    "signature": "array<long>",
    "shingles": "array<long>",
}


@dataclass(frozen=True)
class MinHash:
    """Computes ``bands * rows`` MinHash values per text; the signature stores the lowest ``bits`` bits of each.

    With the defaults, a signature is 80 bytes and two texts of similarity 0.8 share no band with probability 3e-6.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    bits: int = 4
    seed: int = 0

    def __post_init__(self):
        if (
            self.bits not in (1, 2, 4, 8)
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and the other sizes at least 1."
            )

    @property
    def permutations(self) -> int:
        """The number of MinHash values per text."""
        return self.bands * self.rows

    @property
    def signature_longs(self) -> int:
        """The number of longs in a packed signature."""
        return math.ceil(self.permutations * self.bits / 64)

    def sign(self, docs: DataFrame, *columns: str) -> DataFrame:
        """Return ``doc_id`` and the requested MinHash ``columns`` for every row.

        ``shingles`` holds the distinct 64-bit shingle hashes and ``n_shingles`` their count. ``digest`` is a hash of
        that set, ``bands`` its LSH bucket keys and ``signature`` its packed bits. Text is ASCII-lowercased and split
        on ASCII whitespace. A text shorter than ``shingle_words`` is a single shingle; blank text has none.
        """

        def sign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in iter_chunks(batch["text"]):
                    features = self._describe(batch["text"][chunk])
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][chunk]}
                        | {name: features[name] for name in columns}
                    )

        schema = ", ".join(
            ["doc_id long", *(f"{name} {_COLUMN_TYPES[name]}" for name in columns)]
        )
        return docs.select(
            F.col("doc_id").cast("long"), F.col("text").cast("string")
        ).mapInArrow(sign_batches, schema)

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for random b-bit collisions."""

        def count_mismatches(index: int) -> Column:
            diff_bits = left[index].bitwiseXOR(right[index])
            folded = reduce(
                Column.bitwiseOR,
                [F.shiftrightunsigned(diff_bits, shift) for shift in range(self.bits)],
            )
            return F.bit_count(
                folded.bitwiseAND(int(self._lowest_bits().view(np.int64)))
            )

        return self._corrected(sum(map(count_mismatches, range(self.signature_longs))))

    def estimate_all(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate pairwise Jaccard similarity between the rows of two signature matrices."""
        mismatches = np.zeros((len(left), len(right)), np.int32)
        for left_longs, right_longs in zip(
            left.view(np.uint64).T, right.view(np.uint64).T
        ):
            diff_bits = left_longs[:, None] ^ right_longs
            folded = reduce(
                np.bitwise_or, [diff_bits >> shift for shift in range(self.bits)]
            )
            mismatches += np.bitwise_count(folded & self._lowest_bits())
        return self._corrected(mismatches)

    def screen(self, threshold: float) -> float:
        """Return the prefilter cutoff: pairs estimated below it are too unlikely to reach ``threshold`` to verify."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        standard_error = math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)
        return threshold - SCREEN_STANDARD_ERRORS * standard_error

    def _corrected(self, mismatches):
        return 1 - mismatches / (self.permutations * (1 - 0.5**self.bits))

    def _lowest_bits(self) -> np.uint64:
        return np.uint64((2**64 - 1) // (2**self.bits - 1))

    def _describe(self, texts: pa.Array) -> dict[str, pa.Array]:
        shingles, offsets = self._shingle_sets(texts)
        min_hashes = self._minima(shingles, offsets)
        band_starts = np.arange(0, min_hashes.size, self.rows)
        band_hashes = SpanHasher(min_hashes.ravel())(
            band_starts, band_starts + self.rows
        ).reshape(-1, self.bands)
        return {
            "n_shingles": pa.array(np.diff(offsets)),
            "digest": pa.array(
                [
                    xxhash.xxh3_128_digest(doc_hashes)
                    for doc_hashes in np.split(shingles, offsets[1:-1])
                ],
                pa.binary(),
            ),
            "bands": matrix_to_list_array(
                band_hashes.view(np.int64) ^ np.arange(self.bands)
            ),
            "signature": matrix_to_list_array(self._pack(min_hashes).view(np.int64)),
            "shingles": to_list_array(shingles.view(np.int64), offsets),
        }

    def _shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(pc.ascii_lower(texts), NON_WHITESPACE)
        starts = np.arange(len(words.hashes))
        ends = np.minimum(starts + self.shingle_words, words.bounds[1:][words.owners])
        is_shingle = (ends - starts == self.shingle_words) | (
            starts == words.bounds[words.owners]
        )
        hashes = SpanHasher(words.hashes)(starts[is_shingle], ends[is_shingle])
        doc_indices = words.owners[is_shingle]
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        for doc_hashes in np.split(hashes, offsets[1:-1]):
            doc_hashes.sort()
        distinct = np.flatnonzero(
            np.diff(hashes.view(np.int64), prepend=0) | np.diff(doc_indices, prepend=-1)
        )
        return hashes[distinct], np.searchsorted(distinct, offsets)

    def _minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        counters = np.arange(1, 2 * self.permutations + 1, dtype=np.uint64)
        keys = (
            mix64(mix64(counters) ^ np.uint64(self.seed % 2**64))
            .astype(np.uint32)
            .reshape(-1, 2)
        )
        values = shingles.astype(np.uint32)
        nonempty_docs = np.flatnonzero(np.diff(offsets))
        permuted = np.empty_like(values)
        high_bits = np.empty_like(values)
        min_hashes = np.zeros((len(offsets) - 1, self.permutations), np.uint32)
        for column, (multiplier, increment) in enumerate(keys):
            np.multiply(values, multiplier | 1, out=permuted)
            permuted += increment
            permuted ^= np.right_shift(permuted, 16, out=high_bits)
            min_hashes[nonempty_docs, column] = np.minimum.reduceat(
                permuted, offsets[nonempty_docs]
            )
        return min_hashes

    def _pack(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = np.zeros(
            (len(min_hashes), self.signature_longs * len(shifts)), np.uint64
        )
        fields[:, : self.permutations] = min_hashes & (2**self.bits - 1)
        return (
            fields.reshape(len(min_hashes), self.signature_longs, len(shifts)) << shifts
        ).sum(axis=2)
