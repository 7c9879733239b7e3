"""Document fingerprints as bottom-k sketches: the ``k`` smallest distinct hashes of a text's word shingles.

The smallest hashes form a uniform sample of the shingles that is consistent across texts, so sketches can be merged
and compared without the original texts. Implemented with native Spark expressions; no Python runs on executors.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLES_PER_PART = 4096
_MAX_HASH = (1 << 63) - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares bottom-k sketches, stored as ascending arrays of at most ``k`` longs.

    Estimates are exact for texts with fewer than ``k`` distinct shingles. Otherwise, Jaccard similarity has a
    standard error of at most ``0.5 / sqrt(k)``, and cardinality a relative standard error of about ``1 / sqrt(k)``.
    The column functions are evaluated per row, so duplicate rows get identical results and other columns are ignored.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self):
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError(
                "A sketch needs at least two hashes, and a shingle at least one word."
            )

    def sketch(self, text: Column | str) -> Column:
        """Compute the sketch of a full text, normalizing case and whitespace.

        A text shorter than ``shingle_words`` is a single shingle. Null or blank text yields an empty sketch. Long
        texts are sketched in chunks and merged incrementally, so only one chunk's hashes are sorted at a time.
        """
        words = F.array_remove(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), ""
        )
        return _let(
            F.transform(words, lambda word: F.xxhash64(word)), self._sketch_of_words
        )

    def merge(self, left: Column, right: Column) -> Column:
        """Return the sketch of the union of two shingle sets.

        Merging chunks that overlap by ``shingle_words - 1`` words yields exactly the sketch of the full text.
        """
        return F.slice(F.sort_array(F.array_union(left, right)), 1, self.k)

    def merge_by(
        self, df: DataFrame, key_col: str, sketch_col: str = "sketch"
    ) -> DataFrame:
        """Merge sketches grouped by ``key_col``, e.g. chunks into a document or documents into a source.

        Each task emits at most ``k`` distinct hashes per key, so skewed keys are safe. Null keys form their own
        group, and a null sketch is treated as empty.
        """
        hashes = df.select(
            F.col(key_col).alias("key"), F.explode_outer(sketch_col).alias("hash")
        )
        rank = F.dense_rank().over(
            Window.partitionBy("key").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k = (
            hashes.distinct().withColumn("rank", rank).filter(F.col("rank") <= self.k)
        )
        return (
            bottom_k.groupBy("key")
            .agg(F.sort_array(F.collect_list("hash")))
            .toDF(key_col, sketch_col)
        )

    def distinct_shingles(self, sketch: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash's position in the hash range."""
        range_fraction = F.try_element_at(sketch, F.lit(self.k)) / 2.0**64 + 0.5
        return F.coalesce(
            F.try_divide(F.lit(self.k - 1), range_fraction),
            F.size(sketch).cast("double"),
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two texts' shingle sets. Returns 1 if both are empty."""
        n_shared = F.size(F.array_intersect(left, right))
        return F.coalesce(
            F.try_divide(
                n_shared, self._sampled(F.array_union(left, right), left, right)
            ),
            F.lit(1.0),
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query``'s shingles found in ``reference``. Returns 1 for an empty query.

        Returns null if ``reference`` is so much larger that no query hash falls within its sketch's range.
        """
        fraction = F.try_divide(
            F.size(F.array_intersect(query, reference)),
            self._sampled(query, query, reference),
        )
        return F.when(F.size(query) == 0, 1.0).otherwise(fraction)

    def _sketch_of_words(self, words: Column) -> Column:
        last_start = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        empty_sketch = F.array().cast("array<bigint>")

        def merge_chunk(sketch: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start, F.least(chunk_start + SHINGLES_PER_PART - 1, last_start)
            )
            shingles = F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(words, start, self.shingle_words)),
            )
            return self.merge(sketch, shingles)

        chunk_starts = F.sequence(F.lit(1), last_start, F.lit(SHINGLES_PER_PART))
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, empty_sketch, merge_chunk)
        ).otherwise(empty_sketch)

    def _sampled(self, hashes: Column, left: Column, right: Column) -> Column:
        """Count the ``hashes`` within the hash range fully covered by both sketches."""
        limits = [F.try_element_at(sketch, F.lit(self.k)) for sketch in (left, right)]
        upper_bound = F.least(*limits, F.lit(_MAX_HASH))
        return _let(
            upper_bound,
            lambda limit: F.size(F.filter(hashes, lambda value: value <= limit)),
        )


def to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string of 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once; inside a lambda Spark would recompute it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
