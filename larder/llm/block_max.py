"""Exact top-k search by dot product over sparse, non-negative vectors, with a block-max inverted index."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

FIRST_ROUND_BLOCKS = 4
# A posting list is long if its length exceeds both this fraction of the examples and the block size.
LONG_LIST_SHARE = 1 / 16
# Queries are batched to keep intermediate arrays at about this length.
WORK_PER_STEP = 1 << 19
_ROUNDING_SLACK = 1 + 1e-6


class SparseRows(NamedTuple):
    """``count`` sparse vectors in coordinate (COO) format, sorted by ``rows``."""

    count: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def entries(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by ``mask``, preserving row indices."""
        return SparseRows(
            self.count, self.rows[mask], self.terms[mask], self.values[mask]
        )

    def vectors(self, mask: np.ndarray) -> "SparseRows":
        """Filter vectors by ``mask`` and reindex them from zero."""
        selected = self.entries(mask[self.rows])
        return selected._replace(
            count=int(mask.sum()),
            rows=(np.cumsum(mask, dtype=np.int32) - 1)[selected.rows],
        )

    def split(self, split_points: Sequence[int]) -> Iterator["SparseRows"]:
        """Split the vectors at the given ascending row indices."""
        bounds = [0, *split_points, self.count]
        for (row_start, row_stop), (start, stop) in zip(
            pairwise(bounds), pairwise(np.searchsorted(self.rows, bounds))
        ):
            chunk = slice(start, stop)
            yield SparseRows(
                row_stop - row_start,
                self.rows[chunk] - row_start,
                self.terms[chunk],
                self.values[chunk],
            )

    @classmethod
    def stack(cls, parts: Sequence["SparseRows"]) -> "SparseRows":
        """Concatenate one or more parts, numbering their rows consecutively."""
        *offsets, count = accumulate((part.count for part in parts), initial=0)
        rows = np.concatenate(
            [part.rows + offset for part, offset in zip(parts, offsets)], dtype=np.int32
        )
        _, _, terms, values = zip(*parts)
        return cls(count, rows, np.concatenate(terms), np.concatenate(values))


class BlockMaxIndex:
    """Inverted index that splits long posting lists into blocks of ``block_size`` examples and stores their maxima.

    A query's short lists are scanned in full. For long lists, the query values times the block maxima give an upper
    bound on the remaining score of any example in a block. Blocks with the highest bounds are scored first, and
    blocks whose bound is below the current k-th best score are pruned without reading their postings.
    """

    def __init__(self, examples: SparseRows, term_count: int, block_size: int = 64):
        self._shape = max(1, -(-examples.count // block_size)), block_size
        lengths = np.bincount(examples.terms, minlength=term_count)
        self._is_long = lengths > max(LONG_LIST_SHARE * examples.count, block_size)
        self._long_terms = np.flatnonzero(self._is_long)

        short_postings = examples.entries(~self._is_long[examples.terms])
        term_order = np.argsort(short_postings.terms, kind="stable")
        self._examples = short_postings.rows[term_order]
        self._values = short_postings.values[term_order]
        self._list_bounds = np.cumsum(
            np.append(0, lengths * ~self._is_long), dtype=np.int32
        )

        padded = examples._replace(count=math.prod(self._shape))
        self._blocks = self._long_values(padded).reshape(
            *self._shape, len(self._long_terms)
        )
        self._block_maxima = self._blocks.max(axis=1)

    def search(self, queries: SparseRows, k: int) -> SparseRows:
        """Return each query's top ``k`` examples (as ``terms``) and their float32 scores, highest first.

        Only examples that share a term with the query are returned. Ties are broken by lowest example index.
        """
        posting_counts = (
            self._list_bounds[queries.terms + 1] - self._list_bounds[queries.terms]
        )
        cumulative_cost = np.cumsum(
            np.bincount(queries.rows, posting_counts, queries.count)
            + math.prod(self._shape)
        )
        batches = queries.split(
            (np.flatnonzero(np.diff(cumulative_cost // WORK_PER_STEP)) + 1).tolist()
        )
        return SparseRows.stack(
            [
                _top_k(self.score_unpruned(batch, k).astype(np.float32), k)
                for batch in batches
            ]
        )

    def score_unpruned(self, queries: SparseRows, k: int) -> np.ndarray:
        """Return the query-by-example score matrix, with partial scores for blocks that cannot reach the top ``k``."""
        scores = self._read_short_lists(queries)
        long_values = self._long_values(queries)
        block_scores = scores.reshape(queries.count, *self._shape)
        upper_bounds = block_scores.max(axis=2) + long_values @ self._block_maxima.T

        def score_blocks(mask: np.ndarray) -> None:
            for block in np.flatnonzero(mask.any(axis=0)):
                query_indices = np.flatnonzero(mask[:, block])
                block_scores[query_indices, block] += (
                    long_values[query_indices] @ self._blocks[block].T
                )

        is_top_block = upper_bounds >= _kth_largest(upper_bounds, FIRST_ROUND_BLOCKS)
        score_blocks(is_top_block)
        score_blocks(
            ~is_top_block & (upper_bounds * _ROUNDING_SLACK >= _kth_largest(scores, k))
        )
        return scores

    def _read_short_lists(self, queries: SparseRows) -> np.ndarray:
        starts = self._list_bounds[queries.terms]
        counts = self._list_bounds[queries.terms + 1] - starts
        postings = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(
            counts.sum()
        )
        width = math.prod(self._shape)
        flat_indices = (
            np.repeat(queries.rows.astype(np.intp) * width, counts)
            + self._examples[postings]
        )
        products = (
            np.repeat(queries.values.astype(float), counts) * self._values[postings]
        )
        return (
            np.bincount(flat_indices, products, queries.count * width)
            .astype(float, copy=False)
            .reshape(-1, width)
        )

    def _long_values(self, vectors: SparseRows) -> np.ndarray:
        """Return a dense matrix of the vectors' values for terms with long posting lists."""
        entries = vectors.entries(self._is_long[vectors.terms])
        matrix = np.zeros((vectors.count, len(self._long_terms)))
        matrix[entries.rows, np.searchsorted(self._long_terms, entries.terms)] = (
            entries.values
        )
        return matrix


def _top_k(scores: np.ndarray, k: int) -> SparseRows:
    flat_indices = np.flatnonzero((scores >= _kth_largest(scores, k)) & (scores > 0))
    rows, examples = np.divmod(flat_indices, scores.shape[1])
    order = np.lexsort((-scores.take(flat_indices), rows))
    ranked = SparseRows(
        len(scores), rows, examples[order], scores.take(flat_indices[order])
    )
    return ranked.entries(np.arange(len(rows)) - np.searchsorted(rows, rows) < k)


def _kth_largest(matrix: np.ndarray, k: int) -> np.ndarray:
    kth_index = max(0, matrix.shape[1] - k)
    return np.partition(matrix, kth_index, axis=1)[:, [kth_index]]
