"""Compare documents in LSH buckets that still span multiple connected components, using bounded-size tiles.

Each bucket is hash-partitioned into blocks, and a tile compares two blocks within one task. Members of the bucket's
largest component are never compared with each other. Candidate pairs are never emitted from a task: screening
returns documents, and confirmation returns only the edges needed to merge the components.
"""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.minhash import MinHash
from larder.operators.joins import lookup_join

BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 19
_SHINGLES_PER_PRODUCT = 4096
_TILE_KEYS = ("bucket", "left_block", "right_block")
_MEMBER_COLUMNS = (*_TILE_KEYS, "block", "band", "doc_id", "component")


def assign_tiles(members_df: DataFrame) -> DataFrame:
    """Replicate each row once per tile it belongs to, skipping buckets that contain a single component.

    ``members_df`` must have ``bucket, band, doc_id, component, n_shingles``; other columns are passed through.
    """
    doc_weight = F.least(
        F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)),
        F.lit(BLOCK_SHINGLES),
    )
    component_sizes_df = members_df.groupBy("bucket", "component").agg(
        F.sum(doc_weight).alias("room")
    )
    bucket_sizes_df = component_sizes_df.groupBy("bucket").agg(
        F.sum("room").alias("room"), F.max(F.struct("room", "component")).alias("core")
    )
    unresolved_df = bucket_sizes_df.filter("room > core.room").select(
        "bucket",
        F.col("core.component").alias("core"),
        F.ceil((F.col("room") - F.col("core.room")) / BLOCK_SHINGLES).alias(
            "outer_blocks"
        ),
        F.ceil(F.col("core.room") / BLOCK_SHINGLES).alias("core_blocks"),
    )
    block = "IF(component = core, outer_blocks + pmod(hash(doc_id), core_blocks), pmod(hash(doc_id), outer_blocks))"
    partners = (
        "explode(sequence(0, outer_blocks + IF(component = core, 0, core_blocks) - 1))"
    )
    exploded_df = lookup_join(members_df, unresolved_df, "bucket").withColumns(
        {"block": F.expr(block), "partner": F.expr(partners)}
    )
    tile_columns = {
        "left_block": F.least("block", "partner"),
        "right_block": F.greatest("block", "partner"),
    }
    return exploded_df.withColumns(tile_columns).select(
        *members_df.columns, "block", *tile_columns
    )


def screen_tiles(tiles_df: DataFrame, minhash: MinHash, threshold: float) -> DataFrame:
    """Return the members that form a candidate pair within their tile, based on ``signature`` and ``bands``."""

    def select_candidates(tile: pa.RecordBatch) -> Iterator[tuple]:
        left, right = _candidate_pairs(tile, minhash, threshold)
        candidates = tile.select(_MEMBER_COLUMNS).take(np.union1d(left, right))
        return zip(*candidates.to_pydict().values())

    return _map_tiles(tiles_df, select_candidates, _MEMBER_COLUMNS)


def confirm_tiles(tiles_df: DataFrame, minhash: MinHash, threshold: float) -> DataFrame:
    """Return edges between components, each verified by the exact Jaccard similarity of two members' ``shingles``."""

    def find_spanning_edges(tile: pa.RecordBatch) -> Iterator[tuple]:
        left, right = _candidate_pairs(tile, minhash, threshold)
        sizes = tile["n_shingles"].to_numpy()
        components = tile["component"].to_numpy()
        intersections = _intersection_sizes(tile["shingles"])[left, right]
        is_match = (
            intersections / (sizes[left] + sizes[right] - intersections) >= threshold
        )
        return _spanning_forest(components[left[is_match]], components[right[is_match]])

    return _map_tiles(tiles_df, find_spanning_edges, ("one", "other"))


def _map_tiles(
    tiles_df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterator[tuple]],
    output_cols: tuple,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in groupby(_split_batches_by_tile(batches), key=lambda x: x[0]):
            if rows := list(func(pa.concat_batches([chunk for _, chunk in chunks]))):
                yield pa.record_batch(
                    [pa.array(column, pa.int64()) for column in zip(*rows)], output_cols
                )

    partitioned_df = tiles_df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)
    return partitioned_df.mapInArrow(
        map_batches, ", ".join(f"{name} long" for name in output_cols)
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list, pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(keys)]):
            yield keys[start].tolist(), batch.slice(start, stop - start)


def _candidate_pairs(
    tile: pa.RecordBatch, minhash: MinHash, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs that pass MinHash screening. A pair counts only in its first shared band."""
    blocks = tile["block"].to_numpy()
    components = tile["component"].to_numpy()
    signatures, bands = (
        tile[name].flatten().to_numpy().reshape(len(tile), -1)
        for name in ("signature", "bands")
    )
    left_idx, right_idx = (
        np.flatnonzero(blocks == tile[side][0].as_py())
        for side in ("left_block", "right_block")
    )
    rows, cols = np.nonzero(
        minhash.estimate_all(signatures[left_idx], signatures[right_idx])
        >= minhash.screen(threshold)
    )
    left, right = left_idx[rows], right_idx[cols]
    earlier_bands = bands[:, : tile["band"][0].as_py()]
    is_new = (earlier_bands[left] != earlier_bands[right]).all(axis=1) & (
        components[left] != components[right]
    )
    return left[is_new], right[is_new]


def _intersection_sizes(sets: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes from chunked products of the incidence matrix (sets by shared values)."""
    values = sets.flatten().to_numpy()
    set_ids = pc.list_parent_indices(sets).to_numpy()
    order = np.argsort(values)
    is_duplicate = np.concatenate([[False], np.diff(values[order]) == 0, [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[order[is_shared]]
    value_ids = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    boundaries = np.flatnonzero(np.diff(value_ids // _SHINGLES_PER_PRODUCT)) + 1
    for rows, cols in zip(
        np.split(set_ids, boundaries),
        np.split(value_ids % _SHINGLES_PER_PRODUCT, boundaries),
    ):
        incidence = np.zeros((len(sets), cols.max(initial=0) + 1), np.float32)
        incidence[rows, cols] = 1
        intersections += incidence @ incidence.T
    return intersections


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return edges linking each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    roots, neighbours = np.arange(len(nodes)), np.roll(endpoints, len(src))
    while (roots[endpoints] != roots[neighbours]).any():
        np.minimum.at(roots, endpoints, roots[neighbours])
        roots = roots[roots]
    return (
        (node, root)
        for node, root in zip(nodes.tolist(), nodes[roots].tolist())
        if node != root
    )
