"""Near-duplicate detection: find candidates with b-bit MinHash and verify them on their full shingle sets.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further work.
2. Select documents that share an LSH bucket as candidates. Only their shingle sets are materialized.
3. Compare each member with its bucket's pivot (smallest id). This connects large groups in linear time.
4. Run tiled all-pairs comparisons on buckets that still contain multiple components.

Every comparison is prefiltered on the packed signatures; shingle sets are fetched only for pairs that may match.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm import tiles
from larder.llm.components import connected_components
from larder.llm.minhash import MinHash
from larder.llm.ordering import unique_column_name
from larder.llm.workspace import Workspace
from larder.operators.joins import lookup_join
from larder.sources.scratch import materialize


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicate documents, returning ``doc_id, n_shingles, component_id, kept`` for every row.

    Two documents share an edge if the Jaccard similarity of their shingle sets is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. There are no false
    positives and no bucket size cap; see ``MinHash`` for the false negative rate. Lower thresholds need more bands.

    Null or blank texts have no edges. Neither do rows with a null id, which are kept and have a null component.
    Rows that share an id are treated as one document with the edges of all its texts. Other columns are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        hashed_docs = workspace.store(
            minhash.sign(docs, "n_shingles", "digest", "bands"), "signed"
        )
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        deduplicated = (
            hashed_docs.filter(is_eligible)
            .groupBy("digest", "bands")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        canonical_docs = workspace.store(deduplicated, "originals")
        duplicate_ids = workspace.store(
            hashed_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"),
            "repeated-ids",
        )

        members = workspace.store(_shared_buckets(canonical_docs), "members")
        texts = _get_member_texts(
            docs.select("doc_id", "text"), members, duplicate_ids, workspace
        )
        candidates = workspace.store(
            minhash.sign(texts, "n_shingles", "bands", "signature", "shingles"),
            "candidates",
        )

        pivot_edges = _links_to_pivots(members, candidates, minhash, threshold)
        id_edges = _links_of_repeated_ids(hashed_docs, duplicate_ids, canonical_docs)
        roots = workspace.store(
            connected_components(pivot_edges.union(id_edges), workspace), "roots"
        )
        unresolved = workspace.store(
            _unresolved_members(members, candidates, roots, threshold), "rest"
        )
        merged_roots = connected_components(
            _links_in_tiles(unresolved, candidates, minhash, threshold), workspace
        )

        grouped = hashed_docs.select(
            "doc_id", "n_shingles", F.when(is_eligible, F.col("digest")).alias("digest")
        )
        grouped = lookup_join(
            grouped,
            canonical_docs.selectExpr("digest", "doc_id AS component"),
            "digest",
            "left",
        )
        grouped = grouped.withColumn("component", F.coalesce("component", "doc_id"))
        result = _relabel_components(
            _relabel_components(grouped, roots), merged_roots
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "component AS component_id",
            "doc_id <=> component AS kept",
        )
        return materialize(result, "near-duplicate-groups")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one unmodified row per ``group_near_duplicates`` group: the first when ordered by id, then text."""
    id_counts = (
        group_near_duplicates(docs, threshold, minhash)
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = materialize(
        id_counts.filter("kept AND count > 1").select("doc_id"), "repeated-ids"
    )
    excluded_ids = materialize(
        id_counts.filter("NOT kept OR count > 1").select("doc_id"), "surplus-ids"
    )

    rank_col = unique_column_name(docs, "copy")
    window = Window.partitionBy("doc_id").orderBy("text")
    duplicates = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_semi"
    )
    deduplicated = (
        duplicates.withColumn(rank_col, F.row_number().over(window))
        .filter(F.col(rank_col) == 1)
        .drop(rank_col)
    )
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    ).union(deduplicated)


def _shared_buckets(canonical_docs: DataFrame) -> DataFrame:
    members = canonical_docs.select(
        "doc_id", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("bucket_size")
    )
    return lookup_join(members, buckets.filter("bucket_size > 1"), "bucket")


def _get_member_texts(
    texts: DataFrame, members: DataFrame, duplicate_ids: DataFrame, workspace: Workspace
) -> DataFrame:
    """Return bucket members' texts, deduplicated to avoid join fan-out. Only texts with duplicate ids are compared."""
    ids = members.select("doc_id").distinct()
    single_row_ids, multi_row_ids = (
        workspace.store(ids.join(duplicate_ids, "doc_id", how), "ids")
        for how in ("left_anti", "left_semi")
    )
    return texts.join(single_row_ids, "doc_id", "left_semi").union(
        texts.join(multi_row_ids, "doc_id", "left_semi").distinct()
    )


def _links_of_repeated_ids(
    hashed_docs: DataFrame, duplicate_ids: DataFrame, canonical_docs: DataFrame
) -> DataFrame:
    """Return edges from each duplicate id to the canonical documents that represent its texts in the buckets."""
    digests = (
        hashed_docs.join(duplicate_ids, "doc_id", "left_semi")
        .select("doc_id", "digest")
        .distinct()
    )
    return lookup_join(
        digests, canonical_docs.selectExpr("digest", "doc_id AS original"), "digest"
    ).drop("digest")


def _links_to_pivots(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, threshold: float
) -> DataFrame:
    def join_pair_values(pairs: DataFrame, column: str) -> DataFrame:
        values = candidates.select("doc_id", column)
        with_doc_value = lookup_join(
            pairs.select("doc_id", "pivot"), values.toDF("doc_id", "own"), "doc_id"
        )
        return lookup_join(with_doc_value, values.toDF("pivot", "other"), "pivot")

    pairs = members.filter("doc_id != pivot").select("doc_id", "pivot").distinct()
    passes_prefilter = minhash.estimate(F.col("own"), F.col("other")) >= minhash.screen(
        threshold
    )
    n_shared = F.size(F.array_intersect("own", "other"))
    is_match = n_shared / (F.size("own") + F.size("other") - n_shared) >= threshold
    return (
        join_pair_values(
            join_pair_values(pairs, "signature").filter(passes_prefilter), "shingles"
        )
        .filter(is_match)
        .select("doc_id", "pivot")
    )


def _unresolved_members(
    members: DataFrame, candidates: DataFrame, roots: DataFrame, threshold: float
) -> DataFrame:
    """Return the members that may still have a match within their bucket, with their current components."""
    non_pivots = members.filter("doc_id != pivot AND bucket_size > 2")
    in_large_bucket = F.col("bucket_size") > tiles.BLOCK_DOCUMENTS
    large_buckets = non_pivots.filter(in_large_bucket)
    isolated_ids = _find_isolated_docs(
        candidates.join(
            large_buckets.select("doc_id").distinct(), "doc_id", "left_semi"
        ),
        threshold,
    )
    remaining = non_pivots.filter(~in_large_bucket).unionByName(
        large_buckets.join(isolated_ids, "doc_id", "left_anti")
    )
    return _relabel_components(
        remaining.selectExpr("bucket", "band", "doc_id", "doc_id AS component"), roots
    )


def _find_isolated_docs(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the ids of documents with too many unshared shingles to match any other candidate.

    Boilerplate shared by many unrelated documents can fill a bucket without producing matches. This exact filter
    prunes those documents in linear time, avoiding pairwise comparisons between them.
    """
    shingles = candidates.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("doc_id").alias("doc_id"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unshared = (
        shingle_counts.filter("holders = 1").groupBy("doc_id", "n_shingles").count()
    )
    return unshared.filter(
        (F.col("n_shingles") - F.col("count")) / F.col("n_shingles") < threshold
    ).select("doc_id")


def _links_in_tiles(
    unresolved: DataFrame, candidates: DataFrame, minhash: MinHash, threshold: float
) -> DataFrame:
    tiled = tiles.assign_tiles(
        lookup_join(unresolved, candidates.select("doc_id", "n_shingles"), "doc_id")
    )
    with_signatures = lookup_join(
        tiled, candidates.select("doc_id", "signature", "bands"), "doc_id"
    )
    prefiltered = tiles.screen_tiles(with_signatures, minhash, threshold)
    return tiles.confirm_tiles(
        lookup_join(prefiltered, candidates, "doc_id"), minhash, threshold
    )


def _relabel_components(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Replace each merged ``component`` id with its root id."""
    joined = lookup_join(df, roots.toDF("component", "root"), "component", "left")
    return joined.withColumn("component", F.coalesce("root", "component")).drop("root")
