"""Detect benchmark items in a corpus, including variants with different numbers, names or units.

Corpus and benchmark windows are hashed as templates and joined on the hash. A size-bounded Bloom filter removes nearly
all corpus windows before the join. Aligned matching windows form one occurrence of an item, which counts only if it
fills the item's slots consistently.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.templates import LITERAL, NAME, PRONOUN, UNIT, TokenizedTexts, Template
from larder.llm.words import iter_chunks, matrix_to_list_array
from larder.llm.workspace import Workspace
from larder.operators.joins import lookup_join
from larder.sources.scratch import materialize

MAX_FILTER_CELLS = 1 << 22
_FILTER_BITS_PER_HASH = 4
_PAIR_KEYS = ("doc_id", "item_id", "item_words")
_WINDOW_COLUMNS = """
    id long, words long, verbatim boolean, start long, hash long, bits long,
    kinds array<byte>, values array<long>, heads array<long>, first_words array<long>
"""


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 13,
    shortest_item: int = 5,
) -> DataFrame:
    """Return one row per pair of document and ``benchmark`` item (``item_id, text``) that share a word window.

    ``matched_words`` counts how many of the ``item_words`` fall in shared windows, and ``consistent_words`` how many
    fall in consistent occurrences. An occurrence is consistent if each repeated name or number always has the same
    replacement and distinct names stay distinct. Verbatim windows are always consistent, regardless of what follows.
    ``changed_slots`` counts the consistent numbers, names and units that differ from the item's. A pair is
    ``contaminated`` if it has at least ``min_words`` consistent words or, for a shorter item, all are consistent.

    An item shorter than ``window`` forms a single window; items under ``shortest_item`` words are ignored as too
    generic. Null and empty texts never match. Rows with the same id, including null, are treated as one document or
    item, so duplicate rows do not affect the result. Extra columns are ignored.
    """
    with Workspace(docs.sparkSession, "decontamination") as workspace:
        all_windows = _extract_windows(
            benchmark.select("item_id", "text"),
            range(min(shortest_item, window), window + 1),
        )
        item_windows = workspace.store(
            all_windows.filter(F.size("values") == F.least("words", F.lit(window))),
            "item-windows",
        )
        counts = dict(item_windows.groupBy(F.size("values")).count().collect())
        doc_windows = _extract_windows(
            docs.select("doc_id", "text"),
            sorted(counts),
            _build_bloom_filter(item_windows, sum(counts.values())),
        )
        matches = _summarise_matches(_find_occurrences(doc_windows, item_windows))
        is_contaminated = F.col("consistent_words") >= F.least(
            "item_words", F.lit(min_words)
        )
        return materialize(
            matches.withColumn("contaminated", is_contaminated), "benchmark-matches"
        )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, leaked item count (``n_items``) and longest match.

    The longest match is described by ``item_id`` (ties go to the smallest), ``consistent_words`` and ``changed_slots``,
    which are null for clean documents. See ``match_benchmark`` for options and edge cases.
    """
    leaks = match_benchmark(docs, benchmark, **options).filter("contaminated")
    longest = F.min(
        F.struct(
            -F.col("consistent_words"), "item_id", "consistent_words", "changed_slots"
        )
    )
    doc_stats = leaks.groupBy(F.col("doc_id").alias("id")).agg(
        F.count("*").alias("n_items"), longest.alias("longest")
    )
    return (
        docs.select("doc_id")
        .join(doc_stats, F.expr("doc_id <=> id"), "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            *(
                f"longest.{name}"
                for name in ("item_id", "consistent_words", "changed_slots")
            ),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, leaving the rest unchanged."""
    leaks = (
        match_benchmark(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    return docs.join(leaks, docs["doc_id"].eqNullSafe(leaks["doc_id"]), "left_anti")


def _extract_windows(
    texts: DataFrame, widths: Sequence[int], bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Extract hashed windows from a DataFrame of ids and texts, optionally prefiltering with a Bloom filter."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch["text"]):
                template = Template(batch["text"][chunk])
                for tokenized, width in product(template.readings, widths):
                    starts, hashes = tokenized.windows(width)
                    if bloom_filter is not None:
                        candidate_indices = _might_contain(bloom_filter, hashes)
                        starts = starts[candidate_indices]
                        hashes = hashes[candidate_indices]
                    if len(starts):
                        yield _build_window_batch(
                            batch["id"][chunk],
                            template.bounds,
                            tokenized,
                            starts,
                            hashes,
                            width,
                        )

    typed_texts = texts.toDF("id", "text").select(
        F.col("id").cast("long"), F.col("text").cast("string")
    )
    return typed_texts.mapInArrow(hash_windows, _WINDOW_COLUMNS)


def _build_window_batch(
    ids: pa.Array,
    word_bounds: np.ndarray,
    texts: TokenizedTexts,
    starts: np.ndarray,
    hashes: np.ndarray,
    width: int,
) -> pa.RecordBatch:
    text_indices = texts.owners[starts]
    token_bounds = starts[:, None] + np.arange(width + 1)
    return pa.record_batch(
        {
            "id": ids.take(text_indices),
            "words": np.diff(word_bounds)[text_indices],
            "verbatim": np.full(len(starts), texts.verbatim),
            "start": starts - np.searchsorted(texts.owners, text_indices),
            "hash": hashes.view(np.int64),
            "bits": _filter_bits(hashes).view(np.int64),
            "kinds": matrix_to_list_array(texts.kinds[token_bounds[:, :-1]]),
            "values": matrix_to_list_array(
                texts.values[token_bounds[:, :-1]].view(np.int64)
            ),
            "heads": matrix_to_list_array(
                texts.heads[token_bounds[:, :-1]].view(np.int64)
            ),
            "first_words": matrix_to_list_array(
                texts.first_words[token_bounds] - word_bounds[text_indices, None]
            ),
        }
    )


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each hash sets a few bits of one 64-bit block.

    Beyond ``MAX_FILTER_CELLS`` windows, the only effect is that more false positives reach the join.
    """
    blocks = np.zeros(min(MAX_FILTER_CELLS, 4 << count.bit_length()), np.int64)
    block_bits = (
        windows.groupBy(F.pmod("hash", len(blocks))).agg(F.bit_or("bits")).toArrow()
    )
    blocks[block_bits[0].to_numpy()] = block_bits[1].to_numpy()
    return blocks.view(np.uint64)


def _filter_bits(hashes: np.ndarray) -> np.ndarray:
    return np.bitwise_or.reduce(
        [1 << (hashes >> 58 - 6 * n & 63) for n in range(_FILTER_BITS_PER_HASH)]
    )


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    blocks = bloom_filter[hashes.view(np.int64) & len(bloom_filter) - 1]
    nonzero_indices = np.flatnonzero(blocks)
    return nonzero_indices[
        _filter_bits(hashes[nonzero_indices]) & ~blocks[nonzero_indices] == 0
    ]


def _find_occurrences(found: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Collect matched item tokens per document, item, tokenization and offset, bounded by the item's token count."""
    doc_side = found.selectExpr(
        "hash",
        *(f"{name} AS doc_{name}" for name in ("id", "start", "values", "heads")),
    )
    item_side = item_windows.withColumnsRenamed(
        {"id": "item_id", "words": "item_words"}
    )
    tokens = lookup_join(doc_side, item_side, "hash").selectExpr(
        *_PAIR_KEYS,
        "verbatim",
        "doc_start - start AS shift",
        """explode(transform(kinds, (kind, i) -> named_struct(
               'first', first_words[i], 'last', first_words[i + 1] - 1, 'kind', kind,
               'value', values[i], 'head', heads[i], 'filler', get(doc_values, i), 'filler_head', get(doc_heads, i)
           ))) AS token""",
    )
    return tokens.groupBy(*_PAIR_KEYS, "verbatim", "shift").agg(
        F.collect_set("token").alias("tokens")
    )


def _summarise_matches(occurrences: DataFrame) -> DataFrame:
    # Units and pronouns are inflected, so the same one in an item can have several valid replacements.
    slots = F.filter(
        "tokens", lambda token: ~token["kind"].isin(LITERAL, UNIT, PRONOUN)
    )
    names = F.filter("tokens", lambda token: token["kind"] == NAME)
    is_consistent = _has_functional_dependency(
        slots, "value", "filler_head"
    ) & _has_functional_dependency(names, "filler", "head")
    tokens = occurrences.withColumn("consistent", is_consistent).select(
        *_PAIR_KEYS, "consistent", F.inline("tokens")
    )
    words = tokens.withColumn("position", F.explode(F.sequence("first", "last")))
    is_changed = ~F.col("kind").isin(LITERAL, PRONOUN) & F.expr(
        "consistent AND head != filler_head AND position = first"
    )
    word_flags = words.groupBy(*_PAIR_KEYS, "position").agg(
        F.max("consistent").alias("fits"), F.max(is_changed).alias("changed")
    )
    return word_flags.groupBy(*_PAIR_KEYS).agg(
        F.count("*").alias("matched_words"),
        F.count_if("fits").alias("consistent_words"),
        F.count_if("changed").alias("changed_slots"),
    )


def _has_functional_dependency(
    tokens: Column, determinant: str, dependent: str
) -> Column:
    """Check that tokens with the same ``determinant`` value also have the same ``dependent`` value."""
    keys = F.array_distinct(F.transform(tokens, lambda token: token[determinant]))
    pairs = F.array_distinct(
        F.transform(
            tokens, lambda token: F.xxhash64(token[determinant], token[dependent])
        )
    )
    return F.size(keys) == F.size(pairs)
