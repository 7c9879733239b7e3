"""Tests that compare token routing with exhaustive search, and sampling with a sequential scan in seeded order."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from larder.llm.flow import route_tokens
from larder.llm.mixing import capped_targets, mix_sources, mixed_documents
from larder.llm.ordering import draw
from tests.llm.corpus import documents
from tests.support import collect_rows, settings

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 1, "rare": 5, None: 2}
SOURCES = ["hot"] * 15 + [None] * 3 + ["rare", "unwanted"]
ROWS = [
    (doc_id, "word\t" * (doc_id % 13), SOURCES[doc_id % 20]) for doc_id in range(2000)
]


@pytest.mark.parametrize("seed", range(20))
def test_routing_finds_min_cost_max_flow(seed):
    patterns = [("a",), ("a", "b"), ("b", "c")]
    size = 8
    quotas = dict(zip("abc", random.Random(seed).choices(range(22), k=3)))

    def score_allocation(amounts: list[int]) -> tuple[int, int]:
        return sum(amounts), -sum(amount**2 for amount in amounts)

    def is_feasible(amounts: tuple[int, ...]) -> bool:
        flow_to_b = max(0, amounts[0] + amounts[1] - quotas["a"])
        return (
            amounts[0] <= quotas["a"]
            and flow_to_b <= quotas["b"]
            and flow_to_b + amounts[2] <= quotas["b"] + quotas["c"]
        )

    flows = route_tokens(dict.fromkeys(patterns, size), quotas, passes=2)
    assert sum(flows.values(), Counter()) <= Counter(quotas)
    best_score = max(
        map(
            score_allocation,
            filter(is_feasible, product(range(2 * size + 1), repeat=3)),
        )
    )
    assert score_allocation([flow.total() for flow in flows.values()]) == best_score


def test_excess_over_cap_is_fully_redistributed():
    targets = capped_targets(
        Fraction(80), {"a": 5, "b": 2, "c": 1}, {"a": 10, "b": 30, "c": 99, "d": 99}
    )
    assert targets == {"a": 10, "b": 30, "c": 40, "d": 0}


@pytest.mark.parametrize("partitions", ["1", "8"])
def test_samples_documents_cyclically_in_seeded_order(spark, partitions):
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        mixture = mix_sources(documents(spark, ROWS, SCHEMA), WEIGHTS)
        ordered_docs = sorted(
            mixture.documents.select(
                draw(0, "doc_id"), "source", "mix.size", "mix.copies"
            ).collect()
        )
    sources = {row.source: row for row in mixture.sources.collect()}
    offsets = Counter()
    assert (
        sources["rare"].target == 3 * sources["rare"].source_size
        and sources["unwanted"].target == 0
    )
    assert sum(row.target for row in sources.values()) == sum(
        size for _, _, size, _ in ordered_docs
    )
    assert len(ordered_docs) == len(ROWS)
    for _, source, size, copies in ordered_docs:
        midpoints = range(
            offsets[source] + size // 2,
            sources[source].routed,
            sources[source].source_size,
        )
        assert copies == (len(midpoints) if size else 0)
        offsets[source] += size


def test_assigns_multi_source_documents_to_minimize_repetition(spark):
    patterns = [
        ["web"],
        ["web"],
        ["code", "web"],
        ["web", "code", "code"],
        ["code"],
        [],
        None,
    ]
    rows = [(doc_id, 10, patterns[doc_id % 7]) for doc_id in range(700)]
    docs = documents(spark, rows, "doc_id long, length int, source array<string>")
    mixture = mix_sources(
        docs, {"web": 2, "code": 3}, share=Fraction(5, 7), size=F.col("length")
    )
    credits_by_pattern = defaultdict(set)
    for row in mixture.documents.collect():
        credits_by_pattern[row.doc_id % 7].add(tuple(row.mix.credits))
    web, code = {(("web", 1),)}, {(("code", 1),)}
    assert [credits_by_pattern[pattern] for pattern in range(7)] == [
        web,
        web,
        code,
        code,
        code,
        {()},
        {()},
    ]


def test_resampling_preserves_rows_and_counts_duplicate_and_null_ids_individually(
    spark,
):
    duplicate_row = (1, "a b", "x")
    rare_row = (None, "c d", None)
    docs = documents(
        spark,
        [*[duplicate_row] * 5, rare_row, (2, None, "x"), (3, "", "empty")],
        SCHEMA,
    )
    mixed = mixed_documents(docs, {"x": 1, None: 1, "empty": 1})
    assert Counter(collect_rows(mixed)) == Counter(
        collect_rows(documents(spark, [duplicate_row, rare_row] * 3, SCHEMA))
    )


def test_exceeding_max_patterns_raises_instead_of_collecting(spark):
    with pytest.raises(ValueError, match="more than 3 combinations"):
        mix_sources(documents(spark, ROWS, SCHEMA), WEIGHTS, max_patterns=3)
