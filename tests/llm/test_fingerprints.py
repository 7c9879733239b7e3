"""Tests that compare bottom-k sketch estimates with metrics from exact shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from larder.llm.fingerprints import BottomK, to_hex
from tests.llm.corpus import documents, replace_words, apply_to_texts, generate_text
from tests.support import get_physical_plan

SKETCHER = BottomK(k=256)


def shingles(text: str) -> set:
    words = text.split()
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def estimate_similarities(spark, pairs: list[tuple]) -> list[tuple]:
    """Estimate each pair's Jaccard similarity, containment of left in right, and left distinct shingle count."""
    texts = documents(spark, pairs, "one string, other string")
    sketches = texts.select(
        *(SKETCHER.sketch(name).alias(name) for name in ("one", "other"))
    )
    left, right = F.col("one"), F.col("other")
    metrics = (
        SKETCHER.resemblance(left, right),
        SKETCHER.containment(left, right),
        SKETCHER.distinct_shingles(left),
    )
    return list(map(tuple, sketches.select(*metrics).collect()))


def compute_exact_similarity(left_text: str, right_text: str) -> tuple:
    left = shingles(left_text)
    right = shingles(right_text)
    return (
        len(left & right) / len(left | right),
        len(left & right) / len(left),
        len(left),
    )


def test_estimates_are_exact_for_short_texts(spark):
    text = generate_text(1, 200)
    pairs = [
        (text, replace_words(text, 7, 90)),
        (text[:399], text),
        (text, generate_text(2, 9)),
        ("a b", "a b"),
        ("x " * 999, "x"),
    ]
    assert estimate_similarities(spark, pairs) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_are_within_three_standard_errors_for_long_texts(spark):
    first, second, third = (generate_text(seed, 20_000) for seed in range(3))
    pairs = [
        (f"{first} {second}", f"{first} {third}"),
        (third, f"{first} {second} {third}"),
        (first, second),
    ]
    for pair, (*similarities, shingle_count) in zip(
        pairs, estimate_similarities(spark, pairs)
    ):
        assert similarities == pytest.approx(
            compute_exact_similarity(*pair)[:2], abs=0.1
        )
        assert shingle_count == pytest.approx(
            compute_exact_similarity(*pair)[2], rel=0.19
        )


def test_blank_texts_are_similar_only_to_each_other(spark):
    pairs = [(None, " \n"), ("", "word"), ("word", None), ("A\tb", "a  B\n")]
    assert estimate_similarities(spark, pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (1, 1, 1),
    ]


def test_merged_sketch_of_overlapping_chunks_matches_full_text_sketch(spark):
    words = generate_text(4, 10_004).split()
    chunks = [
        (1, " ".join(words[start : start + 504])) for start in range(0, 10_000, 500)
    ]
    docs = documents(spark, [*chunks, chunks[0], (2, None), (None, "a b")])
    merged = SKETCHER.merge_by(
        docs.withColumn("sketch", SKETCHER.sketch("text")), "doc_id"
    )
    full_sketch, short_sketch = apply_to_texts(
        spark, [" ".join(words), "a b"], SKETCHER.sketch("text")
    )
    assert dict(merged.collect()) == {1: full_sketch, 2: [], None: short_sketch}
    assert full_sketch == sorted(set(full_sketch)) and len(full_sketch) == SKETCHER.k


def test_plan_has_no_python_udfs(spark, sample_dir):
    sketched = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "sketch", SKETCHER.sketch("text")
    )
    plan = get_physical_plan(
        SKETCHER.merge_by(sketched, "source").select(to_hex("sketch"))
    )
    assert not re.search("Python|Arrow|Pandas", plan) and "WindowGroupLimit" in plan
