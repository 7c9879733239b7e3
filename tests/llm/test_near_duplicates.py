"""Tests that compare near-duplicate groups with a brute-force, all-pairs reference implementation."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import tiles
from larder.llm.components import connected_components
from larder.llm.minhash import MinHash
from larder.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from larder.llm.queries import near_duplicate_groups
from larder.llm.workspace import Workspace
from larder.sources.literals import create_literal_df
from tests.llm.corpus import (
    WORD_PATTERN,
    documents,
    replace_words,
    lower_ascii,
    generate_text,
    read_input_columns,
)
from tests.support import collect_rows


def shingle_set(text: str | None, width: int) -> set:
    words = re.findall(WORD_PATTERN, lower_ascii(text))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def brute_force_deduplicate(rows: list[tuple], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingle_set(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if other_id not in groups[doc_id] and 100 * overlap >= 80 * (
                len(shingles) + len(shingle_sets[other_id]) - overlap
            ):
                merged_group = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged_group, merged_group))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (
            doc_id,
            len(shingle_sets[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id, _ in rows
    ]


def generate_edge_case_texts() -> list[str | None]:
    chain_words = generate_text(1, 400).split()
    original = generate_text(2, 120)
    passage = generate_text(3, 100)
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Sharing 80 of 100 shingles meets the similarity threshold; sharing 79 does not.
    at_threshold = [
        generate_text(seed, n_words)
        for seed in range(10, 50)
        for n_words in (104, 84 - seed % 2)
    ]
    rng = random.Random(5)
    around_threshold = [
        replace_words(original, *rng.sample(range(120), 3), mark=rng.choice("ab"))
        for _ in range(150)
    ]
    shared_prefix = [f"{passage} {generate_text(seed, 20)}" for seed in range(100, 200)]
    near_duplicates = [replace_words(text, 50) for text in shared_prefix[::20]]
    very_long = [
        generate_text(4, 60_000),
        replace_words(generate_text(4, 60_000), 59_999),
    ]
    tokenizer_cases = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\tb",
        "a b c",
        "É",
        "é",
        "x\xa0y",
        "x y",
        "z " * 9,
        "z " * 99,
    ]
    exact_duplicates = [generate_text(6, 30)] * 200
    return [
        *chain,
        *at_threshold,
        *around_threshold,
        *shared_prefix,
        *near_duplicates,
        *very_long,
        *tokenizer_cases,
        *exact_duplicates,
    ]


def test_groups_match_brute_force_on_sample_data(spark, sample_dir):
    expected = brute_force_deduplicate(
        read_input_columns(sample_dir, "documents", "doc_id", "text"), width=4
    )
    assert Counter(collect_rows(near_duplicate_groups(spark, sample_dir))) == Counter(
        expected
    )
    assert not all(is_kept for *_, is_kept in expected)


def test_groups_match_brute_force_on_edge_cases_with_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "BLOCK_DOCUMENTS", 16)
    texts = generate_edge_case_texts()
    rows = list(zip(random.Random(6).sample(range(-999, 999), len(texts)), texts))
    groups = group_near_duplicates(documents(spark, rows + rows[:9]))
    assert Counter(collect_rows(groups)) == Counter(
        brute_force_deduplicate(rows + rows[:9], width=5)
    )


def test_duplicate_rows_do_not_fan_out_and_shared_id_keeps_all_texts(spark):
    text = generate_text(8, 100)
    other_text = generate_text(9, 100)
    rows = [
        (1, text),
        (2, replace_words(text, 99)),
        (3, replace_words(text, 0)),
    ] * 2000 + [(3, other_text), (4, replace_words(other_text, 99))]
    groups = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id"
    )
    assert Counter(collect_rows(groups)) == {
        (1, 1): 2000,
        (2, 1): 2000,
        (3, 1): 2001,
        (4, 1): 1,
    }


def test_shared_id_merges_exact_duplicate_groups(spark):
    text_a = generate_text(10, 30)
    text_b = generate_text(11, 30)
    text_c = generate_text(12, 30)
    rows = [
        (1, text_a),
        (2, text_b),
        (5, text_a),
        (5, text_b),
        (5, text_c),
        (7, text_c),
    ]
    groups = group_near_duplicates(documents(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    assert Counter(collect_rows(groups)) == Counter(
        (doc_id, 1, doc_id == 1) for doc_id, _ in rows
    )


def test_keeps_one_unchanged_row_per_group(spark):
    text = generate_text(7, 100)
    expected_rows = [
        (1, text),
        (4, None),
        (5, None),
        (6, ""),
        (None, text),
        (None, text),
    ]
    docs = documents(
        spark,
        [
            (3, text),
            (2, replace_words(text, 99)),
            (1, text),
            (3, text),
            (4, None),
            *expected_rows,
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and Counter(
        collect_rows(deduplicated)
    ) == Counter(collect_rows(documents(spark, expected_rows)))


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_b_bit_minhash_estimates_correct_for_random_collisions(spark, bits):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        generate_text(seed, n_words) for n_words in (100, 60) for seed in range(200)
    ]
    signatures = [
        row.signature
        for row in minhash.sign(
            documents(spark, enumerate(texts)), "signature"
        ).collect()
    ]
    assert len(signatures[0]) == -(-160 * bits // 64)
    matrix = minhash.estimate_all(
        np.array(signatures[:200]), np.array(signatures[200:])
    )
    assert matrix.diagonal().mean() == pytest.approx(0.6, abs=0.02)
    assert matrix[~np.eye(200, dtype=bool)].mean() == pytest.approx(0, abs=0.02)
    pairs = create_literal_df(
        spark,
        zip(signatures[:200], signatures[200:]),
        "one array<long>, other array<long>",
    )
    spark_estimates = pairs.select(
        minhash.estimate(F.col("one"), F.col("other"))
    ).collect()
    assert [estimate for (estimate,) in spark_estimates] == pytest.approx(
        matrix.diagonal()
    )


def test_connected_components_handles_shuffled_path_star_and_self_loop(spark):
    path = random.Random(8).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (500, 500),
        (200, 300),
    ]
    with Workspace(spark, "components") as workspace:
        roots = connected_components(
            create_literal_df(spark, edges, "one long, other long"), workspace
        ).collect()
    assert sorted(roots) == [
        *((node, 0) for node in range(1, 100)),
        *((node, 200) for node in range(201, 301)),
    ]
