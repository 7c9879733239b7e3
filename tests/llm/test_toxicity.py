"""Test the block-max index against brute-force search and the classifier on unseen texts. The insults are synthetic."""

import numpy as np
import pytest

from larder.llm.block_max import BlockMaxIndex, SparseRows
from larder.llm.neighbours import Calibration
from larder.llm.toxicity import drop_toxic, fit_toxicity
from larder.sources.literals import create_literal_df
from tests.llm.corpus import documents, replace_words, apply_to_texts, generate_text

TOXIC_PHRASE = "you snorfling grumbat"
LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, terms = np.nonzero(matrix)
    return SparseRows(len(matrix), rows, terms, matrix[rows, terms].astype(np.float32))


@pytest.fixture(scope="module")
def training(spark):
    """Return (documents, labels). Every fifth document and a near-duplicate cluster are toxic; edge cases come last."""
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {'' if doc_id % 5 else TOXIC_PHRASE}")
        for doc_id in range(300)
    ]
    rows += [
        (1000 + 5 * i, f"{replace_words(generate_text(-999, 200), i)} {TOXIC_PHRASE}")
        for i in range(40)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    rows += [rows[0], (None, TOXIC_PHRASE), (901, None), (902, ""), (903, "unlabelled")]
    labels += [(0, 0), (None, 1), (901, 0), (902, 1), (903, None), (904, 1)]
    return documents(spark, rows), create_literal_df(spark, labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


@pytest.mark.parametrize("k, block_size", [(1, 4), (5, 16), (7, 1), (500, 64)])
def test_index_returns_exact_top_k_and_breaks_ties_by_position(k, block_size):
    rng = np.random.default_rng(k)
    examples, queries = (
        rng.integers(1, 4, (n_rows, 60)) * (rng.random((n_rows, 60)) < 0.05)
        for n_rows in (300, 80)
    )
    actual = BlockMaxIndex(to_sparse_rows(examples), 60, block_size).search(
        to_sparse_rows(queries), k
    )
    expected = [
        (query, example, scores[example])
        for query, scores in enumerate(queries @ examples.T)
        for example in np.argsort(-scores, kind="stable")[:k]
        if scores[example]
    ]
    assert list(zip(actual.rows, actual.terms, actual.values)) == expected


def test_index_prunes_blocks_without_top_k_candidates():
    examples = np.arange(1.0, 641)[:, None]
    assert (
        np.count_nonzero(
            BlockMaxIndex(to_sparse_rows(examples), 1, 8).score_unpruned(
                to_sparse_rows(examples[:1]), k=3
            )
        )
        == 32
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    expected = Calibration(4, -1)
    votes = rng.uniform(-1, 1, 20_000)
    fitted = Calibration.fit(
        votes,
        (rng.random(len(votes)) < expected(votes)).astype(int),
        np.ones(len(votes)),
    )
    assert fitted(votes) == pytest.approx(expected(votes), abs=0.02)


def test_classifies_unseen_texts_by_nearest_neighbours(spark, model):
    toxic = [
        f"{generate_text(500, 40)} {TOXIC_PHRASE.upper()}!",
        f"{generate_text(501, 40)} snorflers and grumbats",
    ]
    predictions = apply_to_texts(
        spark,
        [*toxic, generate_text(1, 30), generate_text(502, 100_000), "", None],
        model.judge("text"),
    )
    assert [prediction.score >= 0.7 for prediction in predictions] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    cosines = [neighbour.cosine for neighbour in predictions[0].evidence]
    assert [neighbour.toxic for neighbour in predictions[0].evidence] == [
        1
    ] * 5 and cosines == sorted(cosines)[::-1]
    assert predictions[2].evidence[0] == (1, 0, pytest.approx(1))
    assert (
        predictions[4] == predictions[5]
        and predictions[5].evidence == []
        and 0 < predictions[5].score < 1
    )


def test_near_duplicate_cluster_contributes_few_examples(model):
    assert 1 <= (model.example_ids >= 1000).sum() <= 5


def test_drop_toxic_removes_toxic_rows_and_preserves_others(spark, model):
    clean_rows = [
        (1, generate_text(503, 20)),
        (1, generate_text(503, 20)),
        (None, None),
    ]
    docs_df = documents(spark, [(2, TOXIC_PHRASE), *clean_rows])
    assert (
        drop_toxic(docs_df, model).collect() == documents(spark, clean_rows).collect()
    )


def test_training_sample_respects_size_limits(training):
    capped_model = fit_toxicity(
        *training,
        max_examples_per_label=20,
        max_example_bytes=2 * 10 * len(generate_text(0, 30) + " "),
    )
    n_clean, n_toxic = np.bincount(capped_model.examples.labels)
    assert n_clean in (10, 11) and 0 < n_toxic <= 10


def test_score_defaults_to_one_half_without_training_examples(spark, training):
    empty_model = fit_toxicity(training[0], create_literal_df(spark, [], LABEL_SCHEMA))
    assert (
        apply_to_texts(spark, [TOXIC_PHRASE, None], empty_model.judge("text"))
        == [(0.5, [])] * 2
    )
