"""A k-nearest-neighbours (k-NN) classifier using cosine similarity between TF-IDF vectors."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.block_max import BlockMaxIndex, SparseRows
from larder.llm.words import LETTER_OR_DIGIT, Words

STEM_BYTES = (4, 6)
STOP_TERM_SHARE = 0.03
MIN_STOP_TERM_DOCUMENTS = 20
EVIDENCE_STANDARD_ERRORS = 2.5
EMPHASIS = 6.0
CALIBRATION_FOLDS = 5


def count_terms(texts: pa.Array) -> SparseRows:
    """Compute term frequencies for each text, with terms represented as 64-bit hashes.

    Terms are the lowercased words plus their four- and six-byte prefixes, which act as language-agnostic stems.
    """
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    words = Words(normalized, LETTER_OR_DIGIT)
    terms = np.zeros((len(words.hashes), 1 + len(STEM_BYTES)), np.uint64)
    terms[:, 0] = words.hashes
    for column, length in enumerate(STEM_BYTES, 1):
        long_enough = np.flatnonzero(words.ends - words.starts >= length)
        terms[long_enough, column] = ~words.hash_bytes(
            words.starts[long_enough], words.starts[long_enough] + length
        )
    nonzero = np.flatnonzero(terms)
    rows = words.owners.astype(np.int32)[nonzero // terms.shape[1]]
    terms = terms.ravel()[nonzero].view(np.int64)
    for doc_terms in np.split(terms, np.searchsorted(rows, np.arange(1, len(texts)))):
        doc_terms.sort()
    run_starts = np.flatnonzero(np.diff(terms, prepend=0) | np.diff(rows, prepend=-1))
    return SparseRows(
        len(texts),
        rows[run_starts],
        terms[run_starts],
        np.diff(run_starts, append=len(terms)).astype(np.int32),
    )


class Vocabulary:
    """Maps term hashes to 1-based ids. Out-of-vocabulary terms map to ``UNKNOWN`` and only affect a vector's norm."""

    UNKNOWN = 0

    def __init__(self, hashes: np.ndarray):
        self._hashes = pd.Index(np.sort(pd.unique(hashes)))

    def __len__(self) -> int:
        return len(self._hashes) + 1

    def encode(self, counts: SparseRows) -> SparseRows:
        """Replace term hashes with their vocabulary ids."""
        return counts._replace(
            terms=self._hashes.get_indexer(counts.terms).astype(np.int32) + 1
        )


@dataclass(frozen=True)
class CorpusStatistics:
    """The total document count and the document frequency of each vocabulary term."""

    documents: int
    frequencies: np.ndarray


class NearestExamples:
    """A k-NN index of examples with binary labels.

    Toxicity depends on a few words, while plain TF-IDF is dominated by topic. Each term's inverse document
    frequency is therefore boosted by the strength of its association with label 1. Frequent terms with no such
    association are treated as stop terms and get zero weight.
    """

    def __init__(
        self, examples: SparseRows, labels: np.ndarray, corpus: CorpusStatistics, k: int
    ):
        self.labels, self._k = labels, k
        evidence = _label_evidence(examples, labels, len(corpus.frequencies))
        is_frequent = corpus.frequencies > max(
            STOP_TERM_SHARE * corpus.documents, MIN_STOP_TERM_DOCUMENTS
        )
        idf = 1 + np.log((1 + corpus.documents) / (1 + corpus.frequencies))
        self._weights = (idf * (~is_frequent + EMPHASIS * evidence)).astype(np.float32)
        self._index = BlockMaxIndex(self.unit_vectors(examples), len(self._weights))

    def unit_vectors(self, counts: SparseRows) -> SparseRows:
        """Convert term counts to weighted, L2-normalized vectors."""
        nonzero = counts.entries(self._weights[counts.terms] > 0)
        values = nonzero.values * self._weights[nonzero.terms]
        norms = np.sqrt(np.bincount(nonzero.rows, values * values, nonzero.count))
        return nonzero._replace(
            values=(values / norms[nonzero.rows]).astype(np.float32)
        )

    def find(self, counts: SparseRows) -> SparseRows:
        """Return each text's nearest neighbours and their cosine similarities."""
        return self._index.search(self.unit_vectors(counts), self._k)

    def vote(self, nearest: SparseRows) -> np.ndarray:
        """Return scores from -1 to 1, weighting votes by cosine similarity so distant neighbours contribute little."""
        return (
            np.bincount(
                nearest.rows,
                (2 * self.labels[nearest.terms] - 1) * nearest.values,
                nearest.count,
            )
            / self._k
        )


@dataclass(frozen=True)
class Calibration:
    """A logistic function that maps vote scores to probabilities."""

    slope: float
    intercept: float

    def __call__(self, votes: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((self.slope * votes + self.intercept) / 2)

    @classmethod
    def fit(
        cls, votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> "Calibration":
        """Fit Platt scaling (weighted logistic regression on smoothed labels). Predicts 0.5 if fitted on no rows."""
        n_positive = labels.sum()
        targets = np.where(
            labels == 1,
            (n_positive + 1) / (n_positive + 2),
            1 / (len(labels) - n_positive + 2),
        )
        inputs = np.column_stack([votes, np.ones(len(votes))])
        ridge = 1e-4

        def loss(coef: np.ndarray) -> float:
            logits = inputs @ coef
            return (
                weights @ (np.logaddexp(0, logits) - targets * logits)
                + ridge * coef @ coef / 2
            )

        coef = np.zeros(2)
        for _ in range(50):
            probs = cls(*coef)(votes)
            hessian = inputs.T * (
                weights * probs * (1 - probs)
            ) @ inputs + ridge * np.eye(2)
            step = np.linalg.solve(
                hessian, inputs.T @ (weights * (probs - targets)) + ridge * coef
            )
            coef = min((coef - step / 2**halvings for halvings in range(8)), key=loss)
        return (
            cls(*coef)
            if coef[0] >= 0
            else cls.fit(np.zeros(len(votes)), labels, weights)
        )


def out_of_fold_votes(
    examples: SparseRows, labels: np.ndarray, corpus: CorpusStatistics, k: int
) -> np.ndarray:
    """Score each example as unseen text, using term weights and an index built from the other folds."""
    indices = np.arange(examples.count)
    votes = np.zeros(examples.count)
    for fold in range(CALIBRATION_FOLDS):
        held_out = indices % CALIBRATION_FOLDS == fold
        model = NearestExamples(
            examples.vectors(~held_out), labels[~held_out], corpus, k
        )
        for batch_start in range(0, examples.count, 1024):
            in_batch = (
                held_out & (batch_start <= indices) & (indices < batch_start + 1024)
            )
            votes[in_batch] = model.vote(model.find(examples.vectors(in_batch)))
    return votes


def _label_evidence(
    examples: SparseRows, labels: np.ndarray, vocab_size: int
) -> np.ndarray:
    """Return the lower confidence bound of each term's log odds ratio for label 1, clipped at 0."""
    log_odds, variance = [], 0
    for label in (0, 1):
        n_with_term = (
            np.bincount(
                examples.terms[(labels == label)[examples.rows]], minlength=vocab_size
            )
            + 0.5
        )
        n_without_term = (labels == label).sum() + 1 - n_with_term
        log_odds.append(np.log(n_with_term / n_without_term))
        variance += 1 / n_with_term + 1 / n_without_term
    return np.maximum(
        0, log_odds[1] - log_odds[0] - EVIDENCE_STANDARD_ERRORS * np.sqrt(variance)
    )
