"""k-nearest-neighbour toxicity scoring that returns the nearest labelled examples as evidence.

A bounded sample of the labelled documents is indexed and sent to every task, so scoring needs no shuffle.
Document frequencies come from the whole corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.block_max import SparseRows
from larder.llm.fingerprints import BottomK
from larder.llm.neighbours import (
    Calibration,
    CorpusStatistics,
    NearestExamples,
    Vocabulary,
    count_terms,
    out_of_fold_votes,
)
from larder.llm.ordering import draw
from larder.llm.words import iter_chunks, to_list_array
from larder.llm.workspace import Workspace
from larder.operators.joins import union_all

REJECT_THRESHOLD = 0.7
VERDICT_TYPE = "struct<score: double, evidence: array<struct<doc_id: long, toxic: int, cosine: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, as returned by ``fit_toxicity``."""

    vocabulary: Vocabulary
    examples: NearestExamples
    example_ids: np.ndarray
    calibration: Calibration

    def judge(self, text: Column | str) -> Column:
        """Return a struct of ``score`` (probability that the whole text is toxic) and ``evidence`` (nearest first).

        A text that is null, empty or shares no term with any example gets no evidence and the score of a tied
        vote. Similarity ties are broken by label (non-toxic first), then by ascending id. The result depends only
        on the text, so duplicate rows get identical results.
        """

        @F.arrow_udf(VERDICT_TYPE)
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._verdicts(texts[chunk]) for chunk in iter_chunks(texts)]
            )

        return toxicity(text)

    def _verdicts(self, texts: pa.Array) -> pa.StructArray:
        nearest = self.examples.find(self.vocabulary.encode(count_terms(texts)))
        neighbours = pa.StructArray.from_arrays(
            [
                self.example_ids[nearest.terms],
                self.examples.labels[nearest.terms],
                np.minimum(nearest.values, 1),
            ],
            ["doc_id", "toxic", "cosine"],
        )
        evidence = to_list_array(
            neighbours, np.searchsorted(nearest.rows, np.arange(len(texts) + 1))
        )
        scores = self.calibration(self.examples.vote(nearest))
        return pa.StructArray.from_arrays([scores, evidence], ["score", "evidence"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    num_neighbours: int = 5,
    max_examples_per_label: int = 2000,
    max_example_bytes: int = 32 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the corpus ``docs`` using ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    The examples are a seeded sample of whole documents, capped at ``max_examples_per_label`` per label and at
    ``max_example_bytes`` of text in total. Scores are calibrated on out-of-fold votes, reweighted to the original
    class distribution. Null labels and labels without a document are ignored, and conflicting labels resolve to 1.
    Examples are deduplicated by id and by text. If there are no examples, every score is 0.5.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    with Workspace(docs.sparkSession, "toxicity") as workspace:
        matched_labels = workspace.store(
            valid_labels.join(texts, "doc_id", "left_semi"), "labels"
        )
        label_counts = dict(matched_labels.groupBy("toxic").count().collect())
        sample = workspace.store(
            _draw_sample(texts, matched_labels, max_examples_per_label, seed), "sample"
        )
        examples = _collect_sample(sample, max_example_bytes)

    classes = examples["toxic"].to_numpy()
    vocabulary, term_counts = _example_terms(examples["text"].combine_chunks())
    corpus_stats = compute_corpus_statistics(texts, vocabulary)
    weights = np.array([label_counts.get(label, 0) for label in (0, 1)]) / np.bincount(
        classes, minlength=2
    ).clip(1)
    votes = out_of_fold_votes(term_counts, classes, corpus_stats, num_neighbours)
    return ToxicityModel(
        vocabulary,
        NearestExamples(term_counts, classes, corpus_stats, num_neighbours),
        examples["doc_id"].to_numpy(),
        Calibration.fit(votes, classes, weights[classes]),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Return the rows whose toxicity score is below ``threshold``, with their columns unchanged."""
    return docs.filter(model.judge("text")["score"] < threshold)


def compute_corpus_statistics(
    docs: DataFrame, vocabulary: Vocabulary
) -> CorpusStatistics:
    """Compute document frequencies. Each task emits one count per term, and the result is vocabulary-sized."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        num_docs = 0
        for batch in batches:
            num_docs += batch.num_rows
            for chunk in iter_chunks(batch["text"]):
                counts += np.bincount(
                    vocabulary.encode(count_terms(batch["text"][chunk])).terms,
                    minlength=len(counts),
                )
        # Reuse the unknown-term slot to hold the document count.
        counts[Vocabulary.UNKNOWN] = num_docs
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "term long, documents long"
    )
    totals = (
        partial_counts.groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    frequencies = np.zeros(len(vocabulary), np.int64)
    frequencies[totals["term"].to_numpy()] = totals["documents"].to_numpy()
    num_docs, frequencies[Vocabulary.UNKNOWN] = int(frequencies[Vocabulary.UNKNOWN]), 0
    return CorpusStatistics(num_docs, frequencies)


def _draw_sample(
    texts: DataFrame, labels: DataFrame, per_label: int, seed: int
) -> DataFrame:
    candidates = labels.withColumn("draw", draw(seed, "doc_id"))
    sampled = union_all(
        candidates.filter(F.col("toxic") == label).orderBy("draw").limit(per_label)
        for label in (0, 1)
    )
    joined = texts.join(F.broadcast(sampled), "doc_id")
    examples = joined.groupBy("doc_id", "toxic", "draw").agg(
        F.coalesce(F.max("text"), F.lit("")).alias("text")
    )
    # Deduplicate on the minimum shingle hash, which near-duplicates usually share. Otherwise many copies of one
    # toxic text would make all of its words look toxic.
    duplicate_groups = examples.groupBy("toxic", F.get(BottomK().sketch("text"), 0))
    return duplicate_groups.agg(
        F.min(F.struct("draw", "doc_id", "text")).alias("first")
    ).select("toxic", "first.*")


def _collect_sample(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect texts greedily in ``draw`` order, within a budget of half of ``max_bytes`` per label."""
    remaining_bytes = [max_bytes // 2] * 2
    selected_ids = []
    for _, doc_id, label, size in sorted(
        sample.select("draw", "doc_id", "toxic", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_ids.append(str(doc_id))
    examples = sample.filter(
        f"doc_id IN ({', '.join(selected_ids) or 'NULL'})"
    ).toArrow()
    return examples.sort_by([("toxic", "ascending"), ("doc_id", "ascending")])


def _example_terms(texts: pa.Array) -> tuple[Vocabulary, SparseRows]:
    batches = [texts[chunk] for chunk in iter_chunks(texts)]
    vocabulary = Vocabulary(
        np.concatenate([np.unique(count_terms(batch).terms) for batch in batches])
    )
    return vocabulary, SparseRows.stack(
        [vocabulary.encode(count_terms(batch)) for batch in batches]
    )
