"""Build training token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the labels and the benchmark. Every stage but
the last preserves the columns of ``docs``; the last returns the index of the written sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from larder.llm import recipe
from larder.llm.decontamination import drop_contaminated
from larder.llm.mixing import mixed_documents
from larder.llm.near_duplicates import drop_near_duplicates
from larder.llm.tables import read_table, prepare_for_text_processing
from larder.llm.token_shards import write_token_shards
from larder.llm.tokenizer import Tokenizer
from larder.llm.toxicity import drop_toxic
from larder.llm.workspace import Workspace
from larder.sources.scratch import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity model."""
    return drop_toxic(
        prepare_for_text_processing(docs), recipe.train_toxicity_model(spark, data_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(prepare_for_text_processing(docs))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(
        prepare_for_text_processing(docs), read_table(spark, data_dir, "benchmark")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample and upsample sources to their target weights. Repeated documents keep their ``doc_id``."""
    return mixed_documents(prepare_for_text_processing(docs), recipe.source_weights)


def write_tokens(
    spark: SparkSession, docs: DataFrame, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shuffled token shards, by default to a new scratch directory."""
    return write_token_shards(
        docs,
        output_dir or scratch_path(spark, "training-shards"),
        Tokenizer.from_file(),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing intermediate results as Parquet."""
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, data_dir, "documents")
    with Workspace(spark, "corpus-pipeline") as workspace:
        for name, stage in transform_stages:
            docs = workspace.store(stage(spark, docs, data_dir), name)
        return write_stage(spark, docs, data_dir, output_dir)
