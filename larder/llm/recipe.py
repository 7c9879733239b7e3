"""Corpus-specific configuration shared by the reports and the pipeline."""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from larder.llm.flow import Source
from larder.llm.tables import read_table, prepare_for_text_processing
from larder.llm.toxicity import ToxicityModel, fit_toxicity
from larder.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("allow", "com"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)


def source_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign ``SOURCE_WEIGHTS`` to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of documents reserved for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_toxicity(
        prepare_for_text_processing(read_table(spark, data_dir, "documents")),
        train_labels_df,
    )
