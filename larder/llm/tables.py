"""Read corpus tables stored as ``<table>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators.partitioning import ensure_parallelism

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a full table using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def prepare_for_text_processing(docs_df: DataFrame) -> DataFrame:
    """Parallelize a scan across the cores and lower the session's Arrow batch size unless it is already configured.

    Batches of full documents would otherwise reach Spark's 64 MB default, and each task holds several off-heap
    copies of a batch across the JVM and its Python worker.
    """
    conf = docs_df.sparkSession.conf
    conf.set(_ARROW_BATCH_BYTES, conf.get(_ARROW_BATCH_BYTES, "2m"))
    return ensure_parallelism(docs_df)
