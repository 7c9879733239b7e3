"""Exactly-once ingestion of raw trace lines into a typed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.sources.span_lines import classify_lines
from larder.sources.warehouse import Warehouse
from larder.streaming import batches


class SpanIngest:
    """Appends parsed spans to ``streams.spans`` by date and quarantines malformed lines with their raw text.

    Both are written to separate partitions of a single file sink, so each line is read and parsed once and the
    sink's commit log covers both outputs.
    """

    def __init__(self, warehouse: Warehouse, lines: DataFrame):
        self.warehouse = warehouse
        self.path = warehouse.path("streams.spans")
        self._classified = classify_lines(lines).withColumn(
            "line", F.expr("IF(is_damaged, line, NULL)")
        )

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query; see ``batches.start``."""
        writer = self._classified.writeStream.format("parquet").option(
            "path", self.path
        )
        return batches.start(
            writer.partitionBy("is_damaged", "file_date"),
            self.warehouse,
            "span_ingest",
            interval,
        )

    def spans(self) -> DataFrame:
        """Return the parsed spans ingested so far."""
        return self._stored().filter("NOT is_damaged").drop("line", "is_damaged")

    def damaged_lines(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return self._stored().filter("is_damaged").select("seq", "file_date", "line")

    def daily_counts(self) -> DataFrame:
        """Count ingested spans, failed spans and malformed lines per day."""
        return (
            self._stored()
            .groupBy("file_date")
            .agg(
                F.expr("count_if(NOT is_damaged) AS span_count"),
                F.expr("count_if(status = 'error') AS error_count"),
                F.expr("count_if(is_damaged) AS damaged_count"),
            )
        )

    def _stored(self) -> DataFrame:
        return self.warehouse.spark.read.schema(self._classified.schema).parquet(
            self.path
        )
