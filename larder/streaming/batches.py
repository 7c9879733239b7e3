"""Helpers for starting streaming queries and writing micro-batches idempotently."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.sources.files import has_data_files
from larder.sources.literals import create_literal_df
from larder.sources.warehouse import Warehouse


def start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint in the warehouse.

    With an ``interval`` such as ``"10 seconds"`` it runs indefinitely; otherwise it processes available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", warehouse.path(f"checkpoints.{name}"))
        .trigger(**trigger)
        .start()
    )


class BatchTable:
    """A table with one partition per micro-batch.

    Spark replays interrupted batches. Each batch reads only earlier batches' partitions and overwrites its
    own, so replays are idempotent.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self.spark = warehouse.spark
        self.path = warehouse.path(name)
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition with ``df`` and read it back."""
        df.write.mode("overwrite").parquet(self.folder(batch_id))
        return self.read([batch_id])

    def read(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches without listing other batches' files."""
        return self.scan([self.folder(batch_id) for batch_id in batch_ids])

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been written."""
        return has_data_files(self.spark, self.folder(batch_id))

    def folder(self, batch_id: int) -> str:
        """Return the batch's partition directory."""
        return f"{self.path}/batch_id={batch_id}"

    def scan(self, paths: list[str]) -> DataFrame:
        """Read the given directories of this table."""
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)
