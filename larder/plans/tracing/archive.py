"""Date-partitioned archive of raw trace lines, with a retention period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.warehouse import Warehouse

RETENTION_DAYS = 7


class TraceLogArchive:
    """A copy of the trace lines, partitioned by ``file_date`` and sorted by ``seq`` within each file.

    The archive creates its own managed table in a new scratch directory, so expiring partitions can only delete
    files that the archive wrote.
    """

    def __init__(self, lines: DataFrame):
        self._spark = lines.sparkSession
        warehouse = Warehouse(self._spark)
        warehouse.create_layer("archive")
        self._table = warehouse.sql_name("archive.trace_lines")
        sorted_lines = lines.sortWithinPartitions("file_date", "seq")
        sorted_lines.write.format("parquet").partitionBy("file_date").saveAsTable(
            self._table
        )

    def read(self) -> DataFrame:
        """Return the currently archived lines."""
        return self._spark.table(self._table)

    def days(self) -> list[date]:
        """Return the partition dates, oldest first."""
        partitions = self._spark.sql(f"SHOW PARTITIONS {self._table}").collect()
        return sorted(
            date.fromisoformat(partition.removeprefix("file_date="))
            for (partition,) in partitions
        )

    def expire(self, today: date, retention_days: int = RETENTION_DAYS) -> list[date]:
        """Drop partitions older than ``retention_days`` and return their dates. No other file is read or written."""
        expired_dates = [
            day for day in self.days() if day < today - timedelta(days=retention_days)
        ]
        if expired_dates:
            partition_specs = ", ".join(
                f"PARTITION (file_date = '{day}')" for day in expired_dates
            )
            self._spark.sql(f"ALTER TABLE {self._table} DROP {partition_specs}")
        return expired_dates


def build_retention_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each date's line counts before and after expiry, and whether its partition was deleted."""
    combined = before.selectExpr("file_date", "false AS is_after").union(
        after.selectExpr("file_date", "true")
    )
    counts = (
        F.expr("count_if(NOT is_after) AS lines_before"),
        F.expr("count_if(is_after) AS lines_after"),
    )
    return (
        combined.groupBy("file_date")
        .agg(*counts)
        .withColumn("deleted", F.expr("lines_after = 0"))
    )
