"""Readers for the input tables: daily loads, their latest records, and application and platform logs."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.clock import TODAY
from larder.operators.latest import latest_per_key
from larder.operators.partitioning import repartition_by_size
from larder.sources.schemas import (
    DAILY_EXTRACTS,
    EVENT_COLUMNS,
    EXTRACT_COLUMNS,
    PRIMARY_KEYS,
    SCHEMAS,
    SchemaMismatchError,
)

MAX_BYTES_PER_MICRO_BATCH = 256 * 1024**3


class DailyLoad(ABC):
    """Storage-independent interface to a daily snapshot of the shop's tables."""

    @abstractmethod
    def load(self, table: str) -> DataFrame:
        """Return all rows for the load date, including duplicates and keys that were extracted more than once."""

    def delivered(self, table: str) -> DataFrame:
        """Return the same rows as ``load`` with all source columns, including undeclared ones."""
        return self.load(table)

    def current(self, table: str, partition_by: str | None = None) -> DataFrame:
        """Return the day's latest record for each primary key, without the extract metadata columns.

        Set ``partition_by`` to a key column used by a downstream join or aggregation, so both steps share a shuffle.
        The day's rows are counted first, so larger loads produce more tasks rather than larger ones.
        """
        df = (
            repartition_by_size(self.load(table), partition_by)
            if partition_by
            else self.load(table)
        )
        if table not in DAILY_EXTRACTS:
            return df
        return latest_per_key(df, PRIMARY_KEYS[table], "extracted_at").drop(
            *EXTRACT_COLUMNS
        )


@dataclass(frozen=True)
class SourceTables(DailyLoad):
    """Input tables stored under one location as ``<table>.parquet``, each a single file or a directory."""

    spark: SparkSession
    location: str
    load_date: date = TODAY

    def path(self, table: str) -> str:
        """Return the table's expected path."""
        return f"{self.location}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a full table, using its declared schema, if any, to avoid schema inference."""
        reader = (
            self.spark.read.schema(SCHEMAS[table])
            if table in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxBytesPerTrigger", MAX_BYTES_PER_MICRO_BATCH
        )
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self.location}/{{{table}.parquet}}")

    def load(self, table: str) -> DataFrame:
        return self._of_day(table, self.read(table))

    def delivered(self, table: str) -> DataFrame:
        """Raises ``SchemaMismatchError`` if the files lack a declared column, which ``load`` would read as null."""
        actual = self.spark.read.parquet(self.path(table)).schema
        declared = StructType.fromDDL(SCHEMAS[table]) if table in SCHEMAS else actual
        if missing_columns := [
            name for name in declared.names if name not in actual.names
        ]:
            raise SchemaMismatchError(f"{table} lacks the columns {missing_columns}.")
        schema = StructType(
            [
                *declared,
                *(field for field in actual if field.name not in declared.names),
            ]
        )
        return self._of_day(
            table, self.spark.read.schema(schema).parquet(self.path(table))
        )

    def deliveries(self, *event_types: str) -> DataFrame:
        """Return raw application events of the given types, with the columns those types use.

        Events are not deduplicated, which avoids a shuffle where duplicates cannot affect the result.
        """
        columns = dict.fromkeys(
            column for event_type in event_types for column in EVENT_COLUMNS[event_type]
        )
        filtered_events = self.read("app_events").filter(
            F.col("event_type").isin(*event_types)
        )
        return filtered_events.selectExpr("seq", "event_type", *columns)

    def events(self, *event_types: str) -> DataFrame:
        """Return ``deliveries`` with duplicates removed."""
        return self.deliveries(*event_types).distinct()

    def runs(self, *columns: str) -> DataFrame:
        """Return ``run_id`` and the given columns of the platform's job runs, with duplicates removed."""
        return self.read("job_runs").select("run_id", *columns).distinct()

    def _of_day(self, table: str, df: DataFrame) -> DataFrame:
        return (
            df.filter(f"load_date = DATE '{self.load_date}'")
            if table in DAILY_EXTRACTS
            else df
        )
