"""The layered warehouse: external tables under one location, registered in the session catalog."""

import hashlib
import os
from collections.abc import Collection, Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import sql_text
from larder.session import run_concurrently
from larder.sources.files import has_data_files, list_subfolders
from larder.sources.schemas import SchemaMismatchError
from larder.sources.scratch import scratch_path

# Partition column used only for file layout. It is dropped on read.
HIDDEN_PARTITION = "_partition"
# Top-level directories that do not contain warehouse tables.
NOT_LAYERS = ("checkpoints", "exports", "information_schema", "models")


class Warehouse:
    """Tables named ``layer.table`` and stored at ``<location>/<layer>/<table>``.

    A table's SQL name is ``<name>_<layer>.<table>``, so each location needs a unique name. Namespaces and tables are
    created on first write and reuse files from earlier sessions, so no persistent metastore is required.
    If no location is given, a new, empty warehouse is created in the scratch directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        name: str | None = None,
        file_format: str = "parquet",
    ):
        self.spark = spark
        location = location or scratch_path(spark, "warehouse")
        # The catalog would resolve a relative path against its own directory.
        self.location = (
            location.rstrip("/")
            if urlparse(location).scheme
            else os.path.abspath(location)
        )
        self.name = (
            name or f"larder_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.file_format = file_format

    def sql_name(self, table: str) -> str:
        """Return the table's qualified SQL name."""
        return f"{self.name}_{table}"

    def path(self, table: str) -> str:
        """Return the table's data directory."""
        return f"{self.location}/{table.replace('.', '/')}"

    def create_layer(self, layer: str) -> None:
        """Create the layer's namespace if it does not exist."""
        location = sql_text(f"{self.location}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.sql_name(layer)} LOCATION {location}"
        )

    def exists(self, table: str) -> bool:
        """Return whether the table is in the catalog or has data files from an earlier session."""
        return self.spark.catalog.tableExists(self.sql_name(table)) or has_data_files(
            self.spark, self.path(table)
        )

    def has_rows(self, table: str) -> bool:
        """Return whether the table exists and is not empty."""
        return self.exists(table) and not self.read(table).isEmpty()

    def layers(self) -> list[str]:
        """List the layers found in storage."""
        return [
            layer
            for layer in list_subfolders(self.spark, self.location)
            if layer not in NOT_LAYERS
        ]

    def tables(self, layer: str) -> list[str]:
        """List the layer's tables found in storage, excluding temporary (underscore-prefixed) tables."""
        return [
            f"{layer}.{name}" for name in list_subfolders(self.spark, self.path(layer))
        ]

    def partitions(self, table: str) -> list[str]:
        """List the table's partition values as they appear in its directory names."""
        return [
            dir_name.partition("=")[2]
            for dir_name in list_subfolders(self.spark, self.path(table))
        ]

    def read(self, table: str) -> DataFrame:
        """Read a table from the catalog, falling back to files written by an earlier session."""
        if self.spark.catalog.tableExists(self.sql_name(table)):
            return self.spark.table(self.sql_name(table)).drop(HIDDEN_PARTITION)
        return self.spark.read.load(
            self.path(table), self.file_format, mergeSchema=True
        ).drop(HIDDEN_PARTITION)

    def widen(self, table: str, df: DataFrame) -> DataFrame:
        """Evolve the table's schema with new columns from ``df``, and return ``df`` with missing columns as null."""
        name = self.sql_name(table)
        table_types = dict(
            self.spark.table(name).dtypes
            if self.spark.catalog.tableExists(name)
            else df.dtypes
        )
        if new_columns := [
            f"`{column}` {data_type}"
            for column, data_type in df.dtypes
            if column not in table_types
        ]:
            self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_columns)})")
        return df.withColumns(
            {
                col: F.lit(None).cast(table_types[col])
                for col in table_types.keys() - df.columns
            }
        )

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored table."""
        return self._insert(table, df, overwrite=True)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to the table and return the stored table."""
        return self._insert(table, df, overwrite=False)

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Collection[str] = ()
    ) -> int:
        """Overwrite the partitions present in ``df`` and return the number of rows written.

        Partitions listed in ``values`` are truncated if ``df`` has no rows for them. All others are unchanged.
        """
        observation = Observation()
        observed = df.observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(column).alias("partitions"),
        )
        self._insert(table, observed, overwrite=True, partition_column=column)
        empty_query = (
            f"SELECT {', '.join(['NULL'] * (len(df.columns) - 1))} WHERE false"
        )
        for value in set(values) - set(observation.get["partitions"]):
            partition_spec = f"PARTITION ({column} = {sql_text(value)})"
            self.spark.sql(
                f"INSERT OVERWRITE {self.sql_name(table)} {partition_spec} {empty_query}"
            )
        return observation.get["rows"]

    def _insert(
        self,
        table: str,
        df: DataFrame,
        overwrite: bool,
        partition_column: str | None = None,
    ) -> DataFrame:
        name = self.sql_name(table)
        if not self.spark.catalog.tableExists(name):
            self._create(table, df, partition_column)
        columns = self.spark.table(name).columns
        if set(columns) != set(df.columns):
            raise SchemaMismatchError(
                f"{table} has the columns {columns}, but the rows to store have {df.columns}."
            )
        (df if df.columns == columns else df.select(columns)).write.insertInto(
            name, overwrite
        )
        return self.spark.table(name)

    def _create(self, table: str, df: DataFrame, partition_column: str | None) -> None:
        self.create_layer(table.split(".")[0])
        columns = ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)
        partition_clause = f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({partition_column})"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)} ({columns}) USING {self.file_format} "
            f"{partition_clause if partition_column else ''} LOCATION {sql_text(self.path(table))}"
        )
        if partition_column and has_data_files(self.spark, self.path(table)):
            self.spark.catalog.recoverPartitions(self.sql_name(table))
