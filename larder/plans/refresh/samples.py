"""Export table samples as CSV for previewing the data."""

import logging
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from larder.session import SPARK_ERRORS, run_concurrently
from larder.sources.csv_exports import read_export, write_export
from larder.sources.literals import create_literal_df
from larder.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FULL_EXPORT_MAX_ROWS = 100
SAMPLE_ROWS = 10
# List the most refined layers first. Any other layers follow alphabetically.
LAYER_ORDER = ("gold", "silver", "bronze", "ops")


class ExportedTable(NamedTuple):
    """Metadata for one exported table."""

    layer: str
    table_name: str
    total_rows: int
    exported_rows: int
    mode: str


def find_tables(warehouse: Warehouse) -> list[str]:
    """List all warehouse tables in ``LAYER_ORDER``. Layers that cannot be listed are logged and skipped."""
    layers, tables = warehouse.layers(), []
    for layer in sorted(layers, key=[*LAYER_ORDER, *layers].index):
        try:
            tables += warehouse.tables(layer)
        except SPARK_ERRORS as error:
            logger.warning("Could not list %s: %.500s", layer, error)
    return tables


def export_samples(
    spark: SparkSession,
    tables: Iterable[str],
    read_table: Callable[[str], DataFrame],
    export_root: str,
    full_export_max_rows: int = FULL_EXPORT_MAX_ROWS,
    sample_rows: int = SAMPLE_ROWS,
) -> list[ExportedTable]:
    """Export small tables in full and samples of large ones, plus a ``contents`` table listing them in input order.

    Table names have the form ``layer.table``. Empty tables are skipped; unreadable ones are logged and skipped.
    Output is written to a new directory under ``export_root``, named with the current UTC timestamp.
    """
    export_dir = f"{export_root}/{datetime.now(UTC):%Y-%m-%dT%H%M%S.%f}"

    def export_table(table: str) -> ExportedTable | None:
        try:
            df = read_table(table)
            total_rows = df.count()
            is_full_export = total_rows <= full_export_max_rows
            # Collecting a limit stops scanning once it has enough rows, whereas writing it would open every file.
            arrow_table = df.limit(
                full_export_max_rows if is_full_export else sample_rows
            ).toArrow()
        except SPARK_ERRORS as error:
            logger.warning("Could not read %s: %.500s", table, error)
            return None
        if total_rows == 0:
            return None
        layer, name = table.split(".")
        table_dir = f"{export_dir}/{layer}/{name}"
        write_export(
            spark.createDataFrame(arrow_table, df.schema).coalesce(1), table_dir
        )
        exported_rows = read_export(
            spark, table_dir, ", ".join(f"`{column}` string" for column in df.columns)
        ).count()
        return ExportedTable(
            layer,
            name,
            total_rows,
            exported_rows,
            "full" if is_full_export else "sample",
        )

    exports = list(filter(None, run_concurrently(spark, export_table, tables)))
    write_export(
        build_table_of_contents(spark, exports).coalesce(1), f"{export_dir}/contents"
    )
    return exports


def build_table_of_contents(
    spark: SparkSession, exports: Iterable[ExportedTable]
) -> DataFrame:
    """Return one row per exported table with its display name and 1-based position."""
    indexed_exports = enumerate(exports, 1)
    rows = [
        (layer, name, f"{name} ({layer})", position, *rest)
        for position, (layer, name, *rest) in indexed_exports
    ]
    schema = """
        layer string, table_name string, sheet_name string, export_position int, total_rows bigint,
        exported_rows bigint, mode string"""
    return create_literal_df(spark, rows, schema)
