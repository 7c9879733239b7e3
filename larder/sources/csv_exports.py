"""CSV exports, laid out as ``<root>/<export name>/<layer>/<table>/*.csv``. Export names sort chronologically."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructField, StructType

# Spreadsheet-compatible dialect: a header row, and embedded quotes escaped by doubling. The other options
# preserve leading and trailing whitespace and embedded line breaks.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, and spreadsheets are limited to about a million rows.
MAX_ROWS_PER_FILE = 1_000_000


def write_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory, encoding binary columns as hex and nested columns as JSON."""
    serialized = df.select([_cell(field) for field in df.schema])
    serialized.write.options(
        **CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=MAX_ROWS_PER_FILE
    ).csv(path)


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all CSV files of an exported table. Empty strings are read as null."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS, multiLine=True, pathGlobFilter="*.csv")
        .csv(path)
    )


def find_latest_export(spark: SparkSession, root: str, layer: str, table: str) -> str:
    """Return the table's directory in the latest export that contains it, ordered by export name.

    Extracting an archive often duplicates the layer directory, so ``<layer>/<layer>/<table>`` also matches.
    Files are only listed, never opened.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
    files = reader.load(f"{root}/*/{{{layer},{layer}/{layer}}}/{table}")
    directories = files.select(F.regexp_replace("path", "/[^/]+$", "").alias("folder"))
    export_name = F.regexp_extract(
        "folder", f"([^/]+)(/{re.escape(layer)}){{1,2}}/{re.escape(table)}$", 1
    )
    latest = directories.orderBy(export_name.desc(), F.length("folder")).first()
    if latest is None:
        raise FileNotFoundError(
            f"No export under {root} holds CSV files of {layer}.{table}."
        )
    return latest["folder"]


def read_latest_export(
    spark: SparkSession, root: str, layer: str, table: str, schema: StructType | str
) -> DataFrame:
    """Read a table from its latest export under ``root``."""
    return read_export(spark, find_latest_export(spark, root, layer, table), schema)


def _cell(field: StructField) -> Column | str:
    if isinstance(field.dataType, BinaryType):
        return F.hex(field.name).alias(field.name)
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return F.to_json(field.name).alias(field.name)
    return field.name
