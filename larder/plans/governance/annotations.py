"""Read and write comments and tags for warehouse tables.

Annotations are stored in the warehouse, so they persist across sessions. ``ops.catalog_tables`` has the same schema
as the platform's ``catalog_tables`` and supports the same searches.
"""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans.governance import glossary
from larder.sources.literals import create_literal_df
from larder.sources.schemas import SCHEMAS
from larder.sources.warehouse import HIDDEN_PARTITION, Warehouse

ANNOTATIONS_TABLE = "ops.catalog_tables"
_QUALIFIED_NAME_SQL = "schema_name || '.' || table_name"


class Annotation(NamedTuple):
    """Comments and tags for a table and its columns. Entries for columns not in the table are ignored."""

    comment: str
    tags: Mapping[str, str]
    column_comments: Mapping[str, str]
    column_tags: Mapping[str, Mapping[str, str]]


def annotate(warehouse: Warehouse, annotations: Mapping[str, Annotation]) -> None:
    """Overwrite the comments and tags of the given tables. Table data and other tables' annotations are unchanged."""

    def build_catalog_row(table: str, annotation: Annotation) -> tuple:
        columns = [
            (
                column,
                annotation.column_comments.get(column),
                list(annotation.column_tags.get(column, {}).items()),
            )
            for column in warehouse.read(table).columns
        ]
        return (
            warehouse.name,
            *table.split("."),
            annotation.comment,
            list(annotation.tags.items()),
            columns,
        )

    catalog_df = create_literal_df(
        warehouse.spark,
        map(build_catalog_row, annotations, annotations.values()),
        SCHEMAS["catalog_tables"],
    )
    warehouse.replace_partitions(
        ANNOTATIONS_TABLE,
        catalog_df.withColumn(HIDDEN_PARTITION, F.expr(_QUALIFIED_NAME_SQL)),
        HIDDEN_PARTITION,
    )


def annotate_from_glossary(warehouse: Warehouse, tables: Iterable[str]) -> None:
    """Apply the glossary's comments and tags to the given warehouse tables."""

    def build_annotation(table: str) -> Annotation:
        comment = glossary.table_comment(table)
        tags = glossary.get_table_tags(table)
        return Annotation(
            comment, tags, glossary.COLUMN_DESCRIPTIONS, glossary.column_tags(table)
        )

    annotate(warehouse, {table: build_annotation(table) for table in tables})


def read_annotations(warehouse: Warehouse, tables: Iterable[str]) -> DataFrame:
    """Read any stored annotations for the given tables, with ``catalog_name`` set to the current warehouse name."""
    annotations_df = warehouse.read(ANNOTATIONS_TABLE).filter(
        F.expr(_QUALIFIED_NAME_SQL).isin(list(tables))
    )
    return annotations_df.withColumn("catalog_name", F.lit(warehouse.name))


def build_column_report(annotations: DataFrame) -> DataFrame:
    """Flatten ``read_annotations`` output to one row per column, with table and column comments and access control tags."""
    columns_df = annotations.selectExpr(
        "table_name",
        "table_comment",
        "map_from_entries(tags) AS table_tags",
        "inline(table_columns)",
    )
    return columns_df.selectExpr(
        "table_name",
        "column_name",
        "table_comment",
        "column_comment",
        "table_tags['domain'] AS domain",
        "table_tags['data_type'] AS data_type",
        "table_tags['pii'] AS table_pii",
        "map_from_entries(tags)['pii_type'] AS pii_type",
    )
