"""Table-level lineage derived from job run logs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import flag_found_values
from larder.operators.reachability import find_nearest_origins, shortest_paths
from larder.plans.governance.catalog import has_tags
from larder.plans.refresh.daily import MART_SOURCES
from larder.plans.sales.silver import SILVER_SOURCES
from larder.sources.literals import create_literal_df

# Lineage edges required by the platform design, as (source, target) pairs.
EXPECTED_LINEAGE_EDGES = (
    *((f"bronze.{table}", f"silver.{table}") for table in SILVER_SOURCES),
    *((source, mart) for mart, sources in MART_SOURCES.items() for source in sources),
)


def extract_lineage_edges(runs: DataFrame) -> DataFrame:
    """Return the ``source`` and ``target`` of each lineage entry. One is null for read-only or write-only entries."""
    entries = runs.selectExpr("explode(lineage) AS entry")
    return entries.selectExpr(
        "entry.source_table_full_name AS source",
        "entry.target_table_full_name AS target",
    )


def filter_lineage_by_catalog(runs: DataFrame, catalog: str) -> DataFrame:
    """Return lineage entries whose source or target is in the catalog, with their run IDs."""
    in_catalog = [
        F.col(f"{endpoint}_table_full_name").startswith(f"{catalog}.")
        for endpoint in ("source", "target")
    ]
    return runs.selectExpr("run_id", "inline(lineage)").filter(
        in_catalog[0] | in_catalog[1]
    )


def check_lineage_edges(
    runs: DataFrame,
    catalog: str,
    expected: Iterable[tuple[str, str]] = EXPECTED_LINEAGE_EDGES,
) -> DataFrame:
    """Mark each expected direct lineage edge as PASS or MISS. Every row includes the found and missed counts."""
    qualified_edges = [
        (f"{catalog}.{source}", f"{catalog}.{target}") for source, target in expected
    ]
    expected_df = create_literal_df(
        runs.sparkSession, qualified_edges, "source string, target string"
    )
    return flag_found_values(expected_df, extract_lineage_edges(runs)).selectExpr(
        "source AS source_table",
        "target AS target_table",
        "IF(found, 'PASS', 'MISS') AS status",
        "count_if(found) OVER () AS found_count",
        "count_if(NOT found) OVER () AS missed_count",
    )


def find_downstream_tables(runs: DataFrame) -> DataFrame:
    """Return each table's direct and transitive downstream tables, excluding itself, with the minimum hop count."""
    return shortest_paths(extract_lineage_edges(runs)).selectExpr(
        "source AS upstream_table", "target AS downstream_table", "hops"
    )


def find_pii_exposed_tables(runs: DataFrame, tables: DataFrame) -> DataFrame:
    """Find tables downstream of a ``pii=true`` table that lack the tag themselves, with the nearest PII source."""
    pii_tables = tables.filter(has_tags(F.col("tags"), {"pii": "true"}))
    origins = pii_tables.selectExpr(
        "concat_ws('.', catalog_name, schema_name, table_name) AS node"
    )
    exposed_tables = find_nearest_origins(extract_lineage_edges(runs), origins)
    return exposed_tables.selectExpr(
        "node AS table_full_name", "hops", "origin AS nearest_source"
    )
