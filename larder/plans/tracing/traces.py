"""Trace-level views: per-trace summaries of visited nodes, and ordered trace steps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.numbering import number_rows
from larder.plans.tracing.call_map import NODE_FIELDS
from larder.sources.scratch import materialize

SUMMARY_FIELDS = (*NODE_FIELDS, "trace_id", "status")
STEP_FIELDS = (*SUMMARY_FIELDS, "dur_ms")
# Placeholder trace ID that groups all spans without one.
UNTRACED = "_"

# SQL expression for a step's label. The Japanese words mean "authentication" and "image delivery".
_PAGE_SUFFIX = "IF(page != '', ' (' || page || ')', '')"
_LABEL = f"""
    CASE kind WHEN 'http' THEN 'HTTP ' || IF(method != '', method || ' ', '') || node || {_PAGE_SUFFIX}
              WHEN 'auth' THEN '認証 ' || node
              WHEN 'img' THEN '画像配信 ' || node || {_PAGE_SUFFIX}
              WHEN 'sql' THEN 'SQL ' || coalesce(nullif(array_join(tables, ', '), ''), node)
              ELSE kind || ' ' || node END"""


def trace_id_or_default() -> Column:
    """Return the span's trace ID, or ``UNTRACED`` if it is null or empty."""
    return F.expr(f"IF(trace_id != '', trace_id, '{UNTRACED}') AS trace_id")


def to_trace_summaries(mapped_spans: DataFrame, *extra_columns: Column) -> DataFrame:
    """Convert each span and its ``nodes`` to a single-step trace summary."""
    summary_columns = (
        F.expr("1L AS step_count"),
        F.expr("status <=> 'error' AS has_error"),
        "nodes",
    )
    return mapped_spans.select(trace_id_or_default(), *extra_columns, *summary_columns)


def combine_summaries(
    summaries: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge summaries by ``keys``, also computing ``extra_aggs``.

    Nodes are exploded and collected into a set, so each group's buffer is bounded by the size of the call map.
    """
    return (
        summaries.selectExpr("*", "posexplode_outer(nodes) AS (place, node)")
        .groupBy(*keys)
        .agg(
            *extra_aggs,
            F.expr("sum(IF(place > 0, 0, step_count)) AS step_count"),
            F.expr("bool_or(has_error) AS has_error"),
            F.expr("sort_array(collect_set(node)) AS nodes"),
        )
    )


def summarize_traces(mapped_spans: DataFrame) -> DataFrame:
    """Return the step count, error flag and sorted visited nodes for each trace."""
    return combine_summaries(to_trace_summaries(mapped_spans), ["trace_id"])


def number_steps(spans: DataFrame) -> DataFrame:
    """Label each span and number it within its trace, starting from 1 in write order."""
    labelled = spans.fillna("", ["node", "kind"]).select(
        "seq", trace_id_or_default(), F.expr(_LABEL).alias("label"), "status", "dur_ms"
    )
    numbered = number_rows(
        materialize(labelled, "trace-steps"), "seq", "step_no", within=["trace_id"]
    )
    return numbered.select("seq", "trace_id", "step_no", "label", "status", "dur_ms")
