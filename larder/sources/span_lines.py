"""Trace spans in JSON Lines format: the canonical schema, strict parsing, and date-partitioned file I/O."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.money import round_to_decimal
from larder.functions.times import parse_utc, utc_date
from larder.operators.partitioning import ensure_parallelism

DURATION = "decimal(12,2)"
DURATION_SUM = "decimal(22,2)"

# Span fields and their types in the raw JSON.
SPAN_FIELDS = {
    "trace_id": "string",
    "span_id": "string",
    "parent_span_id": "string",
    "ts": "string",
    "layer": "string",
    "node": "string",
    "kind": "string",
    "detail": "string",
    "tables": "array<string>",
    "dur_ms": "double",
    "status": "string",
    "page": "string",
    "method": "string",
}
# Captured spans also reference their request. They are ordered by ``request_seq`` and the number in ``span_id``.
CAPTURED_FIELDS = SPAN_FIELDS | {"request_seq": "bigint"}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def classify_lines(
    lines: DataFrame, fields: Collection[str] = tuple(SPAN_FIELDS)
) -> DataFrame:
    """Parse ``line`` and add typed span ``fields`` and an ``is_damaged`` flag. Malformed lines get null fields.

    A line is valid only if it is exactly one JSON object. ``from_json`` stops after the first value and would
    accept two concatenated lines, so each line is wrapped in an array with a trailing sentinel that must parse as
    the second element. The sentinel (``_seal``) is the line's own hash, which the line itself cannot contain.
    """
    schema = ", ".join(
        f"{name}: {json_type}"
        for name, json_type in CAPTURED_FIELDS.items()
        if name in fields
    )
    wrapped_json = F.expr("""concat('[', line, ',{"_seal":', xxhash64(line), '}]')""")
    parsed = F.from_json(
        wrapped_json, f"array<struct<{schema}, _seal: bigint>>", _STRICT_JSON
    )
    span = F.expr("IF(get(parts, 1)._seal = xxhash64(line), get(parts, 0), NULL)")
    # The generator blocks predicate pushdown, so each line is parsed once rather than once per filter condition.
    spans = lines.select(
        "*", F.explode_outer(F.array(parsed)).alias("parts")
    ).withColumn("span", span)
    flattened = spans.selectExpr(
        *lines.columns, "span IS NULL AS is_damaged", "span.*"
    ).drop("_seal")
    typed_columns = {
        "ts": parse_utc("ts"),
        "dur_ms": round_to_decimal("dur_ms", DURATION),
    }
    return flattened.withColumns(
        {name: column for name, column in typed_columns.items() if name in fields}
    )


def parse_spans(
    lines: DataFrame, fields: Collection[str] = tuple(SPAN_FIELDS)
) -> DataFrame:
    """Parse a scan's ``line`` column into typed spans, preserving other columns and dropping malformed lines.

    Spark cannot prune fields from a strict parse, so it is faster to request only the required ``fields``.
    """
    return (
        classify_lines(ensure_parallelism(lines), fields)
        .filter("NOT is_damaged")
        .drop("line", "is_damaged")
    )


def parse_spans_of_kind(
    lines: DataFrame, kind: str, fields: Collection[str]
) -> DataFrame:
    """Parse spans of one kind, prefiltering to lines that contain ``kind`` or a Unicode escape that may encode it."""
    line = F.col("line")
    return parse_spans(
        lines.filter(line.contains(kind) | line.contains("\\u")), fields
    ).filter(F.col("kind") == kind)


def write_span_files(spans: DataFrame, path: str) -> None:
    """Write typed spans as JSON Lines partitioned by UTC date, overwriting only the dates present in ``spans``."""
    fields = [name for name in CAPTURED_FIELDS if name in spans.columns]
    by_day = spans.select(*fields, utc_date("ts").alias("file_date")).hint(
        "rebalance", "file_date"
    )
    writer = by_day.write.options(
        timeZone="UTC", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSS"
    )
    writer.partitionBy("file_date").option("partitionOverwriteMode", "dynamic").json(
        path, mode="overwrite"
    )


def read_span_files(
    spark: SparkSession, path: str, fields: Collection[str] = tuple(SPAN_FIELDS)
) -> DataFrame:
    """Read typed spans from a directory of daily files, including the ``file_date`` partition column."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    if "file_date" not in lines.columns:
        lines = lines.withColumn("file_date", F.lit(None).cast("date"))
    return parse_spans(lines, fields)
