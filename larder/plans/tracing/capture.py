"""Convert the application's request log into spans."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.money import round_to_decimal, total
from larder.functions.text import null_to_empty, normalize_whitespace
from larder.operators.asof import asof_join
from larder.sources.span_lines import DURATION, DURATION_SUM

# Any identifier after one of these keywords is treated as a table. Statements with none get an "unknown" placeholder.
TABLE_PATTERN = r'(?iU)\b(?:FROM|JOIN|INTO|UPDATE)\s+("[^"]+"|[A-Za-z_][\w.]*)'
UNKNOWN_TABLE = "不明"
CLICK_ATTRIBUTION_WINDOW = timedelta(seconds=2)

IS_API_CALL = "startswith(path, '/api')"
IS_IMAGE = "startswith(path, '/static/img')"


def extract_table_names(sql: Column) -> Column:
    """Extract the distinct table names from SQL text, without quotes or schema, in order of first occurrence."""
    matches = F.regexp_extract_all(sql, F.lit(TABLE_PATTERN), 1)
    names = F.transform(
        matches,
        lambda identifier: F.substring_index(F.btrim(identifier, F.lit('"')), ".", -1),
    )
    tables = F.array_distinct(F.array_remove(names, ""))
    return F.coalesce(
        F.nullif(tables, F.expr("CAST(array() AS array<string>)")),
        F.lit([UNKNOWN_TABLE]),
    )


def extract_referrer_page(referrer_column: str) -> Column:
    """Extract the referrer's last two path segments, to distinguish the store and back-office ``signin.html`` pages."""
    url_without_query = f"substring_index(coalesce({referrer_column}, ''), '?', 1)"
    return F.expr(
        f"substring_index(trim(TRAILING '/' FROM {url_without_query}), '/', -2)"
    )


def build_sql_spans(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build one span per SQL statement in each request, retaining the request's ``passthrough_columns``."""
    sql = null_to_empty("statement.sql_text")
    return requests.select(
        *passthrough_columns,
        F.posexplode("statements").alias("earlier_spans", "statement"),
    ).select(
        *passthrough_columns,
        _span_id("earlier_spans"),
        F.lit("db").alias("layer"),
        F.lit("db").alias("node"),
        F.lit("sql").alias("kind"),
        normalize_whitespace(sql).alias("detail"),
        extract_table_names(sql).alias("tables"),
        _duration("statement.dur_ms"),
        F.expr("IF(statement.failed, 'error', 'ok') AS status"),
    )


def build_request_spans(requests: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Build one span per API call or image request, retaining its ``passthrough_columns``.

    A request span ends after its SQL spans, so it is numbered last.
    """
    traced_requests = requests.filter(f"{IS_API_CALL} OR {IS_IMAGE}").withColumns(
        {
            "kind": F.expr(f"IF({IS_API_CALL}, 'http', 'img')"),
            "method": F.expr(f"IF({IS_API_CALL}, coalesce(method, ''), NULL)"),
        }
    )
    return traced_requests.select(
        *passthrough_columns,
        # Count a single field so that nested column pruning skips reading the SQL text.
        _span_id("coalesce(array_size(statements.failed), 0)"),
        F.expr("kind AS layer"),
        F.expr("IF(kind = 'http', path, 'img_static') AS node"),
        "kind",
        F.expr("concat(coalesce(method, 'GET'), ' ', path) AS detail"),
        F.expr("CAST(array() AS array<string>) AS tables"),
        _duration("dur_ms"),
        F.expr("IF(status_code < 400, 'ok', 'error') AS status"),
        extract_referrer_page("referer").alias("page"),
        "method",
    )


def attribute_to_clicks(
    requests: DataFrame,
    clicks: DataFrame,
    attribution_window: timedelta = CLICK_ATTRIBUTION_WINDOW,
) -> DataFrame:
    """Add ``trace_id`` to each request, plus the ``click_seq`` and ``click_trace_id`` of its triggering click, if any.

    An API call is attributed to its client's latest click if that click is less than ``attribution_window`` old.
    Every other request gets its own trace, with a deterministic id that is stable across retries and reruns.
    """
    traced_clicks = clicks.filter("trace_id IS NOT NULL").selectExpr(
        "client_id AS caller", "ts", "seq AS click_seq", "trace_id AS click_trace_id"
    )
    keyed_requests = requests.withColumn(
        "caller", F.expr(f"IF({IS_API_CALL}, client_id, NULL)")
    )
    attributed_requests = asof_join(
        keyed_requests,
        traced_clicks,
        on="caller",
        time="ts",
        within=attribution_window,
        tie_breaker="click_seq",
    )
    fallback_trace_id = (
        "md5(concat_ws(':', 'request', string(seq), string(unix_micros(ts))))"
    )
    return attributed_requests.withColumn(
        "trace_id", F.expr(f"coalesce(click_trace_id, {fallback_trace_id})")
    ).drop("caller")


def capture_spans(requests: DataFrame, clicks: DataFrame) -> DataFrame:
    """Build all request and SQL spans, each with its request's sequence number, timestamp and trace id."""
    traced_requests = attribute_to_clicks(requests, clicks).withColumnRenamed(
        "seq", "request_seq"
    )
    shared_columns = ("request_seq", "trace_id", "ts")
    spans = build_request_spans(traced_requests, *shared_columns).unionByName(
        build_sql_spans(traced_requests, *shared_columns), allowMissingColumns=True
    )
    return spans.withColumn("parent_span_id", F.lit("root"))


def with_capture_order(spans: DataFrame) -> DataFrame:
    """Add a ``seq`` that orders spans by request, with each request's SQL spans before its request span."""
    span_number = "coalesce(try_cast(substring(span_id, 2) AS int), 0)"
    return spans.withColumn(
        "seq", F.expr(f"CAST(request_seq AS decimal(19,0)) * {2**31} + {span_number}")
    )


def compute_daily_span_stats(stored_spans: DataFrame) -> DataFrame:
    """Compute span, error and distinct trace counts and the total duration per day and span kind."""
    return stored_spans.groupBy("file_date", "kind").agg(
        F.count("*").alias("span_count"),
        F.expr("count_if(status = 'error') AS error_count"),
        F.count_distinct("trace_id").alias("trace_count"),
        total("dur_ms", DURATION_SUM).alias("dur_sum"),
    )


def _span_id(index_expr: str) -> Column:
    return F.expr(f"format_string('s%03d', {index_expr} + 1) AS span_id")


def _duration(duration_ms_column: str) -> Column:
    return F.coalesce(round_to_decimal(duration_ms_column, DURATION), F.lit(0)).alias(
        "dur_ms"
    )
