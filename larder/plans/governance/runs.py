"""Reports on the run log. They take one row per run, from the platform's log or a warehouse's ``ops.job_runs``."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.times import utc_date, utc_midnight

REPORT_DAYS = 7
MIN_SUCCESS_PERCENT = 80


def get_latest_runs(runs: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most recently started runs, newest first."""
    selected_df = runs.select("run_id", "job_name", "status", "start_time", "end_time")
    return selected_df.orderBy(F.desc("start_time"), "run_id").limit(limit)


def summarize_daily_runs(
    runs: DataFrame, today: date, lookback_days: int = REPORT_DAYS
) -> DataFrame:
    """Count runs by UTC date, job and status, starting at midnight ``lookback_days`` days before ``today``."""
    recent_runs = _filter_recent_runs(runs, today, lookback_days).withColumn(
        "run_date", utc_date("start_time")
    )
    return recent_runs.groupBy("run_date", "job_name", "status").agg(
        F.count("*").alias("run_count")
    )


def compute_success_rate(
    runs: DataFrame,
    today: date,
    lookback_days: int = REPORT_DAYS,
    min_percent: int = MIN_SUCCESS_PERCENT,
) -> DataFrame:
    """Compute the success percentage of recent runs with a PASS or WARN verdict. No recent runs results in WARN."""
    recent_runs = _filter_recent_runs(runs, today, lookback_days)
    counts = recent_runs.selectExpr(
        "count(*) AS total_runs", "count_if(status = 'SUCCESS') AS success_runs"
    )
    rate = F.expr(
        "CAST(try_divide(CAST(100 * success_runs AS decimal(20,0)), total_runs) AS decimal(4,1))"
    )
    verdict = F.expr(f"IF(success_rate >= {min_percent}, 'PASS', 'WARN')")
    return counts.withColumn("success_rate", rate).withColumn("verdict", verdict)


def summarize_ingestion(runs: DataFrame) -> DataFrame:
    """Count tables attempted, tables loaded and rows loaded for each run with at least one load attempt."""
    return runs.filter("size(loads) > 0").selectExpr(
        "run_id",
        "load_date",
        "bigint(size(loads)) AS tables_attempted",
        "bigint(size(filter(loads, load -> load.status = 'SUCCESS'))) AS tables_loaded",
        "aggregate(loads, 0L, (total, load) -> total + coalesce(load.row_count, 0)) AS total_rows",
    )


def get_table_loads_for_date(runs: DataFrame, load_date: date) -> DataFrame:
    """Return all table loads logged for the load date, ordered by table name."""
    return (
        runs.filter(F.col("load_date") == load_date)
        .selectExpr("run_id", "load_date", "inline(loads)")
        .select(
            "run_id", "table_name", "row_count", "duration_sec", "load_date", "status"
        )
        .orderBy("table_name", "run_id")
    )


def _filter_recent_runs(runs: DataFrame, today: date, lookback_days: int) -> DataFrame:
    return runs.filter(
        F.col("start_time") >= utc_midnight(today - timedelta(days=lookback_days))
    )
