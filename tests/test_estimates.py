"""Check that approximate queries match the exact results within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from larder.plans.sales import queries as sales
from larder.plans.tracing import queries as tracing
from tests.support import collect_rows, run_sql, collect_sorted_rows

pytestmark = pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])


def assert_near_quantile(value, sorted_values: list, quantile: float) -> None:
    if not sorted_values:
        assert value is None
        return
    assert value in sorted_values
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = 0.001 * len(sorted_values) + 1
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_sales_percentiles_are_observed_totals_within_rank_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    totals = sorted(
        run_sql(data_dir, "product_totals")["total_sales"].drop_null().to_pylist()
    )
    result = collect_sorted_rows(sales.product_sales_distribution(spark, data_dir))
    assert [row[0] for row in result] == [1, 10, 25, 50, 75, 90, 99]
    for percentile, product_count, value in result:
        assert product_count == len(totals)
        assert_near_quantile(value, totals, percentile / 100)


def test_latency_percentiles_are_observed_durations_within_rank_tolerance(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row[:3]: row[3]
        for row in collect_rows(run_sql(data_dir, "sorted_handler_durations"))
    }
    result = {
        row[:3]: row[3:]
        for row in collect_rows(tracing.handler_latency_percentiles(spark, data_dir))
    }
    assert result.keys() == exact.keys()
    for handler, percentiles in result.items():
        for value, quantile in zip(percentiles, (0.5, 0.95, 0.99)):
            assert_near_quantile(value, exact[handler], quantile)


def test_reach_is_within_five_percent(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    exact = {
        row[:4]: row[4:]
        for row in collect_rows(run_sql(data_dir, "exact_category_reach"))
    }
    result = {
        row[:4]: row[4:]
        for row in collect_rows(sales.category_monthly_reach(spark, data_dir))
    }
    assert result.keys() == exact.keys()
    for group, estimates in result.items():
        assert estimates == pytest.approx(exact[group], rel=0.05, abs=2)
