"""Check that every query with a SQL equivalent matches it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from larder.equivalent_sql import statement_files
from larder.registry import QUERIES
from tests.support import assert_same_result, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in statement_files()]
# Sort keys of the queries that guarantee row order.
SORTED_BY = {
    "category_trend": ["order_date", "category_name"],
    "country_totals": ["total_sales"],
    "customer_totals": ["total_sales"],
    "ingestion_for_day": ["table_name"],
    "product_catalog": ["category_name", "product_name"],
    "product_coverage": ["lifetime_sales"],
    "product_totals": ["total_sales"],
    "recent_job_runs": ["run_id"],
    "recent_orders": ["order_id"],
    "reorder_alerts": ["units_in_stock"],
    "top_customers": ["sales_rank"],
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query on tables this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                lambda query, data_dir: query(spark, data_dir).toArrow(),
                QUERIES[case["name"]],
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(request, results, name, tables):
    expected = run_sql(request.getfixturevalue(tables), name)
    actual = results[name, tables].result()
    assert_same_result(actual, expected)
    for column in SORTED_BY.get(name, []):
        assert actual[column].to_pylist() == expected[column].to_pylist()
