"""Check queries against their reference SQL on both typical and edge-case datasets."""

import json
import math
import sys
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from barcast.functions.display import DISPLAY_FIELDS
from barcast.queries import indicators, loads, logged_runs, reports, screens
from barcast.queries.catalog import all_queries
from tests.comparison import assert_same_rows, run_sql

QUERIES = all_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None))
}
# Absolute tolerance for floating-point error in price differences (e.g. MACD) when prices are in the millions.
PRICE_TOLERANCE = 1e-8


@pytest.fixture(scope="module", params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently since each mostly waits on small tables."""
    tests = (
        item
        for item in request.session.items
        if item.function is test_query_equals_its_statement
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in tests)

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_equals_its_statement(results, data_dir, name):
    expected = run_sql(SQL_BY_QUERY[name], data_dir)
    assert expected.num_rows > 0
    assert_same_rows(results[name].result(), expected, atol=PRICE_TOLERANCE)


def test_deserialized_payloads_match_display_forecasts(spark, data_dir):
    expected = {}
    for row in run_sql(logged_runs.DISPLAY_FORECASTS_SQL, data_dir).to_pylist():
        run_payload = expected.setdefault(
            (row["run_id"], row["job_version"], row["as_of"]), {}
        )
        run_payload[row["symbol"]] = {name: row[name] for name in DISPLAY_FIELDS}
    payload_rows = logged_runs.publish_payloads(spark, data_dir).collect()
    assert len(payload_rows) == len(expected)
    assert {row[:3]: json.loads(row.payload) for row in payload_rows} == expected
    assert all(row.symbols == len(expected[row[:3]]) for row in payload_rows)


def test_approx_quantiles_rank_error_within_half_percent(spark, data_dir):
    sql = f"""
    SELECT feature, market, month_start, list(value ORDER BY value) AS ordered FROM (
        SELECT {loads.MARKET_OF_TICKER} AS market, date_trunc('month', bar_date)::DATE AS month_start,
            unnest(['momentum', 'rsi', 'dist_from_high']) AS feature,
            unnest([momentum, rsi, dist_from_high]) AS value
        FROM ({indicators.ALL_INDICATORS_SQL})
    ) WHERE value IS NOT NULL GROUP BY ALL
    """
    groups = {
        tuple(row.values())[:3]: row["ordered"]
        for row in run_sql(sql, data_dir).to_pylist()
    }
    rows = screens.approx_feature_quantiles(spark, data_dir).collect()
    assert {row[:3]: row.value_count for row in rows} == {
        key: len(groups[key]) for key in groups
    }
    for row in rows:
        values, count = groups[row[:3]], row.value_count
        assert row.p05 <= row.p50 <= row.p95
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            min_rank = max(1, math.floor((quantile - 0.005) * count))
            max_rank = min(count, math.ceil((quantile + 0.005) * count + 1))
            assert (
                values[min_rank - 1] - 1e-9 <= estimate <= values[max_rank - 1] + 1e-9
            )


def test_approx_feed_coverage_within_five_percent(spark, data_dir):
    sql = f"""
    WITH rows AS (
        SELECT date_trunc('month', fetched_at)::DATE AS month_start, ticker, (ticker, bar_date) AS bar
        FROM ({loads.VALID_ROWS_SQL})
    )
    SELECT month_start, count(*) AS valid_rows, count(DISTINCT ticker) AS tickers,
        count(DISTINCT bar) AS bars,
        (SELECT count(DISTINCT bar) FROM rows WHERE month_start <= this.month_start) AS bars_so_far
    FROM rows AS this GROUP BY month_start
    """
    expected_by_month = {
        row["month_start"]: row for row in run_sql(sql, data_dir).to_pylist()
    }
    rows = reports.approx_feed_coverage(spark, data_dir).collect()
    assert sorted(row.month_start for row in rows) == sorted(expected_by_month)
    for row in rows:
        expected = expected_by_month[row.month_start]
        assert row.valid_rows == expected["valid_rows"]
        for name in ("tickers", "bars", "bars_so_far"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)
