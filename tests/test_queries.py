"""Check each query against its reference SQL on realistic, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from loanloom.operators.skew import HOT_KEY_ROWS_SETTING
from loanloom.registry import all_queries
from loanloom.sql_checks import list_sql_files
from tests.support import settings

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in list_sql_files()]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

# Force shuffle joins and key salting so that small tables exercise the large-table code paths.
# Also use a non-UTC session time zone.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/Los_Angeles",
    HOT_KEY_ROWS_SETTING: 10,
}


@pytest.fixture(scope="module", params=["sample", "messy", "empty"])
def outcomes(request, spark):
    """Run the selected queries concurrently; return the input directory and a future per query."""
    input_dir = request.getfixturevalue(request.param)
    tests = [test for test in request.session.items if "outcomes" in test.fixturenames]

    def run_query(name):
        return QUERIES[name](spark, input_dir).toArrow()

    conf_overrides = CLUSTER_LIKE_SETTINGS if request.param == "messy" else {}
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)
        return input_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_tables_produce_only_summary_rows(spark, empty, name):
    expected_row_counts = {
        "catalog_inventory": 31,
        "table_checksums": 4,
        "report_insights": 16,
        "portfolio_profile_approx": 27,
        "synth_portfolio_build": 4,
    }
    assert len(QUERIES[name](spark, empty).collect()) == expected_row_counts.get(
        name, 0
    )
