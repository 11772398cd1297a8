"""Reports with reference SQL match DuckDB on sample, edge-case and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartpath.queries import catalog
from tests.support.compare import assert_matches_sql, assert_same_rows

REPORTS = catalog()
SQL_BY_REPORT = {
    name: vars(sys.modules[report.__module__]).get(f"{name.upper()}_SQL")
    for name, report in REPORTS.items()
}


def check(spark, name, data_dir):
    result = REPORTS[name](spark, data_dir)
    if SQL_BY_REPORT[name]:
        assert_matches_sql(result, SQL_BY_REPORT[name], data_dir)
    else:
        result.collect()
    plan = result._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plan


@pytest.fixture(scope="module", params=["sample_shop", "awkward_shop", "empty_shop"])
def checks(request, spark):
    """Check the selected reports concurrently, since a single report leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_reports = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
        and item.callspec.params["checks"] == request.param
    )
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(check, spark, name, data_dir) for name in selected_reports}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORTS)
def test_report(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    "wrong", [[(1, 0.5)], [(1, 0.5), (1, 0.5001)], [(1, 0.5), (None, 0.5)]]
)
def test_assert_same_rows_detects_mismatch(wrong):
    with pytest.raises(AssertionError):
        assert_same_rows(wrong, [(1, 0.5), (1, 0.5)])
