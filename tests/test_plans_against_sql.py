"""Test that each plan with a DuckDB reference query matches its results and avoids unscalable operators."""

import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from scenelake.plans.index import all_plans, all_statements
from scenelake.session import session_settings
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    physical_plan,
    collect_dicts,
    run_duckdb_query,
    watching_pins,
)

PLANS, STATEMENTS = all_plans(), all_statements()

# Cartesian products, nested loop joins and row-at-a-time Python UDFs.
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"
)


def assert_scalable(plan: str) -> None:
    assert not UNSCALABLE_OPERATORS.findall(plan)


def run_selected_plans(request, spark, data_dir) -> dict[str, Future]:
    """Collect rows for each plan whose test uses the requesting fixture. Plans run concurrently to save minutes."""

    def run_plan(name):
        result_df = PLANS[name](spark, data_dir)
        assert_scalable(physical_plan(result_df))
        return collect_dicts(result_df)

    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with watching_pins(spark, assert_scalable), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_plan, name) for name in names}


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_plans(request, spark, sample_dir)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        return run_selected_plans(request, spark, odd_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_sample_data(sample_dir, sample_results, name):
    expected = run_duckdb_query(sample_dir, STATEMENTS[name])
    assert expected
    assert_same_rows(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_duckdb_on_edge_cases_with_large_data_settings(
    odd_dir, odd_results, name
):
    expected = run_duckdb_query(odd_dir, STATEMENTS[name])
    assert expected
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("logs_on_day", "GreaterThanOrEqual(logged_at,2021-03-21T00:00)", None),
        (
            "granules_downloaded_on_day",
            "LessThan(downloaded_at,2021-03-22T00:00)",
            None,
        ),
        ("error_bursts", "EqualTo(log_level,ERROR)", "details"),
        ("unconfirmed_uploads", "StringStartsWith(summary,Storing )", "details"),
        ("daily_coverage", "EqualTo(processing_level,Level-1C)", "checksum"),
        ("store_key_collisions", "IsNotNull(checksum)", "content"),
    ],
)
def test_predicate_pushdown_and_column_pruning(spark, sample_dir, name, pushed, unread):
    plan = physical_plan(PLANS[name](spark, sample_dir))
    assert pushed in "".join(re.findall("PushedFilters: .*", plan))
    assert f"{unread}:" not in "".join(re.findall("ReadSchema: .*", plan))
