"""Test that results are unchanged when shuffle output is lost mid-job, as happens on executor loss."""

import pytest

from scenelake.plans.index import all_plans, all_statements
from tests.support import assert_same_rows, run_duckdb_query


@pytest.mark.usefixtures("as_if_large", "losing_shuffle_output")
@pytest.mark.parametrize(
    "name",
    [
        "acquire_default_day",
        "append_job_log",
        "apply_granule_changes",
        "catalogue_search",
    ],
)
def test_jobs_that_number_rows_or_write_files_tolerate_shuffle_loss(
    spark, odd_dir, name
):
    assert_same_rows(
        all_plans()[name](spark, odd_dir),
        run_duckdb_query(odd_dir, all_statements()[name]),
    )
