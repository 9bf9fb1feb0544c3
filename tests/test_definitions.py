"""Verify that every job with an exact result matches the output of its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table, run_sql
from tillroll.definitions import find_job_sql_files, load_sql_definition
from tillroll.jobs import JOBS


@pytest.fixture(scope="module")
def result_of(spark, request):
    """Provide a cached job result lookup. Jobs mostly wait on small datasets, so each test's jobs run concurrently."""
    futures_by_test = {}

    def get_result(test_func, name, data_dir):
        if test_func not in futures_by_test:
            job_names = [
                item.callspec.params["name"]
                for item in request.session.items
                if item.function is test_func
            ]
            with ThreadPoolExecutor(4) as pool:
                futures_by_test[test_func] = {
                    job_name: pool.submit(run_job, job_name, data_dir)
                    for job_name in job_names
                }
        return futures_by_test[test_func][name].result()

    def run_job(name, data_dir):
        return JOBS[name](spark, data_dir).toArrow()

    return get_result


def assert_matches_definition(result, name, data_dir):
    assert result.num_rows > 0
    assert_same_table(result, run_sql(load_sql_definition(name), data_dir))


@pytest.mark.parametrize("name", find_job_sql_files())
def test_on_typical_tables(result_of, typical, name):
    assert_matches_definition(
        result_of(test_on_typical_tables, name, typical), name, typical
    )


@pytest.mark.parametrize("name", find_job_sql_files())
def test_on_awkward_tables(result_of, awkward, no_shortcuts, name):
    assert_matches_definition(
        result_of(test_on_awkward_tables, name, awkward), name, awkward
    )


@pytest.mark.parametrize("name", JOBS)
def test_empty_tables_give_no_rows(result_of, empty, name):
    assert result_of(test_empty_tables_give_no_rows, name, empty).num_rows == 0
