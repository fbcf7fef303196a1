"""Verify that each job with a SQL definition returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from estate_audit.jobs import all_jobs
from estate_audit.sql_definitions import definition, has_definition
from tests.awkward_estate import generate_edge_case_estate
from tests.support import assert_matches_sql, write_exports

JOBS = {name: job for name, job in sorted(all_jobs().items()) if has_definition(name)}


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_estate, tmp_path_factory):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    export_dirs = {
        "realistic": medium_estate,
        "awkward": write_exports(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_estate(seed=1)
        ),
    }

    def compare_to_sql(name: str, estate: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, export_dirs[estate]),
            export_dirs[estate],
            definition(name),
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["estate"]): pool.submit(compare_to_sql, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("estate", ["realistic", "awkward"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_definition(comparisons, name, estate):
    comparisons[name, estate].result()
