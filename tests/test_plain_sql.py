"""Check that each job with a plain SQL equivalent returns exactly the same rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgelens.cli import find_jobs
from forgelens.plain_sql import plain_sql, list_statement_names
from tests.support.compare import assert_matches_sql

JOBS = find_jobs()


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_folder, odd_folder):
    """Run the selected comparisons concurrently, since small datasets leave most cores idle."""
    folders = {"sample": sample_folder, "odd": odd_folder}

    def compare(name: str, data: str) -> None:
        assert_matches_sql(
            JOBS[name](spark, folders[data]), folders[data], plain_sql(name)
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item: pool.submit(compare, **item.callspec.params) for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize(
    "name", [name for name in list_statement_names() if name in JOBS]
)
def test_job_matches_plain_sql(request, comparisons, name, data):
    comparisons[request.node].result()
