from concurrent.futures import ThreadPoolExecutor

import pytest

from areal.sources.scratch import checkpoint


@pytest.fixture(scope="session")
def running(request, spark, data):
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""
    selected_tests = (
        test for test in request.session.items if "result" in test.fixturenames
    )
    queries = dict.fromkeys(test.callspec.params["result"] for test in selected_tests)

    def run_query(query):
        return checkpoint(query(spark, data.path))

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in queries}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, running):
    """Return the result of running the query passed to `with_query_result` on `data`."""
    return running[request.param].result()
