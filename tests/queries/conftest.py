"""Run the queries referenced by the selected tests concurrently.

On small tables a query spends most of its time waiting on a sequence of short Spark jobs, so running
several in parallel, with one SparkSession per thread, speeds up the suite considerably.
"""

import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

CONCURRENT_QUERIES = 4


@pytest.fixture(scope="package")
def answers(request, spark):
    thread_local = threading.local()

    def init_session():
        thread_local.session = spark.newSession()

    def run_query(query, data_dir):
        return query(thread_local.session, data_dir).collect()

    pool = ThreadPoolExecutor(CONCURRENT_QUERIES, initializer=init_session)
    futures = {}

    def get_or_submit_query(item):
        tables = request.getfixturevalue(
            "sample" if "sample" in item.fixturenames else "tables"
        )
        key = item.get_closest_marker("query").kwargs["run"], tables.folder
        if key not in futures:
            futures[key] = pool.submit(run_query, *key)
        return futures[key]

    yield {
        item: get_or_submit_query(item)
        for item in request.session.items
        if item.get_closest_marker("query")
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, answers):
    """Return the rows of the query in the test's marker, run on `sample` if the test uses that fixture, else on `tables`."""
    return answers[request.node].result()
