import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.helpers import to_pandas


@pytest.fixture(scope="package", autouse=True)
def training_runs(request, spark, tables, tmp_path_factory):
    """Submit the jobs of all selected ``trains`` tests to a thread pool up front.

    Each job is slow but leaves most cores idle, so they benefit from running concurrently.
    """

    def run_job(output_dir, job, **job_kwargs):
        output_kwargs = (
            {"output_dir": output_dir}
            if "output_dir" in inspect.signature(job).parameters
            else {}
        )
        result_df = job(spark, tables, **output_kwargs, **job_kwargs)
        return to_pandas(result_df, *result_df.columns[:2]), output_dir

    marks = {
        item: mark
        for item in request.session.items
        if (mark := item.get_closest_marker("trains"))
    }
    pool = ThreadPoolExecutor(2)
    yield {
        item: pool.submit(run_job, tmp_path_factory.mktemp("trained"), **m.kwargs)
        for item, m in marks.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def trained(request, training_runs):
    """Wait for the test's ``trains`` job and return its result (sorted by the first two columns) and output path."""
    return training_runs[request.node].result()
