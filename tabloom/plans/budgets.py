"""Training budgets. A job's defaults give a quick run over all the rows; its full budget trains for much longer."""

from collections.abc import Callable
from typing import Any


def full_run(**budget: Any) -> Callable[[Callable], Callable]:
    """Return a decorator that stores a job's full-run arguments as ``job.full_run``, for the ``--full`` CLI flag."""

    def decorator(job: Callable) -> Callable:
        job.full_run = budget
        return job

    return decorator
