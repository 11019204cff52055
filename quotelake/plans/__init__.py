"""End-to-end jobs. Each takes a SparkSession and a ``Dataset`` directory and returns a DataFrame.

Jobs that write tables also take an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Rerunning a job with the same ``output`` resumes a store or stream,
applies the model saved there, or adds a new version of an export.

The ``.sql`` file next to a job is its DuckDB reference query, written for clarity rather than
performance. The tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources


def all_jobs() -> dict[str, Callable]:
    """Return all jobs by name: the public functions defined in the modules of each subpackage."""
    subpackages = [
        package.name
        for package in pkgutil.iter_modules(__path__, f"{__name__}.")
        if package.ispkg
    ]
    modules = [
        import_module(module.name)
        for package in subpackages
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        )
    ]
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


def read_expected_sql(job: Callable) -> str:
    """Read a job's DuckDB reference query from the ``.sql`` file in its package."""
    package = job.__module__.rpartition(".")[0]
    return (
        resources.files(package)
        .joinpath(f"{job.__name__}.sql")
        .read_text(encoding="utf-8")
    )
