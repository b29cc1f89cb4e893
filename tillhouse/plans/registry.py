"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    customers,
    load,
    maintenance,
    predictions,
    products,
    quality,
)

_MODULES = (
    load,
    maintenance,
    quality,
    customers,
    products,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def run_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output_dir: str | None = None,
    **options: Any,
) -> DataFrame:
    """Run the named job with any job-specific options. Output tables, if any, are written to ``output_dir``."""
    job = JOBS[name]
    parameters = inspect.signature(job).parameters
    if unknown_options := [option for option in options if option not in parameters]:
        raise ValueError(f"{name} has no option {unknown_options[0]}")
    if "output_dir" in parameters:
        options["output_dir"] = output_dir
    return job(spark, data_dir, **options)
