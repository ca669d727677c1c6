"""Registry of jobs by name, with reference SQL for the jobs that have it."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from types import ModuleType

from pyspark.sql import DataFrame

from gaugecast.plans import (
    cleaning,
    evaluation,
    exploration,
    features,
    forecasting,
    intake,
    neighbors,
    panels,
    refresh,
    splits,
    stations,
    training,
    workflows,
)
from gaugecast.streaming import jobs as streaming

JOB_MODULES = (
    intake,
    cleaning,
    exploration,
    neighbors,
    features,
    splits,
    training,
    stations,
    forecasting,
    evaluation,
    workflows,
    panels,
    refresh,
    streaming,
)


def _is_job(member: object, module: object) -> bool:
    is_module_function = (
        inspect.isfunction(member) and inspect.getmodule(member) is module
    )
    return is_module_function and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "input_dir",
    ]


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in `modules` whose first parameters are `spark` and `input_dir`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if not name.startswith("_") and _is_job(member, module)
    }


JOBS = discover_jobs(*JOB_MODULES)

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in (files("gaugecast") / package / "sql").iterdir()
}
JOBS_WITH_SQL = tuple(name for name in JOBS if name in _SQL_FILES)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB query over the input tables that produces the same rows as the job `name`.

    An `{other}` placeholder in a SQL file is expanded recursively to `other.sql` as a subquery.
    """
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{get_reference_sql(match[1])})", template
    )
