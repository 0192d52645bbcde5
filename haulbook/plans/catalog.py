"""Registry of runnable jobs, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from haulbook.plans import (
    analytics,
    audits,
    estimates,
    items,
    migration,
    profiling,
    reports,
    streams,
    upkeep,
)
from haulbook.plans.steps import charges as charge_steps
from haulbook.plans.steps import items as item_steps
from haulbook.plans.steps import reports as report_steps

Job = Callable[..., DataFrame]

MAIN_MODULES = (
    reports,
    items,
    audits,
    profiling,
    migration,
    analytics,
    estimates,
    upkeep,
    streams,
)
STEP_MODULES = (charge_steps, item_steps, report_steps)


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given modules, keyed by name in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*MAIN_MODULES, *STEP_MODULES)


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
