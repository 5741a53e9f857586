"""Registry of plans by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tidewatch.plans import (
    alerting,
    drilldown,
    estimates,
    ingestion,
    predictions,
    reports,
    retention,
    streams,
    usage,
    users,
)

PLAN_MODULES = (
    reports,
    alerting,
    usage,
    retention,
    users,
    ingestion,
    streams,
    estimates,
    predictions,
    drilldown,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `PLAN_MODULES`, keyed by name."""
    return {
        name: plan
        for module in PLAN_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }
