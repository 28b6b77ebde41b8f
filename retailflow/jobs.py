"""Registry of the reports and jobs that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from retailflow.learning import demand, late_payments, recommendations, segments
from retailflow.plans import (
    affinity,
    audits,
    bucketed_reports,
    catalog,
    customers,
    delivery_reports,
    estimates,
    imports,
    inserts,
    inventory,
    key_changes,
    key_requests,
    layouts,
    line_changes,
    line_edits,
    lookups,
    merging,
    order_desk,
    rebuilds,
    receivables,
    renumbering,
    replay,
    reports,
    sign_ups,
    trading,
)
from retailflow.streaming import feeds, running_figures, sales_reports

_JOB_MODULES = (
    reports,
    receivables,
    inventory,
    lookups,
    catalog,
    estimates,
    affinity,
    audits,
    delivery_reports,
    imports,
    inserts,
    merging,
    rebuilds,
    layouts,
    bucketed_reports,
    order_desk,
    line_edits,
    customers,
    key_changes,
    key_requests,
    renumbering,
    sign_ups,
    replay,
    line_changes,
    trading,
    feeds,
    running_figures,
    sales_reports,
    recommendations,
    demand,
    late_payments,
    segments,
)
_EMPTY = inspect.Parameter.empty


def _is_job(function: Callable) -> bool:
    """Check for a public function that takes a session and folder or source and returns a DataFrame."""
    signature = inspect.signature(function)
    required = [
        param.name for param in signature.parameters.values() if param.default is _EMPTY
    ]
    return (
        not function.__name__.startswith("_")
        and required in (["spark", "folder"], ["spark", "source"])
        and signature.return_annotation == "DataFrame"
    )


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and _is_job(member)
}
