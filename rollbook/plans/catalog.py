"""Registry of reports by name, used by the CLI and schedulers."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rollbook.plans import (
    admissions,
    attendance,
    cleaned,
    consistency,
    corrections,
    curation,
    dashboard,
    exams,
    features,
    forecast,
    offerings,
    outcomes,
    profiling,
    propensity,
    quality,
    retention,
)

_REPORT_MODULES = (
    curation,
    cleaned,
    corrections,
    profiling,
    quality,
    consistency,
    dashboard,
    admissions,
    offerings,
    attendance,
    exams,
    outcomes,
    retention,
    features,
    propensity,
    forecast,
)

# A report is a public function of a report module whose first parameters are (spark, source).
REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _REPORT_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}
