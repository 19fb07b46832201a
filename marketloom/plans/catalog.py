"""Discovery of the built-in reports by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from marketloom.plans import (
    audits,
    backtest,
    consensus,
    dashboard,
    forecasts,
    loads,
    portfolios,
    series,
    streams,
    trend,
)

REPORT_MODULES = (
    loads,
    trend,
    dashboard,
    portfolios,
    series,
    consensus,
    backtest,
    audits,
    forecasts,
    streams,
)


def discover_reports() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the report modules, keyed by name."""
    return {
        name: report
        for module in REPORT_MODULES
        for name, report in vars(module).items()
        if inspect.isfunction(report)
        and report.__module__ == module.__name__
        and not name.startswith("_")
    }
