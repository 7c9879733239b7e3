"""Registry of runnable queries by name, used by the CLI and by tools that iterate over all queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from larder.plans.changes import queries as changes
from larder.plans.forecasting import queries as forecasting
from larder.plans.governance import queries as governance
from larder.plans.refresh import queries as refresh
from larder.plans.sales import queries as sales
from larder.plans.shop import queries as shop
from larder.plans.tracing import queries as tracing
from larder.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        refresh,
        sales,
        shop,
        changes,
        governance,
        tracing,
        streaming,
        forecasting,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
