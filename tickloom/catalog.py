"""Look up queries, jobs and services by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.plans import (
    accounts,
    bars,
    forecasts,
    loads,
    matching,
    orders,
    streams,
    trades,
)

Query = Callable[[SparkSession, str], DataFrame]


def public_functions(namespace: object) -> dict[str, Callable]:
    """Return a module's or class's public functions, excluding imported and inherited ones."""
    return {
        name: member
        for name, member in vars(namespace).items()
        if inspect.isfunction(member)
        and inspect.getmodule(member) is inspect.getmodule(namespace)
        and not name.startswith("_")
    }


def named_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = loads, bars, trades, matching, orders, accounts, forecasts, streams
    return {
        name: query
        for module in modules
        for name, query in public_functions(module).items()
    }
