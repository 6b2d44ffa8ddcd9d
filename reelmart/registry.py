"""Registry of named queries. Each takes a Spark session and a source directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from reelmart.learning import queries as learning
from reelmart.plans.queries import feeds, layouts, loads, star, variants
from reelmart.quality import queries as quality
from reelmart.reports import queries as reports
from reelmart.streaming import queries as streaming

QUERY_MODULES = (
    loads,
    star,
    variants,
    feeds,
    layouts,
    streaming,
    quality,
    reports,
    learning,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_summary(query: Callable) -> str:
    return inspect.getdoc(query).splitlines()[0]


def writes_tables(query: Callable) -> bool:
    return "target" in inspect.signature(query).parameters
