"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from firmtree.queries import (
    archive,
    curation,
    feeds,
    hierarchy,
    learning,
    names,
    networks,
    search,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    feeds,
    names,
    hierarchy,
    search,
    curation,
    archive,
    networks,
    learning,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every function defined in the topic modules, keyed by name, in module order."""
    return {
        name: member
        for module in _TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
    }


def equivalent_sql(name: str) -> str:
    """Read the DuckDB SQL equivalent of the query ``name`` from this package's resources."""
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
