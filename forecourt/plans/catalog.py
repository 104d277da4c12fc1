"""Registry of the predefined queries, keyed by name."""

from collections.abc import Callable
from inspect import isfunction, signature

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans import (
    ads,
    batch,
    dealers,
    listings,
    models,
    prices,
    streams,
    vehicles,
    volumes,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return this package's public functions with the signature ``(spark, folder)``, ordered by module."""
    return {
        name: member
        for module in (
            listings,
            vehicles,
            prices,
            volumes,
            dealers,
            batch,
            ads,
            streams,
            models,
        )
        for name, member in vars(module).items()
        if isfunction(member)
        and not name.startswith("_")
        and list(signature(member).parameters) == ["spark", "folder"]
    }
