"""Registry for looking up jobs by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptrail.plans import (
    ads,
    categories,
    discovery,
    estimates,
    exports,
    journeys,
    loading,
    predictions,
    products,
    regions,
    reports,
    shoppers,
    steps,
    streams,
)

Job = Callable[..., DataFrame]

_MODULES = (
    reports,
    loading,
    categories,
    regions,
    journeys,
    shoppers,
    products,
    ads,
    streams,
    discovery,
    estimates,
    predictions,
    steps,
    exports,
)


def all_jobs() -> dict[str, Job]:
    """Return this package's public functions that take `(spark, data_dir)` first, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
